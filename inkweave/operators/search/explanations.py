"""Explain search hits with per-term score contributions and highlighted snippets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.text import (
    StopWords,
    is_term,
    extract_matches,
    extract_plain_words,
)
from inkweave.operators.search.index import SearchIndex, term_occurrences
from inkweave.operators.search.ranking import query_vectors
from inkweave.plans.changes import filter_by_keys
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.staging import stage

HIT_KEY = ["query_id", "doc_id"]
WORD = r"[^ \t\r\n]+"
SNIPPET_WORDS = 30


def explain_scores(
    index: SearchIndex, queries: DataFrame, hits: DataFrame
) -> DataFrame:
    """Break down the score of each hit from `top_k_hits` by matching query term.

    Returns `(query_id, rank, doc_id, term, tf, part)`, where a hit's `part` values sum to its
    score. Term weights are computed only for the documents in `hits`.
    """
    hits = stage(hits)
    weights = index.weigh(filter_by_keys(index.postings, hits, ["doc_id"]))
    norm_expr = "sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS norm"
    query_terms = hits.join(
        query_vectors(index, queries).select("query_id", "term", "unit"), "query_id"
    )
    return lookup(
        query_terms, weights.selectExpr("*", norm_expr), ["doc_id", "term"]
    ).selectExpr(
        "query_id",
        "rank",
        "doc_id",
        "term",
        "tf",
        "if(mode = 'term', weight, unit * weight / norm) AS part",
    )


def _find_matching_words(
    hits: DataFrame,
    tokenised_docs: DataFrame,
    queries: DataFrame,
    stop_words: StopWords,
) -> DataFrame:
    """Return `(query_id, doc_id, place, terms)` for each word in a hit that matches its query."""
    query_terms = hits.join(
        term_occurrences(queries, stop_words, "query_id").distinct(), "query_id"
    )
    doc_terms = (
        tokenised_docs.selectExpr("doc_id", "posexplode(words) AS (place, word)")
        .selectExpr(
            "doc_id", "place", f"explode({extract_plain_words('word')}) AS term"
        )
        .filter(is_term("term", stop_words))
    )
    return (
        lookup(query_terms.select(*HIT_KEY, "term"), doc_terms, ["doc_id", "term"])
        .groupBy(*HIT_KEY, "place")
        .agg(F.expr("collect_set(term) AS terms"))
    )


def add_snippets(
    hits: DataFrame,
    documents: DataFrame,
    queries: DataFrame,
    stop_words: StopWords,
    n_words: int = SNIPPET_WORDS,
) -> DataFrame:
    """Add the best-matching snippet of `n_words` words to each `(query_id, doc_id, ...)` hit.

    Candidate passages start at a matching word. They are ranked by most distinct matching terms
    (`n_terms`), then most matching words, then earliest `first_word`. `marked` holds the positions
    of the matching words within `snippet`. Each document is tokenised once and each passage is
    extracted once, however many hits share it.
    """
    hits = stage(hits)
    hit_docs = filter_by_keys(documents, hits, ["doc_id"])
    tokenised_docs = stage(
        hit_docs.selectExpr("doc_id", f"{extract_matches('text', WORD)} AS words")
    )
    passage_window = f"""OVER (PARTITION BY query_id, doc_id ORDER BY place
        RANGE BETWEEN CURRENT ROW AND {int(n_words) - 1} FOLLOWING)"""
    best_passages = stage(
        _find_matching_words(
            hits, repartition_small_scan(tokenised_docs, "doc_id"), queries, stop_words
        )
        .selectExpr(
            *HIT_KEY,
            "bigint(place) AS first_word",
            f"bigint(size(array_distinct(flatten(collect_list(terms) {passage_window})))) AS n_terms",
            f"collect_list(place) {passage_window} AS places",
        )
        .groupBy(*HIT_KEY)
        .agg(
            F.expr(
                "max(struct(n_terms, size(places), -first_word, first_word, places)) AS best"
            )
        )
        .select(*HIT_KEY, "best.first_word", "best.n_terms", "best.places")
    )
    start_positions = best_passages.groupBy("doc_id").agg(
        F.expr("collect_set(first_word) AS starts")
    )
    snippet_expr = (
        f"array_join(slice(words, int(first_word) + 1, {int(n_words)}), ' ') AS snippet"
    )
    snippets = (
        tokenised_docs.join(start_positions, "doc_id")
        .selectExpr("doc_id", "words", "explode(starts) AS first_word")
        .selectExpr("doc_id", "first_word", snippet_expr)
    )
    return hits.join(
        lookup(best_passages, snippets, ["doc_id", "first_word"]), HIT_KEY, "left"
    ).selectExpr(
        *hits.columns,
        "first_word",
        "n_terms",
        "snippet",
        "transform(places, place -> int(place - first_word)) AS marked",
    )
