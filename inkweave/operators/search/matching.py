"""Unranked matching of documents `(doc_id, text)` against queries `(query_id, text)`.

Equivalent queries are deduplicated before matching, and the results are joined back to query ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.text import StopWords, extract_search_terms, extract_words
from inkweave.plans.joins import lookup, with_join_hint
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.staging import stage_with_totals

POSTINGS_PER_TASK = 500_000


def _deduplicate_patterns(
    queries: DataFrame, words_sql: str, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct `(pattern, words)` rows and the `(pattern, query_id)` mapping."""
    hashed = (
        queries.selectExpr("query_id", f"{words_sql} AS words")
        .filter(f"size(words) >= {min_words}")
        .withColumn("pattern", F.expr("unhex(sha2(array_join(words, ' '), 256))"))
    )
    return hashed.select("pattern", "words").distinct(), hashed.select(
        "pattern", "query_id"
    )


def match_all_terms(
    documents: DataFrame, queries: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Match each query to the documents that contain all of its terms.

    Return `query_id` and every document column except `text`.

    Only documents containing a query's rarest term are checked as candidates. Candidate queries are
    grouped by document, so each document's terms are collected once and never duplicated.
    """
    doc_cols = [column for column in documents.columns if column != "text"]
    terms_sql = f"array_distinct({extract_search_terms('text', stop_words)})"
    patterns, query_map = _deduplicate_patterns(
        queries, f"sort_array({terms_sql})", min_words=1
    )
    query_terms, term_totals = stage_with_totals(
        patterns.selectExpr("pattern", "explode(words) AS term"), n="count(*)"
    )
    postings = documents.selectExpr(*doc_cols, f"explode({terms_sql}) AS term")
    postings, posting_totals = stage_with_totals(
        lookup(
            postings,
            with_join_hint(query_terms.select("term").distinct(), term_totals["n"]),
            "term",
            "semi",
        ),
        n="count(*)",
    )
    rarest_terms, candidate_totals = stage_with_totals(
        lookup(query_terms, postings.groupBy("term").count(), "term")
        .groupBy("pattern")
        .agg(F.expr("min(struct(count, term)) AS rarest"))
        .join(patterns, "pattern")
        .selectExpr("rarest.*", "struct(pattern, words) AS query"),
        n="coalesce(sum(count), 0)",
    )
    n_tasks = estimate_task_count(
        documents.sparkSession,
        posting_totals["n"] + candidate_totals["n"],
        POSTINGS_PER_TASK,
    )
    candidates = (
        lookup(
            postings,
            with_join_hint(rarest_terms.drop("count"), term_totals["n"]),
            "term",
            "left",
        )
        .repartition(n_tasks, *doc_cols)
        .groupBy(*doc_cols)
        .agg(
            F.expr("collect_set(term) AS held"),
            F.expr("collect_list(query) AS queries"),
        )
        .selectExpr(*doc_cols, "held", "inline(queries)")
    )
    matches = candidates.filter("size(array_except(words, held)) = 0")
    return lookup(matches, query_map, "pattern").select("query_id", *doc_cols)


def match_phrases(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Return `(query_id, doc_id, n_matches, first_pos)` for phrase queries of two or more words.

    Each phrase is split into bigrams, which are far more selective than single words. It matches
    wherever all its bigrams imply the same start position. Overlapping matches are all counted.
    """
    patterns, query_map = _deduplicate_patterns(
        queries, extract_words("text"), min_words=2
    )
    offsets_sql = (
        "transform(sequence(0, size(words) - 1, 2), i -> least(i, size(words) - 2))"
    )
    query_bigrams = patterns.selectExpr(
        "*", "(size(words) + 1) DIV 2 AS n_tiles", f"explode({offsets_sql}) AS shift"
    ).selectExpr(
        "pattern",
        "n_tiles",
        "shift",
        "words[shift] AS word",
        "words[shift + 1] AS next",
    )
    doc_bigrams = (
        documents.selectExpr("doc_id", f"{extract_words('text')} AS words")
        .selectExpr("*", "posexplode_outer(words) AS (pos, word)")
        .selectExpr("doc_id", "pos", "word", "get(words, pos + 1) AS next")
    )
    matches = (
        lookup(doc_bigrams, query_bigrams, ["word", "next"])
        .groupBy(
            "doc_id",
            "pattern",
            "n_tiles",
            F.expr("CAST(pos - shift AS bigint) AS start"),
        )
        .count()
        .filter("count = n_tiles")
        .groupBy("doc_id", "pattern")
        .agg(F.expr("count(*) AS n_matches"), F.expr("min(start) AS first_pos"))
    )
    return lookup(matches, query_map, "pattern").select(
        "query_id", "doc_id", "n_matches", "first_pos"
    )
