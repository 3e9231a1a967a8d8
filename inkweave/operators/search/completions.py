"""Build the query autocomplete table from the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.text import StopWords, normalise_whitespace
from inkweave.operators.search.index import term_occurrences
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import top_k
from inkweave.plans.staging import stage


def count_search_phrases(search_log: DataFrame) -> DataFrame:
    """Return `(phrase, n_users, n_searches)` per lowercased, whitespace-normalised query text."""
    return (
        search_log.filter("query_text IS NOT NULL")
        .selectExpr(
            "search_id",
            "user_id",
            f"{normalise_whitespace('lower(query_text)')} AS phrase",
        )
        .distinct()
        .groupBy("phrase")
        .agg(
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("count(*) AS n_searches"),
        )
    )


def completions(
    search_log: DataFrame,
    documents: DataFrame,
    stop_words: StopWords,
    k: int = 10,
    max_prefix_length: int = 20,
) -> DataFrame:
    """Return the top `k` phrases per prefix as `(typed, rank, phrase, n_users, n_searches)`.

    Only phrases with a term that occurs in `documents` are suggested, so none returns zero results.
    They are ranked by distinct users first, so that one heavy user cannot inflate a phrase's rank,
    then by search count, then lexicographically. Prefixes have 1 to `max_prefix_length` code points.
    """
    phrases = stage(
        count_search_phrases(search_log).withColumn(
            "phrase_id", F.monotonically_increasing_id()
        )
    )
    phrase_terms = term_occurrences(
        phrases.withColumnRenamed("phrase", "text"), stop_words, "phrase_id"
    )
    indexed_terms = term_occurrences(documents, stop_words).distinct()
    prefixes = (
        phrases.join(
            lookup(phrase_terms, indexed_terms, "term", "semi"), "phrase_id", "semi"
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least({int(max_prefix_length)}, length(phrase)))) AS size",
        )
        .selectExpr("left(phrase, size) AS typed", "phrase", "n_users", "n_searches")
    )
    top_phrases = top_k(
        prefixes, ["typed"], [F.desc("n_users"), F.desc("n_searches"), "phrase"], k
    )
    return top_phrases.select("typed", "rank", "phrase", "n_users", "n_searches")
