"""Find zero-result searches and suggest spellings for out-of-vocabulary terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.text import StopWords, extract_search_terms
from inkweave.operators.search.index import term_occurrences
from inkweave.plans.joins import lookup, with_join_hint
from inkweave.plans.staging import stage_with_totals

MAX_WILDCARD_LENGTH = 32


def find_unmatched_searches(
    search_log: DataFrame, terms: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return `(query_text, reason, n_searches, n_users)` for queries with no term in `terms`."""
    searches = search_log.selectExpr(
        "search_id", "user_id", "coalesce(query_text, '') AS text"
    )
    digest = F.expr("sha2(text, 256)")
    query_terms = term_occurrences(
        searches.select("text").distinct().withColumn("digest", digest),
        stop_words,
        "digest",
    )
    matched_digests = lookup(query_terms, terms.select("term"), "term", "semi").select(
        "digest"
    )
    has_terms = f"size({extract_search_terms('text', stop_words)}) > 0"
    return (
        searches.distinct()
        .groupBy("text")
        .agg(
            F.expr("count(*) AS n_searches"),
            F.expr("count(DISTINCT user_id) AS n_users"),
        )
        .withColumn("digest", digest)
        .join(matched_digests, "digest", "anti")
        .selectExpr(
            "text AS query_text",
            f"if({has_terms}, 'unknown_terms', 'no_terms') AS reason",
            "n_searches",
            "n_users",
        )
    )


def _with_edit_keys(words: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per hashed blocking key, `edit_key`.

    Words at edit distance 1 share at least one key. Short words get a wildcard inserted at each
    position and substituted for each character. That would be quadratic for long words, so they are
    keyed by their halves instead: a single edit leaves one half intact.
    """
    length_expr = f"length({column})"
    wildcard_keys = (
        words.filter(f"{length_expr} <= {MAX_WILDCARD_LENGTH}")
        .selectExpr("*", f"explode(sequence(0, {length_expr})) AS i")
        .selectExpr(
            "*", f"stack(2, substr({column}, i + 1), substr({column}, i + 2)) AS rest"
        )
        .selectExpr(
            *words.columns, f"xxhash64(left({column}, i) || '*' || rest) AS edit_key"
        )
    )
    half_keys = (
        words.filter(f"{length_expr} >= {MAX_WILDCARD_LENGTH}")
        .selectExpr(
            "*", f"stack(2, int({length_expr} / 2), int(({length_expr} - 1) / 2)) AS n"
        )
        .selectExpr(
            "*",
            f"stack(2, left({column}, n) || '>', '<' || right({column}, n)) AS half",
        )
        .selectExpr(*words.columns, "xxhash64(half)")
    )
    return wildcard_keys.union(half_keys)


def suggest_spellings(
    search_log: DataFrame, terms: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return `(term, n_searches, suggestion, df)` for each query term that is not in `terms`.

    The suggestion is the indexed term at Levenshtein distance 1 with the highest document
    frequency, or null if there is none.
    """
    searches = search_log.selectExpr("search_id", "query_text AS text").distinct()
    distinct_terms_expr = f"array_distinct({extract_search_terms('text', stop_words)})"
    unknown_terms, totals = stage_with_totals(
        searches.selectExpr(f"explode({distinct_terms_expr}) AS term")
        .groupBy("term")
        .agg(F.expr("count(*) AS n_searches"))
        .join(terms, "term", "anti"),
        n_keys="coalesce(sum(2 * length(term) + 6), 0)",
    )
    suggestions = (
        _with_edit_keys(terms.selectExpr("term AS near", "df"), "near")
        .join(
            with_join_hint(
                _with_edit_keys(unknown_terms.select("term"), "term"), totals["n_keys"]
            ),
            "edit_key",
        )
        .filter("levenshtein(term, near, 1) = 1")
        .groupBy("term")
        .agg(
            F.expr("min_by(near, struct(-df, near)) AS suggestion"),
            F.expr("max(df) AS df"),
        )
    )
    return unknown_terms.join(suggestions, "term", "left")
