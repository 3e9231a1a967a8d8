"""Evaluate and re-rank search results using click feedback (the movies that users opened).

`hits` has columns `(query_id, rank, doc_id)`, `queries` has `(query_id, text)`, and `search_log`
holds the logged searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import stage

# Strength of the prior, as a pseudo-count of opens per query.
PRIOR_OPENS = 3.0


def count_opens(queries: DataFrame, search_log: DataFrame) -> DataFrame:
    """Return `(query_id, doc_id, n_opens)`, matching logged searches on the exact query text."""
    open_counts = (
        search_log.filter("query_text IS NOT NULL AND opened_movie_id IS NOT NULL")
        .groupBy(F.expr("query_text AS text"), F.expr("opened_movie_id AS doc_id"))
        .agg(F.expr("count(DISTINCT search_id) AS n_opens"))
    )
    return lookup(open_counts, queries, "text").select("query_id", "doc_id", "n_opens")


def evaluate_search_quality(
    hits: DataFrame, queries: DataFrame, search_log: DataFrame, k: int = 10
) -> DataFrame:
    """Compute precision at `k`, recall and reciprocal rank for each query with an opened movie."""
    return (
        count_opens(queries, search_log)
        .join(hits.filter(f"rank <= {k}"), ["query_id", "doc_id"], "left")
        .groupBy("query_id")
        .agg(
            F.expr("count(*) AS n_relevant"),
            F.expr("count(rank) AS n_found"),
            F.expr(f"count(rank) / {k} AS precision_at_{k}"),
            F.expr("count(rank) / count(*) AS recall"),
            F.expr("coalesce(1 / min(rank), 0) AS reciprocal_rank"),
        )
    )


def rerank(
    hits: DataFrame, queries: DataFrame, search_log: DataFrame, k: int = 10
) -> DataFrame:
    """Re-rank each query's top `k` hits by their estimated probability of being opened.

    Returns `(query_id, doc_id, old_rank, new_rank)`. Open counts are smoothed with a prior of
    `PRIOR_OPENS` pseudo-counts per query, allocated according to the log-wide distribution of opens
    by rank. Low-traffic queries therefore stay close to the default order.
    """
    hits_with_opens = stage(
        hits.filter(f"rank <= {k}")
        .selectExpr("query_id", "doc_id", "rank AS old_rank")
        .join(count_opens(queries, search_log), ["query_id", "doc_id"], "left")
        .fillna(0, ["n_opens"])
    )
    position_bias = hits_with_opens.groupBy("old_rank").agg(
        F.expr("(sum(n_opens) + count(*) / old_rank) / count(*) AS appeal")
    )
    prior_expr = "appeal / sum(appeal) OVER (PARTITION BY query_id)"
    scored_hits = lookup(hits_with_opens, position_bias, "old_rank").withColumn(
        "score", F.expr(f"n_opens + {PRIOR_OPENS} * {prior_expr}")
    )
    return top_k(
        scored_hits, ["query_id"], [score_desc("score"), "old_rank"], k
    ).selectExpr("query_id", "doc_id", "old_rank", "rank AS new_rank")
