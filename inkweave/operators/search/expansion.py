"""Query expansion using pseudo-relevance feedback (Rocchio, 1971).

A short query misses relevant plots that use different vocabulary. To find them, the query vector
is moved towards the centroid of its top hits and the search is rerun using cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal
from inkweave.operators.search import ranking
from inkweave.operators.search.index import SearchIndex
from inkweave.operators.search.ranking import QueryBatch
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import stage


@dataclass(frozen=True)
class ExpansionConfig:
    """Settings for expanding a query with `n_terms` terms from its top `n_hits` hits.

    `pull` is the weight of the hits' centroid, relative to a weight of 1 for the original query.
    """

    n_hits: int = 5
    n_terms: int = 10
    pull: float = 0.75

    def __post_init__(self) -> None:
        if self.n_hits < 1 or self.n_terms < 0 or self.pull <= 0:
            raise ValueError(
                "n_hits and pull must be positive, and n_terms may not be negative"
            )


def _mean_vectors(index: SearchIndex, hits: DataFrame) -> DataFrame:
    """Return the centroid of the unit vectors of each query's `hits` as `(query_id, term, mean)`.

    Only those documents are normalised. Each is joined as a single row, so that queries sharing
    a popular hit can be split across tasks.
    """
    postings = index.postings.join(hits.select("doc_id").distinct(), "doc_id", "semi")
    doc_vectors = (
        replace(index, postings=postings)
        .units()
        .filter("unit > 0")
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(term, unit)) AS entries"))
    )
    hits_with_counts = hits.selectExpr(
        "query_id", "doc_id", "count(*) OVER (PARTITION BY query_id) AS n"
    )
    return (
        lookup(hits_with_counts, doc_vectors, "doc_id")
        .selectExpr("query_id", "n", "inline(entries)")
        .groupBy("query_id", "term")
        .agg(F.expr("sum(unit / n) AS mean"))
    )


def expand_query_vectors(
    index: SearchIndex,
    batch: QueryBatch,
    hits: DataFrame,
    expansion: ExpansionConfig = ExpansionConfig(),
) -> DataFrame:
    """Move each query vector in `batch` towards the centroid of its top `hits` and renormalise it.

    Returns `(query_id, term, unit, is_added)`. Each query keeps its original terms and gains the
    highest-weighted new ones, with ties broken alphabetically. Terms that occur in every document
    have zero weight and are dropped.
    """
    centroids = _mean_vectors(index, hits.filter(f"rank <= {int(expansion.n_hits)}"))
    query_terms = batch.vectors.filter("unit > 0").select("query_id", "term", "unit")
    terms = stage(query_terms.join(centroids, ["query_id", "term"], "full"))
    order_by = [score_desc("mean"), "term"]
    added_terms = top_k(
        terms.filter("unit IS NULL"), ["query_id"], order_by, expansion.n_terms
    ).drop("rank")
    weight_expr = f"coalesce(unit, 0) + {double_literal(expansion.pull)} * coalesce(mean, 0) AS weight"
    return (
        terms.filter("unit IS NOT NULL")
        .union(added_terms)
        .selectExpr("query_id", "term", weight_expr, "unit IS NULL AS is_added")
        .selectExpr(
            "query_id",
            "term",
            "weight / sqrt(sum(weight * weight) OVER (PARTITION BY query_id)) AS unit",
            "is_added",
        )
    )


def search_with_expansion(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    expansion: ExpansionConfig = ExpansionConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Expand `(query_id, text)` queries and find their exact top `k` hits by cosine similarity.

    Returns the vectors from `expand_query_vectors` and the hits as
    `(query_id, rank, doc_id, score, plain_rank)`, with ties broken by lowest `doc_id`. `plain_rank`
    is the document's rank for the original query, or null if outside the top `k`. Queries with no
    positive-weight term produce no rows.
    """
    batch = QueryBatch.analyse(index, queries)
    depth = max(k, expansion.n_hits)
    term_hits = ranking.single_term_hits(index, batch, depth)
    initial_hits = stage(term_hits.union(ranking.cosine_hits(index, batch, depth)))
    vectors = stage(expand_query_vectors(index, batch, initial_hits, expansion))
    expanded_queries = lookup(vectors, index.dictionary(), "term").withColumn(
        "mode", F.lit("cosine")
    )
    initial_ranks = initial_hits.filter(f"rank <= {int(k)}").selectExpr(
        "query_id", "doc_id", "rank AS plain_rank"
    )
    hits = ranking.cosine_hits(index, QueryBatch.of(expanded_queries), k)
    joined_hits = hits.join(initial_ranks, ["query_id", "doc_id"], "left")
    return vectors, joined_hits.select(*hits.columns, "plain_rank")
