"""Ranked retrieval for batches of queries `(query_id, text)`.

A query with one indexed term ranks documents by their raw weight for that term; a multi-term query
ranks them by cosine similarity. Scores are computed by joining on the term, never by cross joining
queries and documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import is_in
from inkweave.operators.search.index import (
    SIZE_AGGREGATES,
    SearchIndex,
    term_frequencies,
)
from inkweave.operators.search.max_score import best_in_counts, best_in_shards
from inkweave.plans.joins import lookup, sharded_join, join_vocabulary
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import stage_with_totals
from inkweave.plans.tiles import stage_hash_partitions, map_tiles

MAX_PUSHED_TERMS = 1000
MAX_BROADCAST_TERMS = 250_000
MAX_UNPRUNED_PRODUCTS = 50_000_000
PRODUCTS_PER_TASK = 2_000_000
TILE_POSTINGS = 4_000_000
TILE_TERMS = 500_000


@dataclass(frozen=True)
class QueryBatch:
    """Staged query vectors, with the size statistics used to choose a join strategy.

    `n_products` is the number of matching (query term, posting) pairs. `terms` is set only for
    small batches, where it is pushed down as a filter on the postings scan.
    """

    vectors: DataFrame
    n_terms: int
    n_products: int
    terms: frozenset[str] | None

    @classmethod
    def of(cls, vectors: DataFrame) -> QueryBatch:
        """Build a batch by staging `(query_id, term, df, idf, unit, mode)` rows."""
        staged, totals = stage_with_totals(
            vectors.select("query_id", "term", "df", "idf", "unit", "mode"),
            n_terms="count(*)",
            n_products="coalesce(sum(df), 0)",
        )
        terms = None
        if totals["n_terms"] <= MAX_PUSHED_TERMS:
            terms = frozenset(row.term for row in staged.select("term").collect())
        return cls(staged, **totals, terms=terms)

    @classmethod
    def analyse(cls, index: SearchIndex, queries: DataFrame) -> QueryBatch:
        """Build a batch by vectorising `(query_id, text)` queries against `index`."""
        return cls.of(query_vectors(index, queries))

    def meet(self, query_terms: DataFrame, postings: DataFrame) -> DataFrame:
        """Join this batch's `query_terms` to `postings` on `term`; both need a `df` column.

        A small batch is broadcast to postings partitioned by document, so score aggregation and
        top-k pruning need no shuffle of the joined rows. A large batch uses a sharded join to
        handle skew from frequent terms.
        """
        if self.n_terms > MAX_BROADCAST_TERMS:
            return sharded_join(
                query_terms, postings, "term", size="df", member="doc_id"
            )
        n_tasks = estimate_task_count(
            postings.sparkSession, self.n_products, PRODUCTS_PER_TASK
        )
        postings_by_doc = postings.drop("df").repartition(n_tasks, "doc_id")
        return postings_by_doc.join(F.broadcast(query_terms), "term")


def query_vectors(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return `(query_id, term, df, idf, weight, unit, mode)` for each query's indexed terms."""
    norm_sql = "sqrt(sum(weight * weight) OVER (PARTITION BY query_id))"
    return index.weigh(
        term_frequencies(queries, index.stop_words, "query_id")
    ).selectExpr(
        "query_id",
        "term",
        "df",
        "idf",
        "weight",
        f"coalesce(try_divide(weight, {norm_sql}), 0) AS unit",
        "if(count(*) OVER (PARTITION BY query_id) = 1, 'term', 'cosine') AS mode",
    )


def _query_term_weights(
    index: SearchIndex, batch: QueryBatch, vectors: DataFrame
) -> DataFrame:
    """Return `(term, df, doc_id, weight)` for only the terms in `vectors`, a subset of `batch`."""
    postings = index.postings
    if batch.terms is not None:
        postings = postings.filter(is_in("term", batch.terms))
    query_terms = vectors.select("term", "df", "idf").distinct()
    return lookup(postings, query_terms, "term").selectExpr(
        "term", "df", "doc_id", "tf * idf AS weight"
    )


def top_documents_per_term(weights: DataFrame, k: int = 10) -> DataFrame:
    """Return each term's top `k` documents by weight, breaking ties by descending string id."""
    order = [score_desc("weight"), F.expr("CAST(doc_id AS string)").desc()]
    return top_k(weights.select("term", "doc_id", "weight"), ["term"], order, k)


def single_term_scores(index: SearchIndex, batch: QueryBatch) -> DataFrame:
    """Return `(query_id, doc_id, score)` for every document matching a single-term query."""
    vectors = batch.vectors.filter("mode = 'term'")
    return batch.meet(vectors, _query_term_weights(index, batch, vectors)).selectExpr(
        "query_id", "doc_id", "weight AS score"
    )


def single_term_hits(index: SearchIndex, batch: QueryBatch, k: int = 10) -> DataFrame:
    """Return the top `k` hits `(query_id, rank, doc_id, score)` for each single-term query.

    Each term is ranked once, regardless of how many queries use it.
    """
    vectors = batch.vectors.filter("mode = 'term'")
    top_docs = top_documents_per_term(_query_term_weights(index, batch, vectors), k)
    return lookup(vectors, top_docs, "term").selectExpr(
        "query_id", "rank", "doc_id", "weight AS score"
    )


def _cosine_join_inputs(
    index: SearchIndex, batch: QueryBatch
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the join for cosine queries.

    These are query terms `(query_id, term, df, share)` and postings `(term, df, doc_id, unit)`.
    """
    vectors = batch.vectors.filter("mode = 'cosine' AND unit > 0")
    if index.stored_norms is None:
        doc_weights = index.units_of(vectors.select("term").distinct())
    else:
        doc_weights = index.normalise(_query_term_weights(index, batch, vectors))
    terms = vectors.selectExpr("query_id", "term", "df", "unit AS share")
    return terms, doc_weights.select("term", "df", "doc_id", "unit")


def _dot_products(products: DataFrame, *extra_group_cols: str) -> DataFrame:
    pairs = products.groupBy("query_id", "doc_id", *extra_group_cols)
    return pairs.agg(F.expr("sum(share * unit) AS score"))


def cosine_scores(index: SearchIndex, batch: QueryBatch) -> DataFrame:
    """Return `(query_id, doc_id, score)` for all positive-similarity matches of cosine queries."""
    return _dot_products(batch.meet(*_cosine_join_inputs(index, batch)))


def _search_shards(
    batch: QueryBatch,
    queries: DataFrame,
    postings: DataFrame,
    n_postings: int,
    search_fn: Callable,
) -> DataFrame:
    """Run `search_fn` over posting shards and query blocks, returning `(query_id, doc_id, score)`.

    Queries and postings are each staged once. Each task searches the staged shards directly for
    one block of queries and emits only its top documents.
    """
    spark = queries.sparkSession
    shards = stage_hash_partitions(postings, "doc_id", n_postings, TILE_POSTINGS)
    terms_per_core = math.ceil(
        max(1, batch.n_terms) * shards.n / spark.sparkContext.defaultParallelism
    )
    query_blocks = stage_hash_partitions(
        queries, "query_id", batch.n_terms, min(TILE_TERMS, terms_per_core)
    )
    schema = (
        f"query_id {queries.dtypes[0][1]}, doc_id {postings.dtypes[0][1]}, score double"
    )
    return map_tiles(spark, shards, query_blocks, search_fn, schema)


def _score_candidates(
    batch: QueryBatch, terms: DataFrame, doc_weights: DataFrame, k: int
) -> DataFrame:
    """Compute exact dot products for a superset of each query's top `k` documents."""
    n_postings = (
        terms.select("term", "df").distinct().selectExpr("nvl(sum(df), 0)").first()[0]
    )
    queries = terms.select("query_id", "term", "share")
    postings = doc_weights.select("doc_id", "term", "unit")
    return _search_shards(
        batch, queries, postings, n_postings, partial(best_in_shards, k=k)
    )


def _score_cosine_candidates(
    index: SearchIndex, batch: QueryBatch, k: int
) -> DataFrame:
    """Like `_score_candidates`, but from raw term frequencies, weighted inside the search tasks.

    Each document is packed into one row: its norm, plus the ids and frequencies of queried terms.
    """
    vectors = batch.vectors.filter("mode = 'cosine' AND unit > 0")
    distinct_terms = vectors.select("term", "df").distinct()
    query_vocab, totals = stage_with_totals(
        distinct_terms.withColumn("id", F.monotonically_increasing_id()),
        **SIZE_AGGREGATES,
    )
    if totals["n_terms"] <= MAX_BROADCAST_TERMS:
        matched_postings = index.postings.join(F.broadcast(query_vocab), "term")
    else:
        posting_fraction_sql = f"df / {totals['n_postings']}"
        matched_postings = join_vocabulary(
            index.postings, query_vocab, posting_fraction_sql, totals["n_terms"]
        )
    documents = (
        matched_postings.groupBy("doc_id")
        .agg(F.expr("collect_list(struct(id, tf)) AS entries"))
        .join(index.norms(), "doc_id")
        .selectExpr("doc_id", "norm", "entries.id AS terms", "entries.tf AS tfs")
    )
    queries = lookup(vectors, query_vocab.drop("df"), "term").selectExpr(
        "query_id", "id AS term", "unit AS share", "idf"
    )
    search_fn = partial(best_in_counts, k=k)
    return _search_shards(batch, queries, documents, totals["n_postings"], search_fn)


def _rank_hits(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, ["query_id"], [score_desc("score"), "doc_id"], k).select(
        "query_id", "rank", "doc_id", "score"
    )


def _top_k_documents(
    batch: QueryBatch, terms: DataFrame, doc_weights: DataFrame, k: int
) -> DataFrame:
    """Return the exact top `k` hits `(query_id, rank, doc_id, score)` by dot product.

    Ties are broken by ascending `doc_id`.
    """
    if batch.n_products > MAX_UNPRUNED_PRODUCTS:
        return _rank_hits(_score_candidates(batch, terms, doc_weights, k), k)
    return _rank_hits(_dot_products(batch.meet(terms, doc_weights)), k)


def cosine_hits(index: SearchIndex, batch: QueryBatch, k: int = 10) -> DataFrame:
    """Return the exact top `k` hits `(query_id, rank, doc_id, score)` by cosine similarity.

    Only positive scores are included. Ties are broken by ascending `doc_id`.
    """
    if batch.n_products > MAX_UNPRUNED_PRODUCTS and index.stored_norms is None:
        return _rank_hits(_score_cosine_candidates(index, batch, k), k)
    return _top_k_documents(batch, *_cosine_join_inputs(index, batch), k)


def padded_cosine_hits(index: SearchIndex, batch: QueryBatch, k: int = 10) -> DataFrame:
    """Like `cosine_hits`, but pad results to `k` hits with the lowest indexed ids at score 0.

    The padding documents and all queries get an empty dummy term with zero weight, so a single
    ranking covers both real hits and padding.
    """
    terms, doc_weights = _cosine_join_inputs(index, batch)
    padding_terms = batch.vectors.filter("mode = 'cosine'").selectExpr(
        "query_id", "''", f"{k}L", "0D"
    )
    padding_postings = (
        index.norms()
        .orderBy("doc_id")
        .limit(k)
        .selectExpr("''", f"{k}L", "doc_id", "0D")
    )
    return _top_k_documents(
        batch, terms.union(padding_terms), doc_weights.union(padding_postings), k
    )


def best_hits(index: SearchIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the top `k` hits for a mix of single-term and cosine queries.

    Returns `(query_id, rank, doc_id, score, mode)`. Unmatched queries produce no rows.
    """
    batch = QueryBatch.analyse(index, queries)
    term_hits = single_term_hits(index, batch, k).withColumn("mode", F.lit("term"))
    return term_hits.union(
        cosine_hits(index, batch, k).withColumn("mode", F.lit("cosine"))
    )


def passage_hits(index: SearchIndex, passages: DataFrame, k: int = 10) -> DataFrame:
    """Return `cosine_hits` for passages `(query_id, text)`, including single-term passages."""
    vectors = query_vectors(index, passages).withColumn("mode", F.lit("cosine"))
    return cosine_hits(index, QueryBatch.of(vectors), k)


def bm25_hits(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top `k` hits `(query_id, rank, doc_id, score)` by BM25.

    `k1` controls term frequency saturation and `b` controls document length normalisation.
    """
    batch = QueryBatch.analyse(index, queries)
    doc_lengths = index.postings.groupBy("doc_id").agg(F.expr("sum(tf) AS length"))
    mean_length = index.terms.selectExpr(f"try_divide(sum(n), {index.n_docs})").scalar()
    postings = lookup(
        index.postings, batch.vectors.select("term", "df").distinct(), "term"
    )
    idf_sql = f"ln(1 + ({index.n_docs} - df + 0.5D) / (df + 0.5D))"
    length_norm_sql = f"{k1}D * (1 - {b}D + {b}D * length / mean_length)"
    bm25_weights = (
        lookup(postings, doc_lengths, "doc_id")
        .withColumn("mean_length", mean_length)
        .selectExpr(
            "term",
            "df",
            "doc_id",
            f"{idf_sql} * (1 + {k1}D) * tf / (tf + {length_norm_sql}) AS unit",
        )
    )
    terms = batch.vectors.selectExpr("query_id", "term", "df", "1D AS share")
    return _top_k_documents(batch, terms, bm25_weights, k)


def search_report(queries: DataFrame, hits: DataFrame, titles: DataFrame) -> DataFrame:
    """Join the output of `best_hits` with the query text and titles `(doc_id, title)`.

    Returns `(query_id, text, mode, rank, doc_id, title, score)`. A query without hits keeps one
    row, with mode `none` and rank 0.
    """
    return (
        queries.join(lookup(hits, titles, "doc_id", "left"), "query_id", "left")
        .fillna({"mode": "none", "rank": 0})
        .select("query_id", "text", "mode", "rank", "doc_id", "title", "score")
    )
