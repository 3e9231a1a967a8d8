"""Latent semantic analysis: embed documents and queries in a low-dimensional space.

The space is learned from term co-occurrence. It is spanned by the leading singular vectors of the
normalised TF-IDF matrix, found by subspace iteration (Halko, Martinsson and Tropp, 2011). The basis
is a table with one row per term, and each document shard receives only the rows it needs. Only a
`dimensions` x `dimensions` matrix is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.search.index import SearchIndex
from inkweave.operators.search.ranking import query_vectors
from inkweave.operators.search.shards import (
    Shard,
    ShardedPostings,
    columns_to_list_array,
    compute_shard_count,
    sum_points,
)
from inkweave.plans.arrays import positions
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import run_concurrently
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import RollingCheckpoint, stage, stage_with_totals
from inkweave.plans.tiles import (
    apply_per_partition,
    add_hash_bucket,
    stage_hash_partitions,
    map_tiles,
)

TILE_DOCUMENTS = 16_384
TILE_QUERIES = 16_384
QUERIES_PER_PRODUCT = 256


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _weighted_sums(
    weights: DataFrame, points: DataFrame, key: str, dimensions: int
) -> DataFrame:
    """Join `weights` to `points` and sum `unit * point` per key, returning `(key, point)`."""
    sums_sql = ", ".join(f"sum(unit * point[{axis}])" for axis in range(dimensions))
    joined = lookup(weights, points, points.columns[0])
    return joined.groupBy(key).agg(F.expr(f"array({sums_sql}) AS point"))


def _sparse_matmul(
    shard: Shard, vectors: np.ndarray, source_idx: np.ndarray, target_idx: np.ndarray
) -> np.ndarray:
    """Multiply each posting's `unit` by the vector at `source_idx` and sum by `target_idx`."""
    weights = shard.values["unit"].to_numpy()
    return np.stack(
        [np.bincount(target_idx, weights * axis[source_idx]) for axis in vectors]
    )


def _project_shard_to_terms(shard: Shard, documents: np.ndarray) -> pa.Table:
    sums = _sparse_matmul(shard, documents, shard.docs, shard.terms)
    return pa.table({"term": shard.words, "point": columns_to_list_array(sums)})


def _multiply_by_documents(shards: ShardedPostings, documents: DataFrame) -> DataFrame:
    """Return per-shard weighted sums of the `(doc_id, point)` vectors as `(term, point)`."""
    partitions = shards.parts

    def multiply_shard(shard_id: int, rows: pa.Table) -> pa.Table:
        shard = Shard(partitions.read(shard_id))
        points = _as_matrix(rows["point"].combine_chunks()).T
        return _project_shard_to_terms(
            shard, points.take(positions(shard.doc_ids, rows["doc_id"]), axis=1)
        )

    bucketed = add_hash_bucket(documents, "doc_id", partitions.n, "shard")
    return apply_per_partition(
        bucketed,
        "shard",
        partitions.n,
        multiply_shard,
        "term string, point array<double>",
    )


def _multiply_by_basis(
    shards: ShardedPostings, basis: DataFrame, key: str, key_type: str
) -> DataFrame:
    """Project the documents onto `basis` and return `(key, point)`.

    If `key` is `term`, return each shard's weighted sums of those projections by term instead.
    """
    partitions = shards.parts

    def multiply_shard(shard_id: int, rows: pa.Table) -> pa.Table:
        shard = Shard(partitions.read(shard_id))
        documents = _sparse_matmul(
            shard, shard.term_vectors(rows), shard.terms, shard.docs
        )
        if key == "term":
            return _project_shard_to_terms(shard, documents)
        return pa.table({key: shard.doc_ids, "point": columns_to_list_array(documents)})

    schema = f"{key} {key_type}, point array<double>"
    return apply_per_partition(
        shards.deal(basis), "shard", partitions.n, multiply_shard, schema
    )


def _normalise_points(points: DataFrame, key: str) -> tuple[DataFrame, int]:
    norm_sql = "sqrt(aggregate(point, 0D, (total, x) -> total + x * x)) AS length"
    points, totals = stage_with_totals(
        points.selectExpr("*", norm_sql).selectExpr(
            key, "if(length > 0, transform(point, x -> x / length), point) AS point"
        ),
        n="count(*)",
    )
    return points, totals["n"]


def _gram_matrix(points: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the Gram matrix `X.T @ X`, where the rows of `X` are the vectors in `points`."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = _as_matrix(batch["point"])
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "share": total.ravel()})

    partials = points.select("point").mapInArrow(
        compute_partial_gram, "cell bigint, share double"
    )
    cells, totals = partials.groupBy("cell").sum("share").toArrow().columns
    gram = np.zeros(dimensions**2)
    gram[cells.to_numpy()] = totals.to_numpy()
    return gram.reshape(dimensions, dimensions)


def _orthonormalise(points: DataFrame, dimensions: int) -> DataFrame:
    """Orthonormalise the axes of `points`, preserving their span. Redundant axes become zero."""
    eigvals, eigvecs = np.linalg.eigh(_gram_matrix(points, dimensions))
    whitening = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals[-1], eigvals, np.inf)
    )

    def whiten(lists: pa.Array) -> pa.Array:
        offsets = np.arange(len(lists) + 1, dtype=np.int32) * dimensions
        return pa.ListArray.from_arrays(
            offsets, (_as_matrix(lists) @ whitening).ravel()
        )

    return points.withColumn("point", F.arrow_udf(whiten, "array<double>")("point"))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent semantic space.

    `basis (term, point)` covers all terms with positive weight, and `units (doc_id, term, unit)`
    holds the normalised TF-IDF weights. If the corpus is too small for multiple shards, `shards` is
    None and matrix products use plain joins.
    """

    basis: DataFrame
    units: DataFrame
    dimensions: int
    shards: ShardedPostings | None = None

    @classmethod
    def fit(
        cls, index: SearchIndex, dimensions: int = 48, passes: int = 2, seed: int = 1
    ) -> LatentSpace:
        """Fit the space on all documents and terms, using random initialisation."""
        weights, totals = stage_with_totals(
            index.units().filter("unit > 0").select("doc_id", "term", "unit"),
            n="count(*)",
        )
        use_shards = compute_shard_count(weights.sparkSession, totals["n"]) > 1
        shards = ShardedPostings.of(weights, totals["n"]) if use_shards else None
        init_sql = f"transform(sequence(1, {dimensions}), i -> hash({seed}, i, doc_id) / {2**31})"
        documents = (
            weights.select("doc_id")
            .distinct()
            .selectExpr("doc_id", f"{init_sql} AS point")
        )
        checkpoint, basis = RollingCheckpoint(), None
        for _ in range(passes + 1):
            if shards is None:
                sums = _weighted_sums(weights, documents, "term", dimensions)
            elif basis is None:
                sums = sum_points(
                    _multiply_by_documents(shards, documents), "term", dimensions
                )
            else:
                partial_sums = _multiply_by_basis(shards, basis, "term", "string")
                sums = sum_points(partial_sums, "term", dimensions)
            basis = _orthonormalise(checkpoint.advance(sums)[0], dimensions)
            documents = _weighted_sums(weights, basis, "doc_id", dimensions)
        return cls(basis, weights, dimensions, shards)

    def project(self, weights: DataFrame, key: str) -> tuple[DataFrame, int]:
        """Project `(key, term, unit)` rows into the latent space.

        Return the staged unit vectors `(key, point)` and their row count.
        """
        return _normalise_points(
            _weighted_sums(weights, self.basis, key, self.dimensions), key
        )

    def documents(self) -> tuple[DataFrame, int]:
        """Like `project`, for the documents that the space was fitted on."""
        if self.shards is None:
            return self.project(self.units, "doc_id")
        points = _multiply_by_basis(self.shards, self.basis, *self.units.dtypes[0])
        return _normalise_points(
            sum_points(points, "doc_id", self.dimensions), "doc_id"
        )


def _top_k_in_tile(documents: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    documents = documents.sort_by("doc_id")
    doc_matrix, query_matrix = (
        _as_matrix(table["point"].combine_chunks()) for table in (documents, queries)
    )
    k, hits = min(k, len(doc_matrix)), []
    for start in range(0, len(query_matrix), QUERIES_PER_PRODUCT):
        scores = query_matrix[start : start + QUERIES_PER_PRODUCT] @ doc_matrix.T
        # Rank by score rounded to six decimal places, breaking ties by lowest doc_id.
        sort_keys = np.arange(len(doc_matrix)) - np.rint(scores * 1e6) * len(doc_matrix)
        doc_idx = np.argpartition(sort_keys, k - 1, axis=1)[:, :k].ravel()
        query_idx = np.repeat(np.arange(len(scores)), k)
        ids = queries["query_id"].take(start + query_idx), documents["doc_id"].take(
            doc_idx
        )
        hits.append(
            pa.table(
                [*ids, scores[query_idx, doc_idx]], ["query_id", "doc_id", "score"]
            )
        )
    return pa.concat_tables(hits)


def semantic_hits(
    index: SearchIndex, space: LatentSpace, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the nearest documents in `space` as `(query_id, doc_id, score, rank, n_shared_terms)`.

    Queries and documents are projected once. Each query block is then scored against each document
    shard.
    """
    query_weights = stage(query_vectors(index, queries))
    (doc_points, n_documents), (query_points, n_queries) = run_concurrently(
        queries.sparkSession,
        space.documents,
        lambda: space.project(query_weights, "query_id"),
    )
    scores = map_tiles(
        queries.sparkSession,
        stage_hash_partitions(doc_points, "doc_id", n_documents, TILE_DOCUMENTS),
        stage_hash_partitions(query_points, "query_id", n_queries, TILE_QUERIES),
        lambda shards, block: (_top_k_in_tile(shard, block, k) for shard in shards),
        f"query_id {query_points.dtypes[0][1]}, doc_id {doc_points.dtypes[0][1]}, score double",
    ).filter("round(score, 6) > 0")
    hits = stage(top_k(scores, ["query_id"], [score_desc("score"), "doc_id"], k))
    shared_terms = (
        lookup(
            hits.join(query_weights, "query_id"),
            index.postings,
            ["doc_id", "term"],
            "semi",
        )
        .groupBy("query_id", "doc_id")
        .agg(F.expr("count(*) AS n_shared_terms"))
    )
    return hits.join(shared_terms, ["query_id", "doc_id"], "left").fillna(
        0, ["n_shared_terms"]
    )


def assign_clusters(space: LatentSpace, n_clusters: int, seed: int = 1) -> DataFrame:
    """Return k-means assignments `(doc_id, cluster_id)` for documents with a non-zero vector."""
    points, n_points = space.documents()
    if not n_points:
        return points.selectExpr("doc_id", "0 AS cluster_id")
    points = points.select("doc_id", array_to_vector(F.col("point")).alias("features"))
    kmeans = KMeans(
        k=n_clusters, maxIter=10, tol=1e-3, seed=seed, predictionCol="cluster_id"
    )
    return kmeans.fit(points).transform(points).select("doc_id", "cluster_id")


def cluster_documents(
    space: LatentSpace, n_clusters: int = 20, seed: int = 1
) -> DataFrame:
    """Return `(doc_id, cluster_id, similarity)` for all documents with a non-zero vector.

    k-means runs in `space`, where related texts are close even if they share few words.
    `similarity` is the cosine similarity between the document's full TF-IDF vector and its
    cluster's centroid.
    """
    members = stage(
        lookup(space.units, assign_clusters(space, n_clusters, seed), "doc_id")
    )
    centroids = members.groupBy("cluster_id", "term").agg(F.expr("sum(unit) AS total"))
    norms = centroids.groupBy("cluster_id").agg(
        F.expr("sqrt(sum(total * total)) AS length")
    )
    dot_products = (
        lookup(members, centroids, ["cluster_id", "term"])
        .groupBy("doc_id", "cluster_id")
        .agg(F.expr("sum(unit * total) AS overlap"))
    )
    return lookup(dot_products, norms, "cluster_id").selectExpr(
        "doc_id", "cluster_id", "overlap / length AS similarity"
    )
