"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Vectors are hash-partitioned into shards of bounded size. Within a shard, the postings of each
dimension are split into segments of equal quantised impact. A block of queries scans the segments
in descending order of impact (Anh and Moffat, 2006). The Cauchy-Schwarz inequality bounds how much
a vector's residual (unread postings plus rounding error) can change its score. A query terminates
early once this bound leaves only a few top-k candidates, which are then rescored exactly. Its
k-th best score is carried over as the pruning threshold for the next shard of the same task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.llm.batches import to_list_array, counts_to_offsets
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.ranking import top_k
from inkweave.plans.staging import stage_with_totals
from inkweave.plans.tiles import (
    StagedPartitions,
    add_hash_bucket,
    stage_hash_partitions,
    map_tiles,
    stage_partitions,
)

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
QUERIES_PER_SWEEP = 256
IMPACT_BITS = 6
# A query scans segments until at most this fraction of a shard is left to rescore.
RESCORE_FRACTION = 1 / 16
# Widens the score bounds enough to cover floating-point rounding error.
SAFETY_MARGIN = 1e-9
MAX_SQUARED_NORM = 2.0**62
RESULT_SORT_KEYS = [
    ("query_id", "ascending"),
    ("score", "descending"),
    ("vec_id", "ascending"),
]
INDEX_SCHEMA = "shard int, vec_id bigint, vector array<bigint>, dimension int, impact bigint, slots array<int>"


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Convert `(vec_id, embedding)` to `(vec_id, vector)`, mapping each `x` to `floor(scale * x)`.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Duplicate ids
    keep the greatest vector. A vector whose norm is large enough for its scores to overflow 64
    bits raises an error, because the results could not be exact.
    """
    vector_sql = f"transform(embedding, x -> floor({int(scale)} * double(x)))"
    squared_norm_sql = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    error_sql = "raise_error(concat('scores would overflow for the vector ', vec_id))"
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>)"
        )
        .filter("vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.expr(f"max({vector_sql}) AS vector"))
        .selectExpr(
            "vec_id",
            f"if({squared_norm_sql} <= {MAX_SQUARED_NORM!r}, vector, {error_sql}) AS vector",
        )
    )


def _to_dense_matrix(
    rows: pa.Table, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their vectors, zero-padded or truncated to `width` components."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows["vec_id"].to_numpy(), matrix[:, :width]


def _build_shard_index(rows: pa.Table) -> pa.Table:
    """Return a shard's vectors followed by its segments; a slot is a vector's index in id order."""
    _, matrix = _to_dense_matrix(rows)
    dropped_bits = max(0, int(np.abs(matrix).max(initial=0)).bit_length() - IMPACT_BITS)
    rounded = np.sign(matrix) * (np.abs(matrix) >> dropped_bits << dropped_bits)
    slots, dimensions = np.nonzero(rounded)
    impacts = rounded[slots, dimensions]
    order = np.lexsort((slots, dimensions, impacts))
    slots = slots[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(
        np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
    )
    segments = {
        "shard": pa.repeat(rows["shard"][0], len(starts)),
        "dimension": dimensions[starts].astype(np.int32),
        "impact": impacts[starts],
        "slots": to_list_array(
            slots.astype(np.int32), np.diff(starts, append=len(slots))
        ),
    }
    return pa.concat_tables([rows, pa.table(segments)], promote_options="default")


class IndexShard:
    """In-memory representation of one index shard within a task."""

    def __init__(self, entries: pa.Table):
        self.ids, self.vectors = _to_dense_matrix(
            entries.filter(entries["vec_id"].is_valid())
        )
        segments = entries.filter(entries["impact"].is_valid())
        segments = segments.take(
            np.argsort(-np.abs(segments["impact"].to_numpy()), kind="stable")
        )
        postings = segments["slots"].combine_chunks()
        ends = counts_to_offsets(postings.value_lengths().to_numpy())[1:]
        self.segments = list(
            zip(
                segments["impact"].to_pylist(),
                segments["dimension"].to_pylist(),
                np.split(postings.flatten().to_numpy().astype(np.intp), ends)[:-1],
                strict=True,
            )
        )
        self.postings_read = 0

    def _sweep(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(query index, candidate slots)` covering all top-k hits that meet `min_scores`."""
        max_candidates = max(2 * k, RESCORE_FRACTION * len(self.ids))
        residuals = self.vectors.astype(float)
        norms, query_norms = (
            np.linalg.norm(matrix, axis=1) for matrix in (residuals, queries)
        )
        # Use the narrowest integer type that fits every component and every partial score.
        max_magnitude = int((norms.max() + 1) * (query_norms.max() + 1)) + 1
        weights = np.ascontiguousarray(queries.T, np.min_scalar_type(-max_magnitude))
        accumulators = np.zeros((len(self.ids), len(queries)), weights.dtype)
        active, cursor = np.arange(len(queries)), 0
        while len(active):
            # Check the bounds each time the impact halves.
            cutoff = (
                abs(self.segments[cursor][0]) // 2 if cursor < len(self.segments) else 0
            )
            while (
                cursor < len(self.segments) and abs(self.segments[cursor][0]) > cutoff
            ):
                impact, dimension, slots = self.segments[cursor]
                accumulators[slots] += impact * weights[dimension]
                residuals[slots, dimension] -= impact
                self.postings_read += len(slots) * len(active)
                cursor += 1
            residual_norms = np.linalg.norm(residuals, axis=1) + SAFETY_MARGIN * norms
            error_bounds = np.outer(query_norms[active], residual_norms)
            scores = np.ascontiguousarray(accumulators.T)
            lower_bounds = scores - error_bounds
            lower_bounds.partition(-k, axis=1)
            thresholds = np.maximum(lower_bounds[:, -k], min_scores[active])
            is_candidate = (
                np.add(scores, error_bounds, out=error_bounds) >= thresholds[:, None]
            )
            done = (is_candidate.sum(axis=1) <= max_candidates) | (
                cursor == len(self.segments)
            )
            yield from zip(
                active[done], map(np.flatnonzero, is_candidate[done]), strict=True
            )
            active = active[~done]
            weights, accumulators = (
                np.compress(~done, array, axis=1) for array in (weights, accumulators)
            )

    def best(
        self,
        queries: pa.Table,
        k: int,
        skip_own: bool,
        min_scores: np.ndarray | None = None,
    ) -> pa.Table:
        """Return `(query_id, vec_id, score)` for each query's top `k` vectors in this shard.

        `min_scores` holds one threshold per query, in id order. Hits below it may be omitted.
        """
        query_ids, matrix = _to_dense_matrix(queries, self.vectors.shape[1])
        min_scores = np.full(len(matrix), -np.inf) if min_scores is None else min_scores
        effective_k = min(k + skip_own, len(self.ids))
        hits = []
        for start in range(0, len(matrix), QUERIES_PER_SWEEP):
            batch = slice(start, start + QUERIES_PER_SWEEP)
            for offset, slots in self._sweep(
                matrix[batch], effective_k, min_scores[batch]
            ):
                query_id = query_ids[start + offset]
                slots = slots[self.ids[slots] != query_id] if skip_own else slots
                scores = self.vectors[slots] @ matrix[start + offset]
                top = np.argsort(-scores, kind="stable")[:k]
                hits.append(
                    (np.full(len(top), query_id), self.ids[slots[top]], scores[top])
                )
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )


def _search_shards(
    shards: Iterator[pa.Table], queries: pa.Table, k: int, skip_own: bool
) -> Iterator[pa.Table]:
    query_ids = np.sort(queries["vec_id"].to_numpy())
    top_hits = []
    min_scores = np.full(len(queries), -np.inf)
    for entries in shards:
        hits = pa.concat_tables(
            [*top_hits, IndexShard(entries).best(queries, k, skip_own, min_scores)]
        )
        hits = hits.sort_by(RESULT_SORT_KEYS)
        hit_query_ids = hits["query_id"].to_numpy()
        ranks = np.arange(len(hit_query_ids)) - np.searchsorted(
            hit_query_ids, hit_query_ids
        )
        is_kth = ranks == k - 1
        min_scores[np.searchsorted(query_ids, hit_query_ids[is_kth])] = hits[
            "score"
        ].to_numpy()[is_kth]
        top_hits = [hits.filter(ranks < k)]
    yield from top_hits


@dataclass(frozen=True)
class ImpactIndex:
    """Sharded index of vectors `(vec_id, vector)` and segments `(dimension, impact, slots)`."""

    shards: StagedPartitions

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_vectors: int = SHARD_VECTORS
    ) -> ImpactIndex:
        """Build an index over `vectors`, which must be in the format returned by `quantise`."""
        vectors, totals = stage_with_totals(vectors, n="count(*)")
        n_shards = max(1, math.ceil(totals["n"] / shard_vectors))
        entries = (
            add_hash_bucket(vectors, "vec_id", n_shards, "shard")
            .repartition(
                estimate_task_count(vectors.sparkSession, n_shards, 1), "shard"
            )
            .groupBy("shard")
            .applyInArrow(_build_shard_index, INDEX_SCHEMA)
        )
        return cls(stage_partitions(entries, "shard", n_shards))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        skip_own: bool = True,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for the top `k` inner products of each query.

        `queries` must be in the format returned by `quantise`. `skip_own` excludes each query's own
        id from its results. Ties are broken by the smaller id, all vectors are returned if there
        are fewer than `k`, and shorter vectors are zero-padded. A task holds one query block and
        one shard at a time, so nothing is broadcast and duplicate vectors do not create a hot key.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries, totals = stage_with_totals(queries, n="count(*)")
        hits = map_tiles(
            queries.sparkSession,
            self.shards,
            stage_hash_partitions(queries, "vec_id", totals["n"], block_queries),
            lambda shards, block: _search_shards(shards, block, k, skip_own),
            "query_id bigint, vec_id bigint, score bigint",
        )
        return top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k).selectExpr(
            "query_id", "int(rank) AS rank", "vec_id", "score"
        )
