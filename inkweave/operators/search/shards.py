"""Postings partitioned once by document, for models that keep a vector per term.

The postings are never reshuffled. In each pass, a shard receives the vectors for its terms and
emits one partial sum per term or document, which avoids shuffling a vector per posting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.plans.arrays import (
    to_list_array,
    dictionary_encode,
    flatten_lists,
    positions,
)
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage
from inkweave.plans.tiles import (
    StagedPartitions,
    add_hash_bucket,
    map_partition_ids,
    stage_partitions,
    estimate_partition_count,
)

POSTINGS_PER_SHARD = 3_000_000


def compute_shard_count(spark: SparkSession, n_postings: int) -> int:
    """Return the number of shards to use for `n_postings` postings."""
    return estimate_partition_count(spark, n_postings, POSTINGS_PER_SHARD)


@dataclass(frozen=True)
class ShardedPostings:
    """Postings hash-partitioned by document.

    `parts` holds the `(doc_id, term, ...)` rows; `holdings` lists distinct `(shard, term)` pairs.
    """

    parts: StagedPartitions
    holdings: DataFrame

    @classmethod
    def of(cls, postings: DataFrame, n_postings: int) -> ShardedPostings:
        """Shard and stage `postings`, given its approximate row count `n_postings`."""
        spark = postings.sparkSession
        n_shards = compute_shard_count(spark, n_postings)
        partitions = stage_partitions(
            add_hash_bucket(postings, "doc_id", n_shards, "shard"), "shard", n_shards
        )

        def get_shard_terms(shard_id: int) -> list[pa.Table]:
            if not (rows := partitions.read(shard_id)):
                return []
            terms = rows["term"].unique()
            return [
                pa.table(
                    {"shard": np.full(len(terms), shard_id, np.int32), "term": terms}
                )
            ]

        return cls(
            partitions,
            stage(
                map_partition_ids(
                    spark, n_shards, get_shard_terms, "shard int, term string"
                )
            ),
        )

    def deal(self, term_rows: DataFrame) -> DataFrame:
        """Replicate each `(term, ...)` row for every `shard` that contains its term."""
        return lookup(self.holdings, term_rows, "term")


class Shard:
    """One partition of postings, loaded inside a task.

    `docs` and `terms` hold each posting's indices into `doc_ids` and `words`. Vectors are stored as
    matrix columns, so each dimension is contiguous in memory.
    """

    def __init__(self, rows: pa.Table):
        self.docs, self.doc_ids = dictionary_encode(rows["doc_id"])
        self.terms, self.words = dictionary_encode(rows["term"])
        self.values = rows.drop_columns(["doc_id", "term"])

    def term_vectors(self, rows: pa.Table) -> np.ndarray:
        """Convert this shard's `(term, point)` rows to a matrix with columns in `words` order."""
        return (
            flatten_lists(rows["point"])
            .reshape(len(rows), -1)
            .T.take(positions(self.words, rows["term"]), axis=1)
        )


def columns_to_list_array(vectors: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per column."""
    return to_list_array(vectors.T.ravel(), np.full(vectors.shape[1], len(vectors)))


def sum_points(points: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Sum `point` vectors element-wise by `key`, returning `(key, point)`."""
    sums_sql = ", ".join(f"sum(point[{dim}])" for dim in range(dimensions))
    return points.groupBy(key).agg(F.expr(f"array({sums_sql}) AS point"))
