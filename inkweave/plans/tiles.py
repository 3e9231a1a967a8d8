"""Tiled comparison of a query batch against a full table, without replicating either side.

Both sides are written once to the shared folder as numbered partitions. A tile is a pair of
partitions, one from each side. Each task receives only its tile assignment and reads those
partitions directly, so shuffle size grows with the sum of the two inputs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from inkweave.plans.filesystem import Location, resolve_arrow_path
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.staging import new_staging_folder

# Minimum partition size when splitting a table further to use all cores.
MIN_PART_ROWS = 200_000


def add_hash_bucket(rows: DataFrame, key: str, n_buckets: int, name: str) -> DataFrame:
    """Add the column `name`, the hash bucket of `key` in `[0, n_buckets)`."""
    return rows.selectExpr(f"int(pmod(xxhash64({key}), {n_buckets})) AS {name}", "*")


@dataclass(frozen=True)
class StagedPartitions:
    """A staged table with `n` partitions that any task can read through Arrow."""

    folder: str
    n: int

    def read(
        self, partition_id: int, columns: list[str] | None = None
    ) -> pa.Table | None:
        """Read one partition, or return None if it is empty."""
        file_system, path = resolve_arrow_path(f"{self.folder}/part={partition_id}")
        files = file_system.get_file_info(FileSelector(path, allow_not_found=True))
        tables = []
        for file_path in sorted(
            file.path for file in files if file.extension == "parquet"
        ):
            with file_system.open_input_file(file_path) as source:
                tables.append(pq.ParquetFile(source).read(columns, use_threads=False))
        return pa.concat_tables(tables) if tables else None


def stage_without_shuffle(
    rows: DataFrame, partition_col: str, n: int
) -> StagedPartitions:
    """Stage `rows` like `stage_partitions`, but without a shuffle.

    Use this when each task holds only a few distinct values of `partition_col`.
    """
    spark = rows.sparkSession
    folder = new_staging_folder(spark)
    rows.withColumnRenamed(partition_col, "part").write.partitionBy("part").parquet(
        folder
    )
    return StagedPartitions(Location(spark, folder).uri(), n)


def stage_partitions(rows: DataFrame, partition_col: str, n: int) -> StagedPartitions:
    """Stage `rows` partitioned by `partition_col`, whose values must be in `[0, n)`."""
    return stage_without_shuffle(
        rows.repartition(estimate_task_count(rows.sparkSession, n, 1), partition_col),
        partition_col,
        n,
    )


def stage_hash_partitions(
    rows: DataFrame, key: str, n_rows: int, part_rows: int
) -> StagedPartitions:
    """Stage `n_rows` rows, hash-partitioned by `key` with about `part_rows` rows per partition."""
    n = max(1, math.ceil(n_rows / part_rows))
    return stage_partitions(add_hash_bucket(rows, key, n, "_hand"), "_hand", n)


def map_tiles(
    spark: SparkSession,
    shards: StagedPartitions,
    blocks: StagedPartitions,
    answer: Callable[[Iterator[pa.Table], pa.Table], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Process every shard-block pair by calling `answer` with a group of shards and one block.

    Empty partitions are skipped. There are only about as many calls as partitions, so a result
    limited to each task's top rows does not grow with the number of tiles either.
    """
    n_groups = min(
        shards.n,
        math.ceil(estimate_task_count(spark, shards.n + blocks.n, 1) / blocks.n),
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            block_id, group_id = divmod(task_id, n_groups)
            if block := blocks.read(block_id):
                shard_tables = filter(
                    None, map(shards.read, range(group_id, shards.n, n_groups))
                )
                for result in answer(shard_tables, block):
                    yield from result.to_batches()

    n_tasks = blocks.n * n_groups
    return spark.range(0, n_tasks, 1, n_tasks).mapInArrow(process_batches, schema)


def estimate_partition_count(spark: SparkSession, n_rows: int, part_rows: int) -> int:
    """Return a partition count for at most `part_rows` rows each, raised to use idle cores."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // MIN_PART_ROWS)
    return max(1, parallelism, math.ceil(n_rows / part_rows))


def map_partition_ids(
    spark: SparkSession,
    n: int,
    answer: Callable[[int], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Call `answer` for each partition ID in `[0, n)`, one per task, and return all its rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            for result in answer(partition_id):
                yield from result.to_batches()

    return spark.range(0, n, 1, n).mapInArrow(process_batches, schema)


def apply_per_partition(
    rows: DataFrame,
    partition_col: str,
    n: int,
    answer: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `answer` with each ID in `partition_col` and its rows; IDs must be in `[0, n)`."""
    groups = rows.repartitionById(n, partition_col).groupBy(partition_col)
    return groups.applyInArrow(lambda key, group: answer(key[0].as_py(), group), schema)
