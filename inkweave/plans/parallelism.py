"""Parallelism helpers for workloads where input size is a poor estimate of compute cost."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8
MAX_TASKS = 100_000
MIN_BYTES_PER_TASK = 128 * 1024
MAX_UNREDUCED_BYTES = 8 * 1024**2


def estimate_task_count(spark: SparkSession, n_rows: float, rows_per_task: int) -> int:
    """Return a task count that scales with `n_rows`, with at least one task per core."""
    n_tasks = min(MAX_TASKS, math.ceil(n_rows / rows_per_task))
    return max(spark.sparkContext.defaultParallelism, n_tasks)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the file size for a plain scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _repartition_if_small(
    df: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    n_bytes = estimate_size_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(n_tasks, *keys) if n_tasks > 1 and n_bytes <= max_bytes else df
    )


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small table across the available cores before expensive per-row work.

    A few large row groups would otherwise be processed by only a few tasks. A table large enough
    to use all cores is returned unchanged, so large inputs never incur an extra shuffle.
    """
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return _repartition_if_small(
        df, unique_key, spark.sparkContext.defaultParallelism * split_bytes
    )


def repartition_for_grouping(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table by `keys`, replacing the shuffle of the following aggregation.

    Spark would coalesce that shuffle into one partition. The keys may be skewed, so this only
    applies up to `MAX_UNREDUCED_BYTES`; larger tables are partially aggregated before the shuffle.
    """
    return _repartition_if_small(df, keys, MAX_UNREDUCED_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group; return the results."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
