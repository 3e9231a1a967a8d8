"""Ranking, row numbering and prefix sums that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage

SECTION_SIZE = 64

SortOrder = Sequence[Column | str]


def score_desc(column: str, decimals: int = 6) -> Column:
    """Return a descending sort key, rounded to ignore floating-point noise from summation order."""
    # Spark's `round` would convert to a decimal string for every row.
    return F.expr(f"floor(({column}) * 1e{decimals} + 0.5D)").desc()


def top_k(df: DataFrame, group: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank` column.

    Spark limits each input partition to `k` rows per group before the shuffle, so skewed groups are
    safe as long as `k` is within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        df.withColumn("rank", rank)
        .filter(f"rank <= {int(k)}")
        .withColumn("rank", F.expr("CAST(rank AS bigint)"))
    )


def last_n_rows(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Return the `n` rows with the largest `key`, in ascending order."""
    return df.orderBy(F.desc(key)).limit(n).orderBy(key)


def add_row_numbers(
    df: DataFrame,
    order: SortOrder,
    name: str,
    group: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number the rows of each group consecutively from `start`; `order` must have no ties.

    Rows are range-partitioned and sorted, so a large group spans many partitions. Each partition is
    numbered locally, and a window over one summary row per partition and group supplies the
    offsets. Without groups there is only one offset per partition, so the offsets are broadcast.
    """
    sorted_df = stage(
        df.orderBy(*group, *order).selectExpr(
            "*",
            "spark_partition_id() AS _task",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_by = f"PARTITION BY {', '.join(group)}" if group else ""
    partition_offsets = (
        sorted_df.groupBy(*group, "_task")
        .agg(F.expr("count(*) AS _rows"), F.expr("min(_serial) AS _first"))
        .selectExpr(
            *group,
            "_task",
            f"sum(_rows) OVER ({partition_by} ORDER BY _task) - _rows - _first AS _shift",
        )
    )
    if not group:
        partition_offsets = F.broadcast(partition_offsets)
    return lookup(sorted_df, partition_offsets, [*group, "_task"]).select(
        *df.columns, F.expr(f"_serial + _shift + {start} AS {name}")
    )


def collect_sorted_lists(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Collect each key's non-null values into a sorted array, returning `(key, name)`.

    Long lists are sorted in parallel across range partitions; the final task only concatenates the
    sorted chunks.
    """
    return (
        df.repartitionByRange(key, value)
        .selectExpr(key, value, "spark_partition_id() AS _stretch")
        .groupBy(key, "_stretch")
        .agg(F.expr(f"sort_array(collect_list({value})) AS _values"))
        .groupBy(key)
        .agg(F.expr(f"flatten(sort_array(collect_list(_values))) AS {name}"))
    )


def offsets(df: DataFrame, order: SortOrder, size: str, name: str) -> DataFrame:
    """Add `name`, the exclusive prefix sum of the column `size`; `order` must have no ties.

    Rows are range-partitioned, sorted and summed within each partition. The global window only
    processes one total per partition.
    """
    sorted_df = stage(
        df.orderBy(*order).selectExpr("*", "spark_partition_id() AS _task")
    )
    partition_offsets = (
        sorted_df.groupBy("_task")
        .agg(F.expr(f"sum({size}) AS _total"))
        .selectExpr("_task", "sum(_total) OVER (ORDER BY _task) - _total AS _shift")
    )
    local_offset = F.sum(size).over(
        Window.partitionBy("_task").orderBy(*order)
    ) - F.col(size)
    return sorted_df.join(F.broadcast(partition_offsets), "_task").select(
        *df.columns, (local_offset + F.col("_shift")).alias(name)
    )


def add_prefix_sums(df: DataFrame, key: str, position: str, **totals: str) -> DataFrame:
    """For each `name=column`, add the exclusive prefix sum per `key`, ordered by `position`.

    Positions must be integers, unique within a key. Rows are windowed in sections of `SECTION_SIZE`
    positions, so the per-key window only processes one totals row per section. `df` is read twice.
    """

    def prefix_sum_sql(column: str, partition: str, order: str) -> str:
        return (
            f"sum({column}) OVER (PARTITION BY {partition} ORDER BY {order}) - {column}"
        )

    rows = df.withColumn("_section", F.expr(f"{position} DIV {SECTION_SIZE}"))
    section_offsets = (
        rows.groupBy(key, "_section")
        .agg(*(F.expr(f"sum({column}) AS {name}") for name, column in totals.items()))
        .selectExpr(
            key,
            "_section",
            *(f"{prefix_sum_sql(n, key, '_section')} AS {n}" for n in totals),
        )
        .filter(" OR ".join(f"{name} != 0" for name in totals))
    )
    sum_exprs = (
        f"coalesce({name}, 0) + {prefix_sum_sql(column, f'{key}, _section', position)} AS {name}"
        for name, column in totals.items()
    )
    return rows.join(section_offsets, [key, "_section"], "left").selectExpr(
        *df.columns, *sum_exprs
    )
