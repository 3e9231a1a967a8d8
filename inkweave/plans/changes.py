"""Apply change data capture (CDC) feeds to stored tables idempotently and in any arrival order.

Stored rows and changes both have a `live` flag (false for deletes) and a sortable `version` (null
for rows that have never changed). Deleted rows are kept as tombstones, so an older change cannot
restore them.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage

MAX_SKIPPED_RANGES = 32
INITIAL_CDC_COLUMNS = (
    "true AS live",
    "CAST(NULL AS struct<at: timestamp, id: bigint>) AS version",
)


def version_expr(timestamp_col: str, change_id_col: str) -> str:
    """Build the SQL for a change's `version` column, which sorts by timestamp, then change id."""
    return f"named_struct('at', {timestamp_col}, 'id', {change_id_col}) AS version"


def filter_by_keys(
    stored: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return stored rows whose key is in `changes`. A small batch only needs a scan of `stored`."""
    return lookup(stored, changes.select(*key_cols).distinct(), key_cols, "semi")


def prune_to_time_slots(
    history: DataFrame, changes: DataFrame, slot_col: str
) -> DataFrame:
    """Return a superset of the `history` rows whose time slot number `slot_col` is in `changes`.

    The longest ranges of unchanged slots are filtered out, which lets the scan skip their files.
    A late-arriving row therefore requires reading only its own slot, not all subsequent history.
    """
    gaps = (
        changes.select(slot_col)
        .distinct()
        .selectExpr(
            f"lag({slot_col}) OVER (ORDER BY {slot_col}) AS before",
            f"{slot_col} AS after",
        )
        .orderBy(F.expr("after - before").desc_nulls_first())
        .limit(MAX_SKIPPED_RANGES)
        .collect()
    )
    conditions = [
        (F.col(slot_col) <= gap_start) | (F.col(slot_col) >= gap_end)
        for gap_start, gap_end in gaps
    ]
    return history.filter(reduce(operator.and_, conditions, F.lit(bool(gaps))))


def get_pending_changes(
    changes: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest change if it is newer than the stored row, with `was_live` added."""
    payload_cols = [column for column in changes.columns if column not in key_cols]
    latest_changes = (
        changes.groupBy(*key_cols)
        .agg(F.max_by(F.struct(*payload_cols), "version").alias("latest"))
        .select(*key_cols, "latest.*")
    )
    stored_state = filter_by_keys(stored, changes, key_cols).selectExpr(
        *key_cols, "live AS was_live", "version AS stored_version"
    )
    return (
        latest_changes.join(stored_state, list(key_cols), "left")
        .filter("stored_version IS NULL OR version > stored_version")
        .selectExpr(*changes.columns, "coalesce(was_live, false) AS was_live")
    )


def apply_count_increments(
    stored: DataFrame, increments: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return new totals for the keys in `increments`, which has the same columns as `stored`."""
    sum_exprs = [
        F.sum(column).alias(column)
        for column in stored.columns
        if column not in key_cols
    ]
    net_increments = stage(increments.groupBy(*key_cols).agg(*sum_exprs))
    return (
        net_increments.unionByName(filter_by_keys(stored, net_increments, key_cols))
        .groupBy(*key_cols)
        .agg(*sum_exprs)
    )
