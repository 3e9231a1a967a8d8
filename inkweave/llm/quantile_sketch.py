"""Mergeable quantile sketches of non-negative values, stored as `(*keys, bucket, n)` tables.

Buckets grow geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so every estimate is within
`RELATIVE_ERROR` of the true quantile, and a sketch has at most a few hundred rows per order of
magnitude. Merging sums the bucket counts, so it is lossless and independent of row order and
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold fall in bucket 0 and are treated as zero.
ZERO_THRESHOLD = 1e-4


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of `value_col` for each combination of `keys`, ignoring null values."""
    log_value = f"ln(greatest({value_col} / {double_literal(ZERO_THRESHOLD)}, 1))"
    bucket_expr = f"int(ceil({log_value} / {double_literal(math.log(BUCKET_GROWTH_FACTOR))})) AS bucket"
    non_null = df.filter(f"{value_col} IS NOT NULL")
    return non_null.groupBy(*keys, F.expr(bucket_expr)).agg(F.expr("count(*) AS n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.expr("sum(n) AS n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return `(*keys, n, *quantiles)` with each sketch's total count and named quantile estimates."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bucket_value = f"pow({double_literal(BUCKET_GROWTH_FACTOR)}, bucket) * {ZERO_THRESHOLD * (1 - RELATIVE_ERROR)!r}D"
    return (
        sketches.selectExpr(
            *keys,
            "n",
            f"if(bucket = 0, 0, {bucket_value}) AS estimate",
            f"sum(n) OVER ({partition_by} ORDER BY bucket) / sum(n) OVER ({partition_by}) AS reached",
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            *(
                F.expr(
                    f"min(if(reached >= {double_literal(quantile)}, estimate, NULL)) AS {name}"
                )
                for name, quantile in quantiles.items()
            ),
        )
    )
