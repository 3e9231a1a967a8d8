"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup
from inkweave.plans.ranking import offsets
from inkweave.plans.staging import stage

FILE_PATH = "_metadata.file_path"
NUMBER_IN_FILE_NAME = "CAST(substring_index(_metadata.file_name, '.', 1) AS bigint)"


def read_lines(
    spark: SparkSession,
    location: str,
    file_id: str = FILE_PATH,
    positions: bool = False,
) -> DataFrame:
    """Read a file, folder or glob as `(file_id, line_no, [position,] line)`.

    Lines end at LF, CRLF or CR, and a leading byte-order mark is dropped. `line_no` is the 0-based
    index within a file; the optional `position` is the index across all files in `file_id` order.
    Files are identified by path, or by `NUMBER_IN_FILE_NAME` for names like `17.txt`.

    Large files are read in parallel splits. Each split's starting offset comes from a prefix sum
    of the per-split line counts, which is also distributed.
    """
    lines = stage(
        spark.read.schema("line string")
        .text(location)
        .selectExpr(
            f"{file_id} AS file_id",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "line",
        )
    )
    split_offsets = (
        lines.groupBy("file_id", "split")
        .agg(F.expr("count(*) AS n"), F.expr("min(serial) AS first"))
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY file_id ORDER BY split) - n AS line_no"
        )
    )
    index_columns = ["line_no"]
    if positions:
        split_offsets = offsets(split_offsets, ["file_id", "split"], "n", "position")
        index_columns.append("position")
    return lookup(lines, stage(split_offsets), ["file_id", "split"]).selectExpr(
        "file_id",
        *(f"{column} + serial - first AS {column}" for column in index_columns),
        "line",
    )
