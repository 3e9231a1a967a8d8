"""Parsers for the line-based text feeds. Each parser takes the output of `read_lines`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import text_literal
from inkweave.functions.text import is_full_match

CSV_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
CSV_RECORD = f"({CSV_FIELD}),({CSV_FIELD})"


class ParseResult(NamedTuple):
    """Successfully parsed records and rejected lines.

    `rejected` has columns `(file_id, line_no, line, reason)`, or is None if no parsing was needed.
    """

    accepted: DataFrame
    rejected: DataFrame | None = None


def add_rejection_reason(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Add a `reason` column with the first key in `checks` whose condition is false, else null."""
    when_clauses = " ".join(
        f"WHEN NOT ({condition}) THEN {text_literal(reason)}"
        for reason, condition in checks.items()
    )
    return df.withColumn("reason", F.expr(f"CASE {when_clauses} END"))


def _parse(
    lines: DataFrame, field_exprs: list[str], checks: dict[str, str]
) -> ParseResult:
    """Select `field_exprs` from the lines that pass all `checks`, and reject the rest."""
    checked_lines = add_rejection_reason(lines, checks)
    return ParseResult(
        checked_lines.filter("reason IS NULL").selectExpr(
            "* EXCEPT (line, reason)", *field_exprs
        ),
        checked_lines.filter("reason IS NOT NULL").select(
            "file_id", "line_no", "line", "reason"
        ),
    )


def _tsv_field_expr(index: int) -> str:
    return f"get(split(line, '\\t', {index + 2}), {index})"


def _parse_catalog(
    lines: DataFrame, index: int, alias: str, integer_ids: bool
) -> ParseResult:
    id_expr = (
        f"try_cast({_tsv_field_expr(0)} AS bigint)"
        if integer_ids
        else _tsv_field_expr(0)
    )
    checks = {f"fewer than {index + 1} fields": f"{_tsv_field_expr(index)} IS NOT NULL"}
    if integer_ids:
        checks["id is not an integer"] = f"{id_expr} IS NOT NULL"
    return _parse(
        lines, [f"{id_expr} AS doc_id", f"{_tsv_field_expr(index)} AS {alias}"], checks
    )


def parse_summaries(lines: DataFrame, integer_ids: bool = False) -> ParseResult:
    """Parse `doc_id` and `summary` from TSV. Quotes are literal and extra fields are ignored."""
    return _parse_catalog(lines, 1, "summary", integer_ids)


def parse_titles(lines: DataFrame, integer_ids: bool = False) -> ParseResult:
    """Parse TSV metadata with `doc_id` in the first field and `title` in the third."""
    return _parse_catalog(lines, 2, "title", integer_ids)


def deduplicate_titles(titles: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with its first `title` and its line count, `n_lines`."""
    return titles.groupBy("doc_id").agg(
        F.expr("min_by(title, struct(file_id, line_no)) AS title"),
        F.expr("count(*) AS n_lines"),
    )


def parse_queries(lines: DataFrame) -> DataFrame:
    """Parse every line, including blank ones, as a query with its position as `query_id`."""
    return lines.selectExpr(
        "position AS query_id", "file_id", "line_no", "line AS query_text"
    )


def parse_adjacency(lines: DataFrame) -> ParseResult:
    """Parse `user_id` and comma-separated `friend_ids` from TSV, dropping empty friend IDs."""
    return _parse(
        lines,
        [
            f"{_tsv_field_expr(0)} AS user_id",
            f"array_remove(split({_tsv_field_expr(1)}, ','), '') AS friend_ids",
        ],
        {"fewer than 2 fields": f"{_tsv_field_expr(1)} IS NOT NULL"},
    )


def parse_messages(lines: DataFrame) -> ParseResult:
    """Parse `category` and `message` from two-column CSV, skipping each file's header line.

    Each record is a single line. Quotes inside quoted fields are escaped by doubling, backslashes
    are literal, and empty fields become null. Lines with malformed quoting are rejected, whereas
    Spark's CSV reader would parse them on a best-effort basis.
    """

    def csv_field_expr(group: int) -> str:
        raw = f"regexp_extract(line, {text_literal(CSV_RECORD)}, {group})"
        unquoted = f"""replace(substr({raw}, 2, length({raw}) - 2), '""', '"')"""
        return f"""nullif(if(startswith({raw}, '"'), {unquoted}, {raw}), '')"""

    return _parse(
        lines.filter("line_no > 0 AND line != ''"),
        [f"{csv_field_expr(1)} AS category", f"{csv_field_expr(2)} AS message"],
        {"not two well-formed fields": is_full_match("line", CSV_RECORD)},
    )
