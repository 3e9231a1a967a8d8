"""Parse text files uploaded as `(file_id, feed, body)` table rows.

Each body is split into lines and parsed like a file on disk, without being written out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import is_in, text_literal
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.ranking import offsets
from inkweave.plans.staging import stage
from inkweave.sources import feeds
from inkweave.sources.feeds import ParseResult

BYTE_ORDER_MARK = "\ufeff"
LINE_END = r"\r\n|\r|\n"
# The book and query feeds accept every line, so they need no validation.
PARSERS = {
    "book": ParseResult,
    "queries": ParseResult,
    "summaries": feeds.parse_summaries,
    "titles": feeds.parse_titles,
    "friends": feeds.parse_adjacency,
    "messages": feeds.parse_messages,
}


def _with_lines(uploads: DataFrame) -> DataFrame:
    """Add the byte-order mark flag `has_mark`, the `text` without the BOM and its `lines` array."""
    split_expr = f"split(text, {text_literal(LINE_END)})"
    return (
        uploads.selectExpr("file_id", "feed", "coalesce(body, '') AS body")
        .selectExpr("*", f"startswith(body, '{BYTE_ORDER_MARK}') AS has_mark")
        .selectExpr("*", "if(has_mark, substr(body, 2), body) AS text")
        .selectExpr("*", f"{split_expr} AS pieces")
        .selectExpr(
            "*",
            "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = '')) lines",
        )
    )


def extract_feed_lines(
    uploads: DataFrame, feed: str, positions: bool = False
) -> DataFrame:
    """Return the lines of one feed's files in the same format as `text_files.read_lines`."""
    files = _with_lines(
        repartition_small_scan(uploads.filter(F.col("feed") == feed), "file_id")
    )
    lines = files.selectExpr("file_id", "posexplode_outer(lines) AS (i, line)").filter(
        "i >= 0"
    )
    if not positions:
        return lines.selectExpr("file_id", "bigint(i) AS line_no", "line")
    line_counts = stage(files.selectExpr("file_id", "size(lines) AS n"))
    return lookup(
        lines, offsets(line_counts, ["file_id"], "n", "first"), "file_id"
    ).selectExpr("file_id", "bigint(i) AS line_no", "first + i AS position", "line")


def _parse_feeds(uploads: DataFrame) -> dict[str, ParseResult]:
    return {
        feed: parser(extract_feed_lines(uploads, feed))
        for feed, parser in PARSERS.items()
    }


def rejected_lines(uploads: DataFrame) -> DataFrame:
    """Return `(feed, file_id, line_no, line, reason)` for each malformed line."""
    rejected = (
        parsed.rejected.select(F.lit(feed).alias("feed"), "*")
        for feed, parsed in _parse_feeds(uploads).items()
        if parsed.rejected is not None
    )
    return reduce(DataFrame.union, rejected)


def get_accepted_records(uploads: DataFrame) -> dict[str, DataFrame]:
    """Return the valid records as `(file_id, line_no, *fields)`, keyed by feed."""
    return {feed: parsed.accepted for feed, parsed in _parse_feeds(uploads).items()}


def build_feed_tables(uploads: DataFrame) -> dict[str, DataFrame]:
    """Build the tables that the six ingestion jobs would produce, keyed by table name."""
    accepted = get_accepted_records(uploads)
    return {
        "lines": accepted["book"],
        "summaries": accepted["summaries"],
        "titles": feeds.deduplicate_titles(accepted["titles"]),
        "queries": feeds.parse_queries(
            extract_feed_lines(uploads, "queries", positions=True)
        ),
        "adjacency": accepted["friends"],
        "messages": accepted["messages"],
    }


def profile_files(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its line counts and encoding details.

    `n_lines` is the sum of `n_accepted`, `n_rejected` and `n_skipped`. Skipped lines are CSV
    headers, empty lines and all lines of an unknown feed. `line_ends` lists the line endings found,
    such as `CRLF+LF`. `digest` is the SHA-256 of the body, or null if the body is empty.
    """
    line_endings = {"CR": r"\r(?!\n)", "CRLF": r"\r\n", "LF": r"(?<!\r)\n"}
    line_endings_sql = ", ".join(
        f"if(text RLIKE {text_literal(p)}, '{n}', NULL)"
        for n, p in line_endings.items()
    )
    files = stage(
        _with_lines(repartition_small_scan(uploads, "file_id")).selectExpr(
            "file_id",
            "feed",
            "bigint(size(lines)) AS n_lines",
            "has_mark AS has_byte_order_mark",
            f"concat_ws('+', {line_endings_sql}) AS line_ends",
            "sha2(nullif(body, ''), 256) AS digest",
        )
    )
    validation_results = (
        rows.select("file_id", F.lit(rows is parsed.accepted).alias("is_accepted"))
        for parsed in _parse_feeds(uploads).values()
        if parsed.rejected is not None
        for rows in parsed
    )
    counts = (
        reduce(DataFrame.union, validation_results)
        .groupBy("file_id")
        .agg(
            F.expr("count_if(is_accepted) AS n_sound"),
            F.expr("count_if(NOT is_accepted) n_bad"),
        )
    )
    accepts_all_lines = is_in(
        "feed", (feed for feed, parser in PARSERS.items() if parser is ParseResult)
    )
    return files.join(counts, "file_id", "left").selectExpr(
        "file_id",
        "feed",
        "n_lines",
        f"if({accepts_all_lines}, n_lines, coalesce(n_sound, 0)) AS n_accepted",
        "coalesce(n_bad, 0) AS n_rejected",
        "n_lines - n_accepted - n_rejected AS n_skipped",
        "line_ends",
        "has_byte_order_mark",
        "digest",
    )


def with_copies(profiles: DataFrame) -> DataFrame:
    """Replace `digest` with `copy_of`: a duplicate's first identical file in the same feed."""
    originals = profiles.groupBy("feed", "digest").agg(
        F.expr("min(file_id) AS first_id")
    )
    return lookup(profiles, originals, ["feed", "digest"], "left").selectExpr(
        *profiles.drop("digest").columns, "nullif(first_id, file_id) AS copy_of"
    )


def audit(uploads: DataFrame) -> DataFrame:
    """Run `profile_files` and link duplicates to their originals. Empty files are never linked."""
    return with_copies(stage(profile_files(uploads)))
