"""Writers for the text formats that `feeds` parses. Each task writes its own files.

No format can escape line endings, and the tab-separated formats have no escaping at all. Rows that
would not round-trip are skipped and returned with a rejection `reason`. The output folder must not
exist yet. Files written with a `compression` such as `gzip` are decompressed automatically on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkweave.functions.literals import text_literal
from inkweave.sources.feeds import add_rejection_reason

# Readers strip a byte-order mark at the start of a file, so a field must not begin with one.
FORBIDDEN_FIELD_PATTERN = r"[\t\r\n]|\A\ufeff"


def _not_matching_expr(column: str, pattern: str) -> str:
    return f"coalesce(NOT {column} RLIKE {text_literal(pattern)}, false)"


def _write_lines(
    validated: DataFrame, line_expr: str, folder: str, compression: str | None
) -> DataFrame:
    validated.filter("reason IS NULL").selectExpr(line_expr).write.text(
        folder, compression
    )
    return validated.filter("reason IS NOT NULL")


def write_summaries(
    summaries: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write `(doc_id, summary)` as tab-separated lines and return the rejected rows."""
    checks = {
        f"{column} is null or holds a separator": _not_matching_expr(
            f"string({column})", FORBIDDEN_FIELD_PATTERN
        )
        for column in ("doc_id", "summary")
    }
    line_expr = r"concat(doc_id, '\t', summary)"
    return _write_lines(
        add_rejection_reason(summaries, checks), line_expr, folder, compression
    )


def write_adjacency(
    lists: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write each `user_id` with its `friend_ids` array and return the rejected rows."""
    is_valid_entry = _not_matching_expr("entry", r"[\t\r\n,]|\A\z")
    checks = {
        "user_id is null or holds a separator": _not_matching_expr(
            "user_id", FORBIDDEN_FIELD_PATTERN
        ),
        "an entry is null or empty or holds a separator": (
            f"coalesce(forall(friend_ids, entry -> {is_valid_entry}), false)"
        ),
    }
    line_expr = r"concat(user_id, '\t', array_join(friend_ids, ','))"
    return _write_lines(
        add_rejection_reason(lists, checks), line_expr, folder, compression
    )


def write_messages(
    messages: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write `category` and `message` as CSV with a header and return the rejected rows.

    Empty strings are rejected because an empty field represents null.
    """
    checks = {
        f"{column} is empty or holds a line end": (
            f"{column} IS NULL OR {_not_matching_expr(column, r'[\r\n]|\A\z')}"
        )
        for column in ("category", "message")
    }
    validated = add_rejection_reason(messages, checks)
    accepted = validated.filter("reason IS NULL").selectExpr(
        "category Category", "message Message"
    )
    accepted.write.csv(
        folder,
        compression=compression,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return validated.filter("reason IS NOT NULL")
