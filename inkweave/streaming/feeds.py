"""Streaming ingestion of the text feeds, loading each file exactly once.

Each micro-batch parses only its own files, appends their records and upserts their titles into the
lookup table. Query IDs and the original of a duplicate file can change when a file arrives late, so
they are computed at read time from one profile row per file. The results therefore match a full
batch load, regardless of arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkweave.plans.joins import lookup
from inkweave.plans.ranking import offsets
from inkweave.sources.feeds import parse_queries
from inkweave.sources.store import Append, TableChanges, TableStore, Upsert
from inkweave.sources.uploads import (
    get_accepted_records,
    profile_files,
    rejected_lines,
    with_copies,
)
from inkweave.streaming.runner import start_stream

PLACE = "file_id bigint, line_no bigint"
PROFILE_SCHEMA = """file_id bigint, feed string, n_lines bigint, n_accepted bigint, n_rejected bigint,
    n_skipped bigint, line_ends string, has_byte_order_mark boolean, digest string"""
# Append-only tables, keyed by feed.
APPEND_TABLES = {
    "book": "lines",
    "summaries": "summaries",
    "queries": "query_lines",
    "friends": "adjacency",
    "messages": "messages",
}


def _read_stored_titles(store: TableStore) -> DataFrame:
    return store.read("titles", f"doc_id string, {PLACE}, title string, n_lines bigint")


def _merge_titles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged row for each `doc_id` in `incoming`: its first line and line count."""
    affected_rows = existing.join(
        incoming.select("doc_id").distinct(), "doc_id", "semi"
    )
    return (
        affected_rows.unionByName(incoming.selectExpr("*", "1L AS n_lines"))
        .groupBy("doc_id")
        .agg(
            F.expr("min(struct(file_id, line_no, title)) AS first"),
            F.expr("sum(n_lines) AS n"),
        )
        .selectExpr("doc_id", "first.*", "n AS n_lines")
    )


def track_uploads(
    uploads: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest `(file_id, feed, body)` uploads, updating all tables atomically per batch.

    File IDs are unique, so a re-uploaded file is loaded again; `read_files` flags the duplicate.
    """

    def build_changes(files: DataFrame) -> TableChanges:
        records = get_accepted_records(files)
        return {
            **{table: Append(records[feed]) for feed, table in APPEND_TABLES.items()},
            "titles": Upsert(
                _merge_titles(_read_stored_titles(store), records["titles"]), ["doc_id"]
            ),
            "rejected_lines": Append(rejected_lines(files)),
            "profiles": Append(profile_files(files)),
        }

    return start_stream(uploads, store, build_changes, trigger_interval)


def read_files(store: TableStore) -> DataFrame:
    """Return the `uploads.audit` report for all files loaded so far."""
    return with_copies(store.read("profiles", PROFILE_SCHEMA))


def read_titles(store: TableStore) -> DataFrame:
    """Read `(doc_id, title, n_lines)`, using each ID's first title in `file_id` order."""
    return _read_stored_titles(store).select("doc_id", "title", "n_lines")


def read_queries(store: TableStore) -> DataFrame:
    """Read `(query_id, file_id, line_no, query_text)` with consecutive IDs in `file_id` order."""
    line_counts = (
        store.read("profiles", PROFILE_SCHEMA)
        .filter("feed = 'queries'")
        .select("file_id", "n_lines")
    )
    lines = store.read("query_lines", f"{PLACE}, line string")
    lines_with_offsets = lookup(
        lines, offsets(line_counts, ["file_id"], "n_lines", "first"), "file_id"
    )
    return parse_queries(
        lines_with_offsets.selectExpr("*", "first + line_no AS position")
    )
