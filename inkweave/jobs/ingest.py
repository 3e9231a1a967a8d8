"""Jobs that ingest directories of text files into tables and quarantine malformed lines.

Each job writes its main table, plus `rejected_lines` if the format can have malformed lines. With
`numbered`, the file id is the number in a file name such as `17.txt`; otherwise it is the path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkweave.plans.staging import temporary_stages
from inkweave.sources import feeds
from inkweave.sources.feeds import ParseResult
from inkweave.sources.inputs import build_quarantine_tables
from inkweave.sources.store import TableStore
from inkweave.sources.tables import read_parquet
from inkweave.sources.text_files import FILE_PATH, NUMBER_IN_FILE_NAME, read_lines
from inkweave.sources.uploads import audit, rejected_lines, build_feed_tables


def _load(
    store: TableStore,
    folder: str,
    numbered: bool,
    table: str,
    parse: Callable[[DataFrame], ParseResult],
    positions: bool = False,
) -> DataFrame:
    file_id = NUMBER_IN_FILE_NAME if numbered else FILE_PATH
    with temporary_stages(store.spark):
        parsed = parse(read_lines(store.spark, folder, file_id, positions))
        store.commit({table: parsed.accepted, **build_quarantine_tables(lines=parsed)})
    return store.read(table)


def load_books(
    spark: SparkSession, folder: str, output: str, numbered: bool = False
) -> DataFrame:
    """Load plain-text books as numbered lines."""
    return _load(TableStore(spark, output), folder, numbered, "lines", ParseResult)


def load_summaries(
    spark: SparkSession, folder: str, output: str, numbered: bool = False
) -> DataFrame:
    """Load tab-separated plot summaries."""
    return _load(
        TableStore(spark, output), folder, numbered, "summaries", feeds.parse_summaries
    )


def load_titles(
    spark: SparkSession, folder: str, output: str, numbered: bool = False
) -> DataFrame:
    """Load tab-separated movie metadata as a lookup table with one title per id."""

    def parse(lines: DataFrame) -> ParseResult:
        titles, rejected = feeds.parse_titles(lines)
        return ParseResult(feeds.deduplicate_titles(titles), rejected)

    return _load(TableStore(spark, output), folder, numbered, "titles", parse)


def load_queries(
    spark: SparkSession, folder: str, output: str, numbered: bool = False
) -> DataFrame:
    """Load query files as one batch, assigning consecutive ids in file order."""

    def parse(lines: DataFrame) -> ParseResult:
        return ParseResult(feeds.parse_queries(lines))

    return _load(
        TableStore(spark, output), folder, numbered, "queries", parse, positions=True
    )


def load_friend_lists(
    spark: SparkSession, folder: str, output: str, numbered: bool = False
) -> DataFrame:
    """Load an adjacency table from lines of a user id, a tab and comma-separated friend ids."""
    return _load(
        TableStore(spark, output), folder, numbered, "adjacency", feeds.parse_adjacency
    )


def load_messages(
    spark: SparkSession, folder: str, output: str, numbered: bool = False
) -> DataFrame:
    """Load CSV files of labelled messages."""
    return _load(
        TableStore(spark, output), folder, numbered, "messages", feeds.parse_messages
    )


def load_uploads(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Load all six feeds from a table of uploaded files and return a per-file audit report."""
    files = read_parquet(spark, uploads, "upload_files")
    with temporary_stages(spark):
        tables = build_feed_tables(files) | {
            "rejected_lines": rejected_lines(files),
            "files": audit(files),
        }
        return TableStore(spark, output).commit(tables).read("files")
