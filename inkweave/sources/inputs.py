"""Readers for job inputs stored as either Parquet tables or raw text files.

Both formats return the columns that the jobs need from the declared table schema.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from inkweave.plans.filesystem import Location
from inkweave.sources import feeds
from inkweave.sources.feeds import ParseResult
from inkweave.sources.store import TableStore
from inkweave.sources.tables import read_parquet, collect_stop_words
from inkweave.sources.text_files import read_lines


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Check whether `location` is named `*.parquet` or is a flat or partitioned Parquet folder."""
    location = location.rstrip("/")
    return location.endswith(".parquet") or any(
        Location(spark, f"{location}/{pattern}").last_match()
        for pattern in ("*.parquet", "*=*")
    )


def _read_lines_with_positions(spark: SparkSession, location: str) -> DataFrame:
    return read_lines(spark, location, positions=True)


def read_stop_words(spark: SparkSession, location: str | None) -> frozenset[str]:
    """Read stop words from a table or text file (one per line); default to Spark's English list."""
    if location is None:
        return frozenset(StopWordsRemover.loadDefaultStopWords("english"))
    if is_parquet(spark, location):
        return collect_stop_words(read_parquet(spark, location, "stop_words"))
    return collect_stop_words(
        spark.read.text(location).selectExpr("lower(trim(value))")
    )


def read_books(spark: SparkSession, location: str) -> DataFrame:
    """Read books as `(book_id, line_no, line)`. Each text file is one book, keyed by its path."""
    if is_parquet(spark, location):
        return read_parquet(spark, location, "book_lines")
    return read_lines(spark, location).selectExpr(
        "file_id AS book_id", "line_no", "line"
    )


def read_summaries(spark: SparkSession, location: str) -> ParseResult:
    """Read plot summaries as `(line_no, movie_id, summary)`."""
    if is_parquet(spark, location):
        return ParseResult(read_parquet(spark, location, "plot_summaries"))
    accepted, rejected = feeds.parse_summaries(
        _read_lines_with_positions(spark, location), integer_ids=True
    )
    return ParseResult(
        accepted.selectExpr("position AS line_no", "doc_id AS movie_id", "summary"),
        rejected,
    )


def read_titles(spark: SparkSession, location: str) -> ParseResult:
    """Read movie titles as `(line_no, movie_id, title)`."""
    if is_parquet(spark, location):
        return ParseResult(read_parquet(spark, location, "movie_metadata"))
    accepted, rejected = feeds.parse_titles(
        _read_lines_with_positions(spark, location), integer_ids=True
    )
    return ParseResult(
        accepted.selectExpr("position AS line_no", "doc_id AS movie_id", "title"),
        rejected,
    )


def read_queries(spark: SparkSession, location: str) -> DataFrame:
    """Read search queries as `(query_id, query_text)`."""
    if is_parquet(spark, location):
        return read_parquet(spark, location, "search_queries")
    return feeds.parse_queries(_read_lines_with_positions(spark, location)).select(
        "query_id", "query_text"
    )


def read_friend_lists(spark: SparkSession, location: str) -> ParseResult:
    """Read friend lists as `(line_no, user_id, friend_ids)`, with comma-separated friend IDs."""
    if is_parquet(spark, location):
        return ParseResult(read_parquet(spark, location, "friend_lists"))
    accepted, rejected = feeds.parse_adjacency(
        _read_lines_with_positions(spark, location)
    )
    columns = (
        "position AS line_no",
        "user_id",
        "array_join(friend_ids, ',') AS friend_ids",
    )
    return ParseResult(accepted.selectExpr(*columns), rejected)


def read_messages(spark: SparkSession, location: str) -> ParseResult:
    """Read messages as `(message_id, category, message)`. For CSV, the ID is the line position."""
    if is_parquet(spark, location):
        return ParseResult(read_parquet(spark, location, "text_messages"))
    accepted, rejected = feeds.parse_messages(
        _read_lines_with_positions(spark, location)
    )
    return ParseResult(
        accepted.selectExpr("position AS message_id", "category", "message"), rejected
    )


def build_quarantine_tables(**inputs: ParseResult) -> dict[str, DataFrame]:
    """Return each input's rejected lines as a table to commit alongside the job's output."""
    return {
        f"rejected_{name}": parsed.rejected
        for name, parsed in inputs.items()
        if parsed.rejected is not None
    }


def commit_quarantine(store: TableStore, **inputs: ParseResult) -> None:
    """Write the tables from `build_quarantine_tables`, if any, in a separate commit."""
    if tables := build_quarantine_tables(**inputs):
        store.commit(tables)
