"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "book_lines": "book_id bigint, line_no bigint, line string",
    "tagged_sentences": (
        "sentence_id bigint, tokens array<string>, word_classes array<string>, "
        "chunk_tags array<string>"
    ),
    "stop_words": "word string",
    "plot_summaries": "line_no bigint, movie_id bigint, summary string",
    "summary_edits": (
        "edit_id bigint, movie_id bigint, change_kind string, summary string, edited_at timestamp"
    ),
    "movie_metadata": (
        "line_no bigint, movie_id bigint, catalog_key string, title string, "
        "release_date string, genre string"
    ),
    "search_queries": "query_id bigint, query_text string",
    "search_log": (
        "search_id bigint, user_id string, query_text string, opened_movie_id bigint, "
        "searched_at timestamp"
    ),
    "friend_lists": "line_no bigint, user_id string, friend_ids string",
    "friend_events": (
        "event_id bigint, user_id string, friend_id string, change_kind string, "
        "changed_at timestamp"
    ),
    "text_messages": (
        "message_id bigint, category string, message string, sender_id string, "
        "recipient_id string, sent_at timestamp"
    ),
    "upload_files": "file_id bigint, feed string, body string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

MAX_STOP_WORDS = 50_000
BYTES_PER_MICRO_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, either a Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read `location` with the declared schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table `name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table `name` from `data_dir` as a file stream with bounded micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
    # The file source requires a folder or a glob; the braces turn the path into a glob.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def collect_stop_words(words: DataFrame) -> frozenset[str]:
    """Collect a stop word column into a set, size-limited since it is inlined in expressions."""
    rows = words.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
    return frozenset(row[0] for row in rows if row[0])


def load_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Load the stop words from `data_dir`."""
    return collect_stop_words(load_table(spark, data_dir, "stop_words"))


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame of literal rows whose size the planner knows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
