"""Text feed queries: upload audits, rejected lines and exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkweave.jobs import exports
from inkweave.plans.staging import new_shared_path
from inkweave.sources import feeds, uploads
from inkweave.sources.store import TableStore
from inkweave.sources.tables import load_table, table_path
from inkweave.sources.text_files import read_lines


def _export_and_read_lines(
    spark: SparkSession, export: Callable[..., DataFrame], table: str, **options: str
) -> DataFrame:
    output_path = new_shared_path(spark, "export")
    export(spark, table, output_path, **options)
    return read_lines(spark, TableStore(spark, output_path).properties["files"])


def audit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's line counts by status, line endings, and whether it is a duplicate."""
    return uploads.audit(load_table(spark, data_dir, "upload_files"))


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that violate their feed's format, with the rejection reason."""
    return uploads.rejected_lines(load_table(spark, data_dir, "upload_files"))


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as a tab-separated feed and read it back."""
    corpus_path = table_path(data_dir, "plot_summaries")
    lines = _export_and_read_lines(spark, exports.export_summaries, corpus_path)
    parsed = feeds.parse_summaries(lines, integer_ids=True)
    return parsed.accepted.selectExpr("doc_id AS movie_id", "summary")


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's top ten recommendations as adjacency lists and read them back."""
    friends_path = table_path(data_dir, "friend_lists")
    parsed = feeds.parse_adjacency(
        _export_and_read_lines(spark, exports.export_recommendations, friends_path)
    )
    return parsed.accepted.selectExpr("user_id", "friend_ids AS candidate_ids")


def export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled messages as gzip-compressed CSV files and read them back."""
    messages_path = table_path(data_dir, "text_messages")
    lines = _export_and_read_lines(
        spark, exports.export_messages, messages_path, compression="gzip"
    )
    return feeds.parse_messages(lines).accepted.select("category", "message")
