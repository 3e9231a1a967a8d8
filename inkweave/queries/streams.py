"""Queries that run the streaming jobs until all input in the data directory is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkweave.jobs import streams as jobs
from inkweave.jobs.search import build_index
from inkweave.jobs.spam import train_filter
from inkweave.plans.staging import new_shared_path
from inkweave.sources.tables import table_path


def stream_spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming messages and return the category each was routed to."""
    model_path = new_shared_path(spark, "spam-filter")
    stop_words_path = table_path(data_dir, "stop_words")
    train_filter(
        spark, table_path(data_dir, "text_messages"), model_path, stop_words_path
    )
    return jobs.filter_messages(
        spark, data_dir, model_path, new_shared_path(spark, "inbox")
    ).drop("message")


def stream_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain word counts per category as labelled messages arrive."""
    return jobs.track_word_counts(
        spark, data_dir, new_shared_path(spark, "word-counts")
    )


def stream_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable, consecutive IDs to messages, ordered by arrival and then by send time."""
    return jobs.number_messages(spark, data_dir, new_shared_path(spark, "row-ids"))


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked movie for each incoming search."""
    index_path = new_shared_path(spark, "index")
    stop_words_path = table_path(data_dir, "stop_words")
    build_index(
        spark, table_path(data_dir, "plot_summaries"), index_path, stop_words_path
    )
    return jobs.answer_searches(
        spark, data_dir, index_path, new_shared_path(spark, "answers")
    )


def stream_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming summary that contains all terms of a standing query."""
    return jobs.raise_alerts(spark, data_dir, new_shared_path(spark, "alerts"))


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the index's term statistics as summaries are inserted, updated and deleted."""
    return jobs.track_index(spark, data_dir, new_shared_path(spark, "index")).drop("n")


def stream_query_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most searched terms in each one-day sliding window."""
    return jobs.track_trends(spark, data_dir, new_shared_path(spark, "trends"))


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming searches into user sessions."""
    return jobs.track_sessions(spark, data_dir, new_shared_path(spark, "sessions"))


def stream_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain named entity counts as book files arrive."""
    return jobs.track_entities(spark, data_dir, new_shared_path(spark, "names"))


def stream_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain friend and follower counts per user as friendships change."""
    return jobs.track_friend_counts(
        spark, data_dir, new_shared_path(spark, "friend-counts")
    )


def stream_new_friend_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages sent to each new friend within an hour of adding them."""
    return jobs.track_follow_ups(spark, data_dir, new_shared_path(spark, "follow-ups"))


def stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming file into its feed's tables and report the outcome of its lines."""
    return jobs.track_uploads(spark, data_dir, new_shared_path(spark, "feeds"))
