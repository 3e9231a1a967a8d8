"""Streaming jobs that read a data directory's tables as new Parquet files are appended.

By default a job processes all available data and stops, and the next run with the same output
resumes where it left off. Set `every` to a trigger interval, such as "1 minute", to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkweave.operators.classify.messages import SpamFilter
from inkweave.operators.search import stored
from inkweave.operators.search.catalog import build_plot_documents
from inkweave.sources.store import TableStore
from inkweave.sources.tables import load_stop_words, load_table, stream_table
from inkweave.streaming import books, feeds, friends, messages, search, sessions


def filter_messages(
    spark: SparkSession, data: str, model: str, output: str, every: str | None = None
) -> DataFrame:
    """Classify incoming messages with a saved spam filter and write each to its category folder."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "text_messages")
    spam_filter = SpamFilter.load(TableStore(spark, model))
    messages.deliver_messages(stream_df, spam_filter, store, every).awaitTermination()
    return messages.read_deliveries(store)


def track_word_counts(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the word counts for each message category."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "text_messages")
    stop_words = load_stop_words(spark, data)
    messages.track_word_counts(stream_df, stop_words, store, every).awaitTermination()
    return messages.read_word_counts(store)


def number_messages(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Assign a stable, consecutive row ID to each incoming message."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "text_messages")
    messages.assign_row_ids(stream_df, store, every).awaitTermination()
    return messages.read_row_ids(store)


def answer_searches(
    spark: SparkSession, data: str, index: str, output: str, every: str | None = None
) -> DataFrame:
    """Answer each incoming search query with the top-ranked movie from a saved index."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "search_log")
    search.answer_searches(
        stream_df, TableStore(spark, index), store, every
    ).awaitTermination()
    return search.read_answers(store)


def raise_alerts(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Raise an alert whenever an incoming summary contains all terms of a saved query."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "summary_edits")
    queries_df = load_table(spark, data, "search_queries").toDF("query_id", "text")
    stop_words = load_stop_words(spark, data)
    search.raise_alerts(
        stream_df, queries_df, stop_words, store, every
    ).awaitTermination()
    return search.read_alerts(store)


def track_index(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Update an index and its term statistics, building it from the summaries on the first run."""
    store = TableStore(spark, output)
    if "postings" not in store.tables:
        docs_df = build_plot_documents(load_table(spark, data, "plot_summaries"))
        stored.create_index(
            store, docs_df, load_stop_words(spark, data), with_norms=False
        )
    search.track_index(
        stream_table(spark, data, "summary_edits"), store, every
    ).awaitTermination()
    return stored.load_index(store).dictionary()


def track_trends(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Track the top ten search terms in each one-day sliding window."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "search_log")
    search.track_trends(
        stream_df, load_stop_words(spark, data), store, every
    ).awaitTermination()
    return search.read_trends(store)


def track_sessions(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Sessionize incoming search events."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "search_log")
    sessions.track_sessions(stream_df, store, every).awaitTermination()
    return sessions.read_sessions(store)


def track_entities(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update named entity counts as book files arrive."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "upload_files")
    books.track_entities(
        stream_df, load_stop_words(spark, data), store, every
    ).awaitTermination()
    return books.read_entity_counts(store)


def track_friend_counts(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Update each user's friend and follower counts, bootstrapping from the friend lists."""
    store = TableStore(spark, output)
    stream_df = stream_table(spark, data, "friend_events")
    if "counts" not in store.tables:
        friends.create_friend_counts(store, load_table(spark, data, "friend_lists"))
    friends.track_friend_counts(stream_df, store, every).awaitTermination()
    return store.read("counts")


def track_follow_ups(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Count the follow-up messages sent within an hour of each new friendship."""
    store = TableStore(spark, output)
    events_df, messages_df = (
        stream_table(spark, data, name) for name in ("friend_events", "text_messages")
    )
    friends.track_follow_ups(events_df, messages_df, store, every).awaitTermination()
    return friends.read_follow_ups(store)


def track_uploads(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Ingest files from all six feeds as they arrive and return a per-file report."""
    store = TableStore(spark, output)
    feeds.track_uploads(
        stream_table(spark, data, "upload_files"), store, every
    ).awaitTermination()
    return feeds.read_files(store)
