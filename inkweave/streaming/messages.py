"""Streaming jobs that classify messages, assign row IDs and count terms in labelled messages."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkweave.functions.text import StopWords
from inkweave.operators.classify.messages import (
    IS_LABELLED,
    SpamFilter,
    message_terms_sql,
    assign_row_ids_by_time,
)
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage
from inkweave.sources.store import Append, TableChanges, TableStore, Upsert
from inkweave.sources.tables import create_literal_table
from inkweave.streaming.redelivery import first_deliveries
from inkweave.streaming.runner import start_stream

DELIVERY_SCHEMA = "message_id bigint, message string, predicted_category string"


def delivery_folder(category: str | None) -> str:
    """Return the name of the output table (and subfolder) for a predicted category."""
    return (
        "unclassified" if category is None else f"category-{quote(category, safe='')}"
    )


def read_deliveries(store: TableStore) -> DataFrame:
    """Read `(message_id, message, predicted_category)` from all `deliver_messages` tables."""
    empty_df = create_literal_table(store.spark, [], DELIVERY_SCHEMA)
    return reduce(DataFrame.unionByName, map(store.read, store.tables), empty_df)


def deliver_messages(
    messages: DataFrame,
    spam_filter: SpamFilter,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Classify each incoming message and append it exactly once to its category's table."""
    model = spam_filter.model
    categories = [model.categories[label] for label in model.trained_labels] or [None]

    def build_changes(batch: DataFrame) -> TableChanges:
        predictions = spam_filter.classify(batch).select(
            "message_id", "predicted_category"
        )
        classified = stage(batch.join(predictions, "message_id"))
        return {
            delivery_folder(category): Append(
                classified.filter(F.col("predicted_category").eqNullSafe(category))
            )
            for category in categories
        }

    deduplicated = messages.select("message_id", "message").transform(
        first_deliveries, "message_id"
    )
    return start_stream(deduplicated, store, build_changes, trigger_interval)


def read_word_counts(store: TableStore) -> DataFrame:
    """Read `(category, term, n, n_messages, category_messages)` from `track_word_counts`."""
    counts = store.read(
        "word_counts", "category string, term string, n bigint, n_messages bigint"
    )
    totals = counts.filter("term = ''").selectExpr(
        "category", "n_messages AS category_messages"
    )
    return lookup(counts.filter("term != ''"), totals, "category")


def track_word_counts(
    messages: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain term counts per category, upserting only the counts that each batch changes.

    An empty sentinel term is added to each message, so its row holds the category's message count.
    """
    # List all occurrences first (term frequency), then the distinct terms (document frequency).
    entries_expr = (
        "if(size(terms) > 0, concat(terms, array_distinct(terms), array('')), NULL)"
    )
    counts = (
        messages.filter(IS_LABELLED)
        .select("message_id", "category", "message")
        .transform(first_deliveries, "message_id")
        .selectExpr("category", f"{message_terms_sql(stop_words)} AS terms")
        .selectExpr(
            "category",
            "size(terms) AS n_occurrences",
            f"posexplode({entries_expr}) AS (pos, term)",
        )
        .groupBy("category", "term")
        .agg(
            F.expr("count_if(pos < n_occurrences) AS n"),
            F.expr("count_if(pos >= n_occurrences) AS n_messages"),
        )
    )

    def build_changes(updated_counts: DataFrame) -> TableChanges:
        return {"word_counts": Upsert(updated_counts, ["category", "term"])}

    return start_stream(
        counts, store, build_changes, trigger_interval, output_mode="update"
    )


def read_row_ids(store: TableStore) -> DataFrame:
    """Read the `(message_id, row_id)` mapping maintained by `assign_row_ids`."""
    return store.read("row_ids", "message_id bigint, row_id bigint")


def assign_row_ids(
    messages: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Assign stable, consecutive row IDs to incoming messages, starting at 0.

    Each batch is numbered by `assign_row_ids_by_time`, continuing from earlier batches, so late
    messages go at the end. The counter is committed with the IDs, so a crash leaves no gaps.
    """

    def build_changes(batch: DataFrame) -> TableChanges:
        next_row_id = (
            store.read("counter", "n bigint")
            .selectExpr("coalesce(max(n), 0)")
            .first()[0]
        )
        row_ids = assign_row_ids_by_time(batch).withColumn(
            "row_id", F.col("row_id") + next_row_id
        )
        counter = batch.selectExpr(f"count(*) + {next_row_id} AS n")
        return {"row_ids": Append(row_ids), "counter": counter}

    deduplicated = messages.select("message_id", "sent_at").transform(
        first_deliveries, "message_id"
    )
    return start_stream(deduplicated, store, build_changes, trigger_interval)
