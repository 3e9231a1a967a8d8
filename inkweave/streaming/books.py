"""Incremental entity counts over a stream of uploaded books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inkweave.functions.text import StopWords
from inkweave.operators.books.entities import aggregate_library_totals
from inkweave.operators.books.names import count_mentions
from inkweave.operators.books.text import split_whole_books
from inkweave.plans.changes import apply_count_increments
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.sources.store import TableChanges, TableStore, Upsert
from inkweave.streaming.runner import start_stream


def read_entity_counts(store: TableStore) -> DataFrame:
    """Read the `(entity, n, n_books)` counts maintained by `track_entities`."""
    return store.read("entities", "entity string, n bigint, n_books bigint")


def track_entities(
    uploads: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add the entity mentions in each uploaded book (one per row) to the stored counts.

    File IDs are unique, so a re-uploaded book gets a new ID and is counted again.
    """

    def build_changes(books: DataFrame) -> TableChanges:
        counts = count_mentions(
            split_whole_books(repartition_small_scan(books, "book_id")), stop_words
        )
        totals = apply_count_increments(
            read_entity_counts(store), aggregate_library_totals(counts), ["entity"]
        )
        return {"entities": Upsert(totals, ["entity"])}

    books = uploads.filter("feed = 'book'").selectExpr("file_id AS book_id", "body")
    return start_stream(books, store, build_changes, trigger_interval)
