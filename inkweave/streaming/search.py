"""Streaming jobs for search results, query alerts, index updates and trending terms."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkweave.functions.text import StopWords, extract_search_terms
from inkweave.operators.search import stored
from inkweave.operators.search.matching import match_all_terms
from inkweave.operators.search.ranking import best_hits
from inkweave.plans.changes import filter_by_keys
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import top_k
from inkweave.sources.store import Append, TableChanges, TableStore, Upsert
from inkweave.streaming.redelivery import first_deliveries
from inkweave.streaming.runner import start_stream


def read_answers(store: TableStore) -> DataFrame:
    """Read the `(search_id, mode, movie_id, score)` rows written by `answer_searches`."""
    return store.read(
        "answers", "search_id bigint, mode string, movie_id bigint, score double"
    )


def answer_searches(
    searches: DataFrame,
    index_store: TableStore,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append the top-ranked movie for each incoming search, or mode `none` if there is no hit.

    Within a micro-batch, searches with the same terms are evaluated only once.
    """
    index = stored.load_index(index_store)

    def compute_changes(batch: DataFrame) -> TableChanges:
        hits = best_hits(index, batch.select("query_id", "text").distinct(), k=1)
        answers = lookup(batch, hits, "query_id", "left").selectExpr(
            "search_id", "coalesce(mode, 'none') AS mode", "doc_id AS movie_id", "score"
        )
        return {"answers": Append(answers)}

    terms = extract_search_terms("coalesce(query_text, '')", index.stop_words)
    deduplicated_searches = (
        searches.select("search_id", "query_text")
        .transform(first_deliveries, "search_id")
        .selectExpr("search_id", f"array_join(sort_array({terms}), ' ') AS text")
        .selectExpr("*", "unhex(sha2(text, 256)) AS query_id")
    )
    return start_stream(deduplicated_searches, store, compute_changes, every)


def read_alerts(store: TableStore) -> DataFrame:
    """Read the `(query_id, edit_id, movie_id, edited_at)` rows written by `raise_alerts`."""
    schema = "query_id bigint, edit_id bigint, movie_id bigint, edited_at timestamp"
    return store.read("alerts", schema)


def raise_alerts(
    edits: DataFrame,
    queries: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for each upserted summary that contains all terms of a standing query."""

    def compute_changes(summaries: DataFrame) -> TableChanges:
        return {"alerts": Append(match_all_terms(summaries, queries, stop_words))}

    deduplicated_edits = (
        edits.filter(f"{stored.VALID_EDIT_CONDITION} AND change_kind = 'upsert'")
        .selectExpr("edit_id", "movie_id", "edited_at", "summary AS text")
        .transform(first_deliveries, "edit_id")
    )
    return start_stream(deduplicated_edits, store, compute_changes, every)


def track_index(
    edits: DataFrame, index_store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Apply incoming edits to a stored index. Document versioning makes redelivery idempotent."""
    return start_stream(
        edits, index_store, partial(stored.index_changes, index_store), every
    )


def read_trends(store: TableStore) -> DataFrame:
    """Read the `(window_start, rank, term, n_searches)` rows written by `track_trends`."""
    schema = "window_start timestamp, rank bigint, term string, n_searches bigint"
    return store.read("trends", schema)


def track_trends(
    searches: DataFrame,
    stop_words: StopWords,
    store: TableStore,
    every: str | None = None,
    k: int = 10,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain the top `k` terms by search count per sliding window, including late data.

    Counts never decrease, so a window's new top `k` can only come from its previous top `k` and
    the terms updated in this micro-batch. All other counts stay in the state store and are not read.
    """
    terms = f"array_distinct({extract_search_terms('query_text', stop_words)})"
    counts = (
        searches.filter("searched_at IS NOT NULL")
        .select("search_id", "searched_at", "query_text")
        .transform(first_deliveries, "search_id")
        .selectExpr("searched_at", f"explode({terms}) AS term")
        .groupBy(F.window("searched_at", window, slide), "term")
        .count()
        .selectExpr("window.start AS window_start", "term", "count AS n_searches")
    )

    def compute_changes(updated_counts: DataFrame) -> TableChanges:
        previous_top_k = filter_by_keys(
            read_trends(store), updated_counts, ["window_start"]
        )
        candidates = (
            updated_counts.unionByName(previous_top_k.drop("rank"))
            .groupBy("window_start", "term")
            .agg(F.expr("max(n_searches) AS n_searches"))
        )
        ranking = top_k(candidates, ["window_start"], [F.desc("n_searches"), "term"], k)
        return {
            "trends": Upsert(ranking.select(*previous_top_k.columns), ["window_start"])
        }

    return start_stream(counts, store, compute_changes, every, output_mode="update")
