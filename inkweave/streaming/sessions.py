"""Streaming sessionization of search events.

Spark's session windows only emit a session once a watermark has closed it, after which a late
search can no longer extend it or merge it with the next. Here late data can still update sessions.

Time is bucketed into slots as long as the session gap, so a user's searches within one slot always
share a session. Searches are pre-aggregated by slot before any per-user window function runs, so
window partition size is bounded by the time range, even for the most active user.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkweave.plans.changes import prune_to_time_slots, filter_by_keys
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage
from inkweave.sources.store import Append, TableChanges, TableStore, Upsert
from inkweave.streaming.redelivery import first_deliveries
from inkweave.streaming.runner import start_stream

SESSION_KEY = ["user_id", "session_start"]
SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, "
    "n_searches bigint, n_texts bigint, n_opened bigint"
)


def read_sessions(store: TableStore) -> DataFrame:
    """Read the sessions written by `track_sessions`, including open ones."""
    return store.read("sessions", SESSION_SCHEMA)


def _merge_session_spans(
    sessions: DataFrame, searches: DataFrame, gap_micros: int
) -> DataFrame:
    """Merge new searches with stored sessions, keeping only sessions that contain a new search.

    Returns `(user_id, first_at, is_new, session_start, session_end)` for each span in them.
    """
    new_spans = (
        searches.groupBy("user_id", "slot")
        .agg(
            F.expr("min(searched_at) AS first_at"),
            F.expr("max(searched_at) AS last_at"),
        )
        .selectExpr("user_id", "first_at", "last_at", "true AS is_new")
    )
    existing_spans = filter_by_keys(sessions, searches, ["user_id"]).selectExpr(
        "user_id", "session_start", "session_end", "false"
    )
    user_window = "PARTITION BY user_id ORDER BY first_at, is_new"
    prev_end = f"max(last_at) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    session_window = "PARTITION BY user_id, session_start"
    return (
        new_spans.union(existing_spans)
        .selectExpr(
            "*",
            f"unix_micros(first_at) - unix_micros({prev_end}) <= {gap_micros} AS joins",
        )
        .selectExpr(
            "*", f"max(if(joins, NULL, first_at)) OVER ({user_window}) AS session_start"
        )
        .selectExpr(
            "*",
            f"max(last_at) OVER ({session_window}) AS session_end",
            f"bool_or(is_new) OVER ({session_window}) AS changed",
        )
        .filter("changed")
        .select("user_id", "first_at", "is_new", "session_start", "session_end")
    )


def track_sessions(
    searches: DataFrame,
    store: TableStore,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain one row per session, grouping a user's consecutive searches at most `gap` apart."""
    gap_micros = gap // timedelta(microseconds=1)

    def slot_sql(col: str) -> str:
        return f"(unix_micros({col}) - pmod(unix_micros({col}), {gap_micros})) DIV {gap_micros}"

    def compute_changes(batch: DataFrame) -> TableChanges:
        spans = stage(_merge_session_spans(read_sessions(store), batch, gap_micros))
        slots = f"explode(sequence({slot_sql('session_start')}, {slot_sql('session_end')})) AS slot"
        changed = (
            spans.select(*SESSION_KEY, "session_end").distinct().selectExpr("*", slots)
        )
        history = prune_to_time_slots(
            store.read("searches", batch.schema.toDDL()), changed, "slot"
        )
        recomputed = (
            lookup(batch.unionByName(history), changed, ["user_id", "slot"])
            .groupBy(*SESSION_KEY, "session_end")
            .agg(
                F.expr("count(*) AS n_searches"),
                F.expr("count(DISTINCT query_text) AS n_texts"),
                F.expr("count(opened_movie_id) AS n_opened"),
            )
        )
        superseded = spans.filter("NOT is_new").selectExpr(
            "user_id", "first_at AS session_start"
        )
        updates = recomputed.unionByName(superseded, allowMissingColumns=True)
        return {
            "sessions": Upsert(updates, SESSION_KEY, delete_if="n_searches IS NULL"),
            "searches": Append(batch),
        }

    deduplicated_searches = (
        searches.filter("user_id IS NOT NULL AND searched_at IS NOT NULL")
        .transform(first_deliveries, "search_id")
        .selectExpr("*", f"{slot_sql('searched_at')} AS slot")
    )
    return start_stream(deduplicated_searches, store, compute_changes, every)
