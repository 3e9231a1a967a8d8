"""Streaming jobs that process friendship add and remove events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkweave.operators.graph import stored
from inkweave.operators.graph.links import degree_deltas, sum_degrees
from inkweave.operators.graph.stored import LINK_KEY
from inkweave.plans.changes import (
    prune_to_time_slots,
    filter_by_keys,
    apply_count_increments,
)
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage
from inkweave.sources.store import Append, TableChanges, TableStore, Upsert
from inkweave.streaming.redelivery import first_deliveries
from inkweave.streaming.runner import start_stream

FOLLOW_UP_SCHEMA = "event_id bigint, user_id string, friend_id string, n_messages bigint, first_sent_at timestamp"


def create_friend_counts(store: TableStore, friend_lists: DataFrame) -> None:
    """Initialize the `links` and `counts` tables for `track_friend_counts`."""
    links = store.draft("links", stored.build_initial_links(friend_lists))
    store.commit({"links": links, "counts": sum_degrees(degree_deltas(links.rows))})


def track_friend_counts(
    events: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `counts (user_id, n_friends, n_listed_by)` for every user with a link.

    Counts change only when an event activates or deactivates a link, so updates are idempotent.
    """

    def build_changes(batch: DataFrame) -> TableChanges:
        pending = stage(stored.find_pending_events(store, batch))
        increments = degree_deltas(
            pending.filter("live != was_live"), "if(live, 1L, -1L)"
        )
        counts = apply_count_increments(store.read("counts"), increments, ["user_id"])
        return {
            "counts": Upsert(
                counts, ["user_id"], delete_if="n_friends = 0 AND n_listed_by = 0"
            ),
            **stored.build_link_upserts(pending, batch),
        }

    return start_stream(events, store, build_changes, trigger_interval)


def read_follow_ups(store: TableStore) -> DataFrame:
    """Read the results of `track_follow_ups`, one row per added friendship."""
    return store.read("follow_ups", FOLLOW_UP_SCHEMA)


def _count_follow_ups(timeline: DataFrame, window_micros: int) -> DataFrame:
    """Count the messages with the same user pair and slot within `window_micros` after each event.

    Joining events to messages would be quadratic for a hot key. Instead, compute a reverse
    cumulative message count once and take the difference between each window's boundaries.
    """
    group_keys = [*LINK_KEY, "slot"]
    boundaries = timeline.filter("is_event").selectExpr(
        *group_keys,
        "id AS event_id",
        f"stack(2, 1, at, -1, at + {window_micros} + 1) AS (sign, instant)",
    )
    reverse_window = (
        f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY instant DESC)"
    )
    cumulative_counts = (
        timeline.filter("NOT is_event")
        .selectExpr(*group_keys, "at AS instant", "1 AS n")
        .union(boundaries.selectExpr(*group_keys, "instant", "0"))
        .groupBy(*group_keys, "instant")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            *group_keys,
            "instant",
            f"sum(n) {reverse_window} AS n_left",
            f"min(if(n > 0, instant, NULL)) {reverse_window} AS next_at",
        )
    )
    return (
        lookup(boundaries, cumulative_counts, [*group_keys, "instant"])
        .groupBy("event_id", *LINK_KEY)
        .agg(
            F.expr("sum(sign * n_left) AS n_messages"),
            F.expr("min(next_at) AS next_at"),
        )
        .withColumn(
            "first_sent_at",
            F.expr("if(n_messages > 0, timestamp_micros(next_at), NULL)"),
        )
        .drop("next_at")
    )


def track_follow_ups(
    events: DataFrame,
    messages: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
    window_duration: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Count the messages a user sends to a friend within `window_duration` after adding them.

    Either stream may be arbitrarily late. Both are stored in a timeline table, in time slots of
    `window_duration`. An event goes in its own slot; a message is also replicated to the previous
    slot, which may contain matching events. Each batch recomputes only the affected slots.
    """
    window_micros = window_duration // timedelta(microseconds=1)
    add_events = stored.filter_add_events(events).selectExpr(
        "true AS is_event", "event_id AS id", *LINK_KEY, "unix_micros(changed_at) AS at"
    )
    sent_messages = messages.selectExpr(
        "false", "message_id", "sender_id", "recipient_id", "unix_micros(sent_at)"
    ).toDF(*add_events.columns)
    slot_expr = f"(at - pmod(at, {window_micros})) DIV {window_micros}"
    timeline_entries = (
        first_deliveries(add_events, "id")
        .union(first_deliveries(sent_messages.dropna(), "id"))
        .selectExpr(
            "*",
            f"explode(sequence({slot_expr} - int(NOT is_event), {slot_expr})) AS slot",
        )
    )

    def build_changes(batch: DataFrame) -> TableChanges:
        existing = prune_to_time_slots(
            store.read("timeline", batch.schema.toDDL()), batch, "slot"
        )
        affected_rows = batch.unionByName(
            filter_by_keys(existing, batch, [*LINK_KEY, "slot"])
        )
        return {
            "follow_ups": Upsert(
                _count_follow_ups(affected_rows, window_micros), ["event_id"]
            ),
            "timeline": Append(batch),
        }

    return start_stream(timeline_entries, store, build_changes, trigger_interval)
