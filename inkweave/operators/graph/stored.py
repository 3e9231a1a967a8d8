"""Stored friend lists and recommendations, updated incrementally from a CDC feed of friend events.

Lists are stored one link per row, so an event updates a single row instead of rewriting a
high-degree user's entire list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkweave.operators.graph.links import directed_links
from inkweave.operators.graph.recommend import recommend_all
from inkweave.plans.changes import (
    INITIAL_CDC_COLUMNS,
    get_pending_changes,
    filter_by_keys,
    version_expr,
)
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import collect_sorted_lists
from inkweave.plans.staging import stage, temporary_stages
from inkweave.sources.store import TableStore, Upsert

IS_VALID_EVENT = """
    changed_at IS NOT NULL AND change_kind IN ('add', 'remove')
    AND user_id != '' AND friend_id != '' AND user_id != friend_id"""
LINK_KEY = ["user_id", "friend_id"]
RANK_KEY = ["user_id", "rank"]


def filter_add_events(events: DataFrame) -> DataFrame:
    """Return the valid events that add a link."""
    return events.filter(f"{IS_VALID_EVENT} AND change_kind = 'add'")


def build_initial_links(friend_lists: DataFrame) -> DataFrame:
    """Build the initial snapshot of the `links` table, before any events are applied."""
    return directed_links(friend_lists).selectExpr(*LINK_KEY, *INITIAL_CDC_COLUMNS)


def find_pending_events(store: TableStore, events: DataFrame) -> DataFrame:
    """Find links with an event newer than their stored version.

    Returns `(user_id, friend_id, live, version, was_live)`.
    """
    changes = events.filter(IS_VALID_EVENT).selectExpr(
        *LINK_KEY, "change_kind = 'add' AS live", version_expr("changed_at", "event_id")
    )
    return get_pending_changes(changes, store.read("links"), LINK_KEY)


def build_link_upserts(pending: DataFrame, events: DataFrame) -> dict[str, Upsert]:
    """Build upserts for the link changes from `find_pending_events` and for invalid `events`."""
    invalid_events = events.filter(f"({IS_VALID_EVENT}) IS NOT TRUE").distinct()
    return {
        "links": Upsert(pending.drop("was_live"), LINK_KEY),
        "rejected_events": Upsert(invalid_events, ["event_id"]),
    }


def create_friend_lists(store: TableStore, friend_lists: DataFrame) -> None:
    """Store raw friend lists as the `links` and `users` tables that `merge_events` updates."""
    users = friend_lists.select("user_id").distinct()
    store.commit({"links": build_initial_links(friend_lists), "users": users})


def merge_events(store: TableStore, events: DataFrame) -> None:
    """Merge add and remove events into the stored lists; invalid events go to `rejected_events`."""
    users_upsert = Upsert(
        events.filter(IS_VALID_EVENT).select("user_id").distinct(), ["user_id"]
    )
    store.commit(
        {
            "users": users_upsert,
            **build_link_upserts(find_pending_events(store, events), events),
        }
    )


def read_friend_lists(store: TableStore) -> DataFrame:
    """Return `(user_id, n_friends, friend_ids)`, with `friend_ids` sorted and comma-separated."""
    links = store.read("links").filter("live").select(*LINK_KEY)
    entries = links.unionByName(store.read("users"), allowMissingColumns=True)
    return collect_sorted_lists(entries, "user_id", "friend_id", "friends").selectExpr(
        "user_id",
        "bigint(size(friends)) AS n_friends",
        "array_join(friends, ',') AS friend_ids",
    )


def create_recommendations(
    store: TableStore, friend_lists: DataFrame, k: int = 10
) -> None:
    """Store each user's top `k` recommendations and the underlying links, overwriting old data."""
    with temporary_stages(store.spark):
        links = store.draft("links", build_initial_links(friend_lists))
        recommendations = recommend_all(links.rows.select(*LINK_KEY), k)
        store.commit(
            {"links": links, "recommendations": recommendations, "changes": None}, k=k
        )


def refresh_recommendations(store: TableStore, events: DataFrame) -> None:
    """Apply events to the stored recommendations and write the rows that differ to `changes`.

    Only users whose friend list changed, and their followers, are re-ranked.
    """
    with temporary_stages(store.spark):
        pending = stage(find_pending_events(store, events))
        changed_links = pending.filter("live != was_live")
        unchanged_links = (
            store.read("links").filter("live").join(changed_links, LINK_KEY, "anti")
        )
        links = stage(
            unchanged_links.select(*LINK_KEY).union(
                changed_links.filter("live").select(*LINK_KEY)
            )
        )
        changed_users = changed_links.select("user_id").distinct()
        followers = lookup(links, changed_users.toDF("friend_id"), "friend_id", "semi")
        affected_users = stage(
            followers.select("user_id").union(changed_users).distinct()
        )

        def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
            return df.selectExpr(
                *RANK_KEY,
                f"candidate_id AS {prefix}_candidate_id",
                f"mutual AS {prefix}_mutual",
            )

        old = prefix_columns(
            filter_by_keys(store.read("recommendations"), affected_users, ["user_id"]),
            "old",
        )
        new = prefix_columns(
            recommend_all(links, store.properties["k"], affected_users), "new"
        )
        changes = store.draft(
            "changes",
            old.join(new, RANK_KEY, "full").filter(
                "NOT (old_candidate_id <=> new_candidate_id AND old_mutual <=> new_mutual)"
            ),
        )
        updates = changes.rows.selectExpr(
            *RANK_KEY, "new_candidate_id AS candidate_id", "new_mutual AS mutual"
        )
        store.commit(
            {
                "recommendations": Upsert(
                    updates, RANK_KEY, delete_if="candidate_id IS NULL"
                ),
                "changes": changes,
                **build_link_upserts(pending, events),
            }
        )
