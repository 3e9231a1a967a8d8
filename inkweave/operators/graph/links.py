"""Convert raw friend lists `(line_no, user_id, friend_ids)` into graph links (edges).

Each non-empty entry other than the user's own id is a directed link. Ids are compared as exact
strings, multiple rows for a user are merged, and links are never assumed to be reciprocal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.sampling import DEFAULT_SEED, hash_bucket, seeded_hash
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import add_row_numbers, collect_sorted_lists


def explode_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """`(user_id, friend_id)` for every usable entry, repeats included. Needs no shuffle."""
    return friend_lists.selectExpr(
        "user_id", "explode(split(friend_ids, ',')) AS friend_id"
    ).filter("friend_id != '' AND friend_id != user_id")


def directed_links(friend_lists: DataFrame) -> DataFrame:
    """The distinct `(user_id, friend_id)`."""
    return explode_friend_lists(friend_lists).distinct()


def neighbour_pairs(friend_lists: DataFrame) -> DataFrame:
    """Return `(user_a, user_b, a_lists_b, b_lists_a)` for each linked pair, smaller id first."""
    return (
        explode_friend_lists(friend_lists)
        .groupBy(
            F.expr("least(user_id, friend_id) AS user_a"),
            F.expr("greatest(user_id, friend_id) AS user_b"),
        )
        .agg(
            F.expr("bool_or(user_id < friend_id) AS a_lists_b"),
            F.expr("bool_or(user_id > friend_id) AS b_lists_a"),
        )
    )


def pairs_to_links(pairs: DataFrame) -> DataFrame:
    """Unpivot `neighbour_pairs` output into directed links `(user_id, friend_id, is_returned)`."""
    return (
        pairs.selectExpr(
            "stack(2, user_a, user_b, a_lists_b, b_lists_a, user_b, user_a, b_lists_a, a_lists_b)"
            " AS (user_id, friend_id, is_listed, is_returned)"
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def sample_users(
    friend_lists: DataFrame, n: int = 10, percent: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the `n` distinct `user_id`s with the lowest seeded hash in a `percent` sample."""
    return (
        friend_lists.select("user_id")
        .filter(f"{hash_bucket('user_id', 100, seed)} < {percent}")
        .distinct()
        .orderBy(F.expr(seeded_hash("user_id", seed)))
        .limit(n)
    )


def collect_followers(friend_lists: DataFrame) -> DataFrame:
    """Return `(friend_id, n_users, user_ids)` with the sorted followers of each link target.

    Each list is stored in one row. Use `paginate_followers` if a list may be too large for that.
    """
    followers = collect_sorted_lists(
        directed_links(friend_lists), "friend_id", "user_id", "user_ids"
    )
    return followers.selectExpr(
        "friend_id", "CAST(size(user_ids) AS bigint) AS n_users", "user_ids"
    )


def paginate_followers(friend_lists: DataFrame, page_size: int = 500) -> DataFrame:
    """Return sorted followers as `(friend_id, page, user_ids)`, at most `page_size` per page."""
    return (
        add_row_numbers(
            directed_links(friend_lists), ["user_id"], "place", group=["friend_id"]
        )
        .groupBy("friend_id", F.expr(f"place DIV {page_size} AS page"))
        .agg(F.expr("sort_array(collect_list(user_id)) AS user_ids"))
    )


def degree_deltas(links: DataFrame, delta_sql: str = "1L") -> DataFrame:
    """Return degree deltas `(user_id, n_friends, n_listed_by)` for both endpoints of each link."""
    return links.selectExpr(
        f"stack(2, user_id, {delta_sql}, 0L, friend_id, 0L, {delta_sql})"
        " AS (user_id, n_friends, n_listed_by)"
    )


def sum_degrees(deltas: DataFrame) -> DataFrame:
    """Sum the output of `degree_deltas` into one row per user."""
    return deltas.groupBy("user_id").agg(
        F.expr("sum(n_friends) AS n_friends"), F.expr("sum(n_listed_by) AS n_listed_by")
    )


def degrees(friend_lists: DataFrame) -> DataFrame:
    """Return `(user_id, n_friends, n_listed_by)` for all users and link targets."""
    zero_degrees = friend_lists.selectExpr("user_id", "0L", "0L")
    return sum_degrees(degree_deltas(directed_links(friend_lists)).union(zero_degrees))


def degrees_from_pairs(pairs: DataFrame) -> DataFrame:
    """Compute `degrees` for the users in the output of `neighbour_pairs`."""
    a_to_b = "bigint(a_lists_b)"
    b_to_a = "bigint(b_lists_a)"
    deltas_sql = f"stack(2, user_a, {a_to_b}, {b_to_a}, user_b, {b_to_a}, {a_to_b})"
    return sum_degrees(
        pairs.selectExpr(f"{deltas_sql} AS (user_id, n_friends, n_listed_by)")
    )


def degree_distribution(friend_lists: DataFrame) -> DataFrame:
    """Return `(direction, degree, n_members, share_at_least)` for directions `out` and `in`.

    The window functions run over distinct degrees only, roughly `sqrt(n_links)` rows.
    """
    return (
        degrees(friend_lists)
        .selectExpr(
            "stack(2, 'out', n_friends, 'in', n_listed_by) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.expr("count(*) AS n_members"))
        .selectExpr(
            "*",
            """sum(n_members) OVER (PARTITION BY direction ORDER BY degree DESC)
                / sum(n_members) OVER (PARTITION BY direction) AS share_at_least""",
        )
    )


def audit(friend_lists: DataFrame) -> DataFrame:
    """Count each user's rows and empty, self-loop, duplicate, dangling and one-way entries."""
    entries_sql = "if(friend_ids != '', split(friend_ids, ','), array())"
    entry_counts = (
        friend_lists.selectExpr(
            "user_id", f"posexplode_outer({entries_sql}) AS (pos, entry)"
        )
        .groupBy("user_id")
        .agg(
            F.expr("count_if(coalesce(pos, 0) = 0) AS n_rows"),
            F.expr("count(entry) AS n_entries"),
            F.expr("count_if(entry = '') AS n_empty"),
            F.expr("count_if(entry != '' AND entry = user_id) AS n_own"),
        )
    )
    known_users = friend_lists.selectExpr(
        "user_id AS friend_id", "true AS has_row"
    ).distinct()
    link_counts = (
        lookup(
            pairs_to_links(neighbour_pairs(friend_lists)),
            known_users,
            "friend_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_friends"),
            F.expr("count_if(has_row IS NULL) AS n_dangling"),
            F.expr("count_if(has_row AND NOT is_returned) AS n_one_sided"),
        )
    )
    return (
        entry_counts.join(link_counts, "user_id", "left")
        .fillna(0)
        .selectExpr(
            *entry_counts.columns,
            "n_entries - n_empty - n_own - n_friends AS n_repeated",
            "n_friends",
            "n_dangling",
            "n_one_sided",
        )
    )
