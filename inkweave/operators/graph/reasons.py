"""User-facing explanations for friend recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup
from inkweave.plans.ranking import top_k
from inkweave.plans.staging import stage

PAIR_KEY = ["user_id", "candidate_id"]
# Up to this size, inlining a whole friend list is cheaper than looking up each candidate.
MAX_INLINE_LIST_SIZE = 40


def top_mutual_friends(
    recommendations: DataFrame, links: DataFrame, n_shown: int
) -> DataFrame:
    """Return `(user_id, candidate_id, via_ids)` with the `n_shown` lowest-degree mutual friends.

    Short friend lists are joined to the user as a single array. Long lists are semi-joined against
    the user's few candidates instead, so a hub's list is never exploded for each of its followers.
    """
    second_hop = links.selectExpr("user_id AS friend_id", "friend_id AS candidate_id")
    out_degrees = second_hop.groupBy("friend_id").agg(F.expr("count(*) AS n_friends"))
    second_hop = stage(lookup(second_hop, out_degrees, "friend_id"))
    is_hub = f"n_friends > {MAX_INLINE_LIST_SIZE}"
    inline_lists = second_hop.groupBy("friend_id", "n_friends").agg(
        F.expr(f"collect_list(if({is_hub}, NULL, candidate_id)) AS listed")
    )
    candidate_sets = recommendations.groupBy("user_id").agg(
        F.expr("collect_set(candidate_id) AS wanted")
    )
    candidate_sql = f"explode(if({is_hub}, wanted, array_intersect(listed, wanted))) AS candidate_id"
    first_hop = lookup(
        lookup(links, inline_lists, "friend_id"), candidate_sets, "user_id"
    )
    paths = stage(
        first_hop.selectExpr("user_id", "friend_id", "n_friends", candidate_sql)
    )
    unverified_paths = paths.filter(is_hub)
    hub_links = second_hop.filter(is_hub)
    verified_paths = lookup(
        unverified_paths, hub_links, ["friend_id", "candidate_id"], "semi"
    )
    mutual_friends = paths.filter(f"NOT {is_hub}").unionByName(verified_paths)
    return (
        top_k(mutual_friends, PAIR_KEY, ["n_friends", "friend_id"], n_shown)
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, friend_id))).friend_id AS via_ids"
            )
        )
    )


def add_recommendation_reasons(
    recommendations: DataFrame, links: DataFrame, n_shown: int = 3
) -> DataFrame:
    """Add three reason columns to rows with `user_id` and `candidate_id`, using distinct `links`.

    `via_ids` holds the `top_mutual_friends`, ordered by ascending out-degree and then id, and is
    empty if there are none. `lists_user` is true if the candidate already lists the user as a
    friend. `is_reciprocal` is true if the user is also recommended to the candidate.
    """
    if n_shown < 1:
        raise ValueError("at least one mutual friend must be shown")
    links = links.select("user_id", "friend_id")
    reversed_links = links.toDF("candidate_id", "user_id").selectExpr(
        "*", "true AS lists_user"
    )
    reversed_recommendations = recommendations.selectExpr(
        "candidate_id AS user_id", "user_id AS candidate_id", "true AS is_reciprocal"
    )
    return (
        recommendations.join(
            top_mutual_friends(recommendations, links, n_shown), PAIR_KEY, "left"
        )
        .join(reversed_links, PAIR_KEY, "left")
        .join(reversed_recommendations, PAIR_KEY, "left")
        .selectExpr(
            *recommendations.columns,
            "coalesce(via_ids, array()) AS via_ids",
            "lists_user IS TRUE AS lists_user",
            "is_reciprocal IS TRUE AS is_reciprocal",
        )
    )
