"""Paths from a user through a friend to a candidate, over links `(user_id, friend_id)`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup


def two_hop_paths(user_links: DataFrame, links: DataFrame) -> DataFrame:
    """Extend `user_links` to distinct paths `(user_id, via_id, candidate_id)`, excluding cycles."""
    first_hop = user_links.selectExpr("user_id", "friend_id AS via_id")
    second_hop = links.selectExpr("user_id AS via_id", "friend_id AS candidate_id")
    return (
        lookup(second_hop, first_hop, "via_id")
        .filter("candidate_id != user_id")
        .distinct()
    )


def mutual_counts(paths: DataFrame) -> DataFrame:
    """Aggregate `two_hop_paths` into mutual friend counts `(user_id, candidate_id, mutual)`."""
    return paths.groupBy("user_id", "candidate_id").agg(F.expr("count(*) AS mutual"))


def exclude_friends(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Filter out candidates who are already in the user's friend list."""
    friends = links.selectExpr("user_id", "friend_id AS candidate_id")
    return candidates.join(friends, ["user_id", "candidate_id"], "anti")


def count_two_hop_paths(edges: DataFrame, excluded: str = "0") -> DataFrame:
    """Count each user's `two_hop_paths` as `(user_id, n_paths)`, without materialising them.

    `edges` must be distinct `(user_id, friend_id, is_returned)` rows. `excluded` is an optional SQL
    expression for the number of paths to subtract per edge.
    """
    out_degrees = edges.groupBy(F.expr("user_id AS friend_id")).agg(
        F.expr("count(*) AS n_onward")
    )
    return (
        lookup(edges, out_degrees, "friend_id", "left")
        .groupBy("user_id")
        .agg(
            F.expr(
                f"sum(coalesce(n_onward, 0) - int(is_returned) - {excluded}) AS n_paths"
            )
        )
    )
