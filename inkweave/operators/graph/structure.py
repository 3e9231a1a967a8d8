"""Local graph structure: mutual friends, triangle counts and clustering coefficients."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.graph.links import pairs_to_links, neighbour_pairs
from inkweave.plans.joins import lookup, sharded_join
from inkweave.plans.staging import stage

MAX_INLINE_LIST_SIZE = 256


def _with_degrees(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add `degree_a` and `degree_b` to rows with `user_a` and `user_b`."""
    for side in "ab":
        pairs = lookup(
            pairs, degrees.toDF(f"user_{side}", f"degree_{side}"), f"user_{side}"
        )
    return pairs


def _intersect_lists(pairs: DataFrame, low_degree_links: DataFrame) -> DataFrame:
    """Return `(user_a, user_b, ids)` by intersecting each pair's adjacency lists as arrays."""
    adjacency_lists = low_degree_links.groupBy("user_id").agg(
        F.collect_list("friend_id")
    )
    for side in "ab":
        pairs = pairs.join(
            adjacency_lists.toDF(f"user_{side}", f"list_{side}"), f"user_{side}"
        )
    return pairs.selectExpr(
        "user_a", "user_b", "array_intersect(list_a, list_b) AS ids"
    )


def _probe_lists(
    pairs: DataFrame, links: DataFrame, high_degree_links: DataFrame
) -> DataFrame:
    """Return `(user_a, user_b, ids)` by probing the longer list with each entry of the shorter."""
    oriented_pairs = pairs.selectExpr(
        "user_a",
        "user_b",
        "if(degree_a <= degree_b, user_a, user_b) AS user_id",
        "if(degree_a <= degree_b, user_b, user_a) AS other_id",
        "least(degree_a, degree_b) AS degree",
    )
    lookup_links = high_degree_links.selectExpr(
        "user_id AS other_id", "friend_id", "friend_id AS shared_id"
    )
    return (
        sharded_join(
            oriented_pairs, links, "user_id", size="degree", member="friend_id"
        )
        .join(lookup_links, ["other_id", "friend_id"], "left")
        .groupBy("user_a", "user_b")
        .agg(F.expr("collect_list(shared_id) AS ids"))
    )


def mutual_friends(
    friend_lists: DataFrame, max_list_in_row: int = MAX_INLINE_LIST_SIZE
) -> DataFrame:
    """Return `(user_a, user_b, n_mutual, mutual_ids)` for each pair of users who list each other.

    Lists are intersected as arrays when both have at most `max_list_in_row` entries. Longer lists
    are probed with a join, so they are never replicated to each of their pairs.
    """
    pairs = stage(neighbour_pairs(friend_lists))
    links = pairs_to_links(pairs).drop("is_returned")
    degrees = stage(links.groupBy("user_id").agg(F.expr("count(*) AS degree")))
    links = lookup(links, degrees, "user_id")
    reciprocal_pairs = _with_degrees(pairs.filter("a_lists_b AND b_lists_a"), degrees)
    is_short = F.col("degree") <= max_list_in_row
    both_short = F.greatest("degree_a", "degree_b") <= max_list_in_row
    intersections = _intersect_lists(
        reciprocal_pairs.filter(both_short), links.filter(is_short)
    ).union(
        _probe_lists(
            reciprocal_pairs.filter(~both_short), links, links.filter(~is_short)
        )
    )
    return intersections.selectExpr(
        "user_a",
        "user_b",
        "CAST(size(ids) AS bigint) AS n_mutual",
        "sort_array(ids) AS mutual_ids",
    )


def _count_neighbours(pairs: DataFrame) -> DataFrame:
    return stage(
        pairs.selectExpr("stack(2, user_a, user_b) AS user_id")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS degree"))
    )


def _enumerate_triangles(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return one `(low, middle, high)` row per triangle.

    Each edge is oriented towards its higher-degree endpoint. This bounds every vertex's out-degree
    by the square root of twice the edge count, regardless of its in-degree.
    """
    out_neighbours = stage(
        _with_degrees(pairs, degrees)
        .groupBy(F.expr("if(degree_a <= degree_b, user_a, user_b) AS low"))
        .agg(
            F.expr(
                "collect_list(if(degree_a <= degree_b, user_b, user_a)) AS above_low"
            )
        )
    )
    return lookup(
        out_neighbours.selectExpr("*", "explode(above_low) AS middle"),
        out_neighbours.toDF("middle", "above_middle"),
        "middle",
    ).selectExpr(
        "low", "middle", "explode(array_intersect(above_low, above_middle)) AS high"
    )


def triangle_clustering(friend_lists: DataFrame) -> DataFrame:
    """Return `(user_id, degree, triangles, clustering)` per user, treating links as undirected."""
    pairs = stage(neighbour_pairs(friend_lists).select("user_a", "user_b"))
    degrees = _count_neighbours(pairs)
    return (
        _enumerate_triangles(pairs, degrees)
        .selectExpr(
            "stack(3, low, middle, high) AS user_id", "0L AS degree", "1L AS triangles"
        )
        .union(degrees.selectExpr("user_id", "degree", "0L"))
        .union(friend_lists.selectExpr("user_id", "0L", "0L"))
        .groupBy("user_id")
        .agg(F.expr("sum(degree) AS degree"), F.expr("sum(triangles) AS triangles"))
        .selectExpr(
            "*",
            "if(degree < 2, 0, 2 * triangles / degree / (degree - 1)) AS clustering",
        )
    )


def compute_tie_strengths(pairs: DataFrame) -> DataFrame:
    """Return `(user_id, friend_id, is_returned, mutual)` for each link in staged `neighbour_pairs`.

    `mutual` counts the user's other friends who list that friend. Each such path closes a triangle,
    so only triangles are examined, in all six vertex permutations.
    """
    links = pairs_to_links(pairs)
    permutations_sql = ", ".join(
        map(", ".join, permutations(["low", "middle", "high"]))
    )
    path_counts = (
        _enumerate_triangles(pairs, _count_neighbours(pairs))
        .selectExpr(f"stack(6, {permutations_sql}) AS (user_id, via_id, friend_id)")
        .join(
            links.withColumnRenamed("friend_id", "via_id"),
            ["user_id", "via_id"],
            "semi",
        )
        .join(
            links.withColumnRenamed("user_id", "via_id"),
            ["via_id", "friend_id"],
            "semi",
        )
        .groupBy("user_id", "friend_id")
        .agg(F.expr("count(*) AS mutual"))
    )
    return links.join(path_counts, ["user_id", "friend_id"], "left").fillna(
        0, ["mutual"]
    )
