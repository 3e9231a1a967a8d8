"""Tests for the reasons shown with friend recommendations."""

import pytest

from inkweave.operators.graph.reasons import add_recommendation_reasons
from tests.comparison import sorted_rows

PAIR_SCHEMA = "user_id string, candidate_id string"
LINK_SCHEMA = "user_id string, friend_id string"


def test_via_ids_are_sorted_by_degree_then_lexicographically(table):
    adjacency = {
        "me": "hub 9 10 close",
        "hub": "x y z",
        "9": "x me",
        "10": "x y",
        "close": "x",
    }
    adjacency |= {"x": "9", "y": "me"}
    edges = table(
        LINK_SCHEMA,
        *((user, id_) for user, ids in adjacency.items() for id_ in ids.split()),
    )
    recommendations = table(
        PAIR_SCHEMA, ("me", "x"), ("me", "y"), ("me", "stranger"), ("x", "me")
    )
    assert sorted_rows(add_recommendation_reasons(recommendations, edges)) == [
        ("me", "stranger", [], False, False),
        ("me", "x", ["close", "10", "9"], False, True),
        ("me", "y", ["10", "hub"], True, False),
        ("x", "me", ["9"], False, True),
    ]


def test_paths_through_high_degree_hub_are_not_enumerated(spark, as_on_a_cluster):
    # Enumerating the 2.5 billion paths through this hub would not finish.
    users = spark.range(50_000)
    edges = users.selectExpr(
        "stack(2, string(id), 'hub', 'hub', string(id)) (user_id, friend_id)"
    )
    recommendations = users.selectExpr(
        "string(id) AS user_id", "string(int(id = 0)) AS candidate_id"
    )
    counts = (
        add_recommendation_reasons(recommendations, edges)
        .groupBy("via_ids", "is_reciprocal")
        .count()
    )
    assert sorted_rows(counts) == [(["hub"], False, 49_998), (["hub"], True, 2)]


def test_rejects_zero_n_shown(table):
    with pytest.raises(ValueError, match="at least one"):
        add_recommendation_reasons(table(PAIR_SCHEMA), table(LINK_SCHEMA), n_shown=0)
