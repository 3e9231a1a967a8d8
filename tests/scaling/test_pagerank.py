"""Tests for PageRank on a synthetic network partitioned into several blocks."""

import pytest

from inkweave.operators.graph import walks
from inkweave.operators.graph.network import Network
from inkweave.plans import tiles
from tests import brute_force
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_friend_lists, shuffling_at_most


def test_iterations_do_not_shuffle_edges(
    spark, table, monkeypatch, configure, as_on_a_cluster
):
    monkeypatch.setattr(tiles, "MIN_PART_ROWS", 100)
    friend_lists = generate_friend_lists(500, 120)
    network = Network.build(
        table("friend_lists", *friend_lists), directed=True, page_size=25
    )
    configure({"spark.sql.shuffle.partitions": "12"})
    with shuffling_at_most(spark, 900):
        ranks = dict(sorted_rows(walks.pagerank(network)))
    graph = brute_force.build_graph([row[1:] for row in friend_lists], True)
    assert ranks == pytest.approx(dict(brute_force.pagerank(graph)), rel=0.01)
