"""Scaling test for k-core decomposition on a synthetic graph partitioned into several blocks."""

from inkweave.operators.graph import cores
from inkweave.operators.graph.network import Network
from inkweave.plans import tiles
from tests import brute_force
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_friend_lists, shuffling_at_most


def test_iterations_do_not_shuffle_one_row_per_edge(
    spark, table, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(tiles, "MIN_PART_ROWS", 100)
    friend_lists = generate_friend_lists(500, 80)
    network = Network.build(
        table("friend_lists", *friend_lists), directed=False, page_size=90
    )
    with shuffling_at_most(spark, 2000):
        actual = sorted_rows(cores.compute_core_numbers(network))
    graph = brute_force.build_graph([row[1:] for row in friend_lists], False)
    assert actual == brute_force.core_numbers(graph)
