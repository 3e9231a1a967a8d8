"""Tests for the neighbourhood function on networks too large to shuffle sketches. Uses synthetic data."""

import pytest

from inkweave.operators.graph import distances, registers
from inkweave.operators.graph.network import Network
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_friend_lists, shuffling_at_most


def get_pair_counts(network: Network) -> list[int]:
    return [
        row[1]
        for row in sorted_rows(distances.estimate_neighbourhood_function(network))
    ]


def test_sketches_are_not_shuffled_per_edge(table):
    network = Network.build(
        table("friend_lists", *generate_friend_lists(3000, 100)), directed=False
    )
    with shuffling_at_most(network.pages.sparkSession, 5000):
        estimates = get_pair_counts(network)
    assert estimates[0] == network.n_links
    assert estimates[2:] == pytest.approx([3000 * 2999] * 4, rel=0.15)


def test_stored_registers_match_shuffled_sketch_estimates(
    table, monkeypatch, as_on_a_cluster
):
    chain = [(2000 + i, f"chain{i}", f"chain{i + 1}") for i in range(40)]
    leaf_nodes = [(3000 + i, f"fan{i}", "7") for i in range(100)]
    friend_lists = table(
        "friend_lists",
        *generate_friend_lists(1500, 3),
        *chain,
        *leaf_nodes,
        (4000, "loner", None),
    )
    network = Network.build(friend_lists, directed=False, page_size=8)
    sketch_estimates = get_pair_counts(network)
    monkeypatch.setattr(distances, "MAX_SENT_SKETCHES", 0)
    monkeypatch.setattr(registers, "BLOCK_MEMBERS", 600)
    monkeypatch.setattr(registers, "MESSAGES_PER_TASK", 1500)
    assert get_pair_counts(network) == pytest.approx(sketch_estimates, rel=0.02)
