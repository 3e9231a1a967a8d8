"""Connected components and community detection on the friend graph, treated as undirected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.graph.links import explode_friend_lists
from inkweave.operators.graph.network import Network
from inkweave.operators.graph.stars import BLOCK_BYTES, contract_to_local_stars
from inkweave.plans.joins import lookup
from inkweave.plans.staging import RollingCheckpoint, stage

STEPS_PER_STAGE = 5


def _contract_stars(stars: DataFrame, salt: int) -> DataFrame:
    """Return `(user_id, label)`, labelling each vertex with its star centre of lowest salted hash."""
    label_sql = f"min_by(friend_id, xxhash64({salt}, friend_id)) AS label"
    return stars.groupBy("user_id").agg(F.expr(label_sql))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_edges = lookup(
        lookup(edges, labels, "user_id"), labels.toDF("friend_id", "far"), "friend_id"
    )
    return (
        labelled_edges.filter("label != far")
        .selectExpr("least(label, far) AS user_id", "greatest(label, far) AS friend_id")
        .distinct()
    )


def components(friend_lists: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `(user_id, component_id, n_members)`; a component's id is its smallest user id.

    Randomised contraction (Bögeholz, Brand and Todor, 2020) merges each vertex into a randomly
    ranked neighbour until no edges remain, taking a logarithmic number of iterations even on long
    chains. Before each iteration, tasks contract their edge blocks into stars, so a block shuffles
    one edge per vertex and each of its local components merges in a single step.
    """
    # Add self-loops so that isolated users are included in the first iteration.
    edges = explode_friend_lists(friend_lists).union(
        friend_lists.select("user_id", "user_id")
    )
    stars = stage(contract_to_local_stars(edges, 0, block_bytes))
    label_mappings: list[DataFrame] = []
    checkpoint = RollingCheckpoint()
    while True:
        label_mappings.append(stage(_contract_stars(stars, salt=len(label_mappings))))
        edges = _contract_edges(stars, label_mappings[-1])
        stars, totals = checkpoint.advance(
            contract_to_local_stars(edges, len(label_mappings), block_bytes),
            n="count(*)",
        )
        if not totals["n"]:
            break

    labels = label_mappings.pop()
    while label_mappings:
        labels = lookup(
            label_mappings.pop(), labels.toDF("label", "final"), "label", "left"
        )
        labels = labels.selectExpr("user_id", "coalesce(final, label) AS label")
        if len(label_mappings) % STEPS_PER_STAGE == 0:
            labels = stage(labels)
    component_stats = labels.groupBy("label").agg(
        F.expr("min(user_id) AS component_id"), F.expr("count(*) AS n_members")
    )
    return lookup(labels, component_stats, "label").select(
        "user_id", "component_id", "n_members"
    )


def detect_communities(network: Network, steps: int = 10) -> DataFrame:
    """Return `(user_id, community_id, n_members)` using synchronous label propagation.

    Each vertex starts with its own id as its label. In each step it adopts the most frequent label
    among itself and its neighbours. Ties go to the smallest label, so the result is deterministic.
    """
    checkpoint = RollingCheckpoint()
    labels = network.members.selectExpr("vertex", "vertex AS label")
    for step in range(1, steps + 1):
        label_counts = network.group_by_receiver(
            network.send(labels, "label"), "label"
        ).count()
        labels = label_counts.groupBy("vertex").agg(
            F.expr("min(struct(-count, label)).label AS label")
        )
        if step % STEPS_PER_STAGE == 0 or step == steps:
            labels, _ = checkpoint.advance(labels)
    sizes = labels.groupBy("label").agg(F.expr("count(*) AS n_members"))
    return lookup(
        network.named(labels, "vertex", "user_id"),
        network.named(sizes, "label", "community_id"),
        "label",
    ).select("user_id", "community_id", "n_members")
