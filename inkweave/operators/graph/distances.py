"""Shortest paths and neighbourhood size estimates for an undirected `Network`."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.graph.chains import find_chain_endpoints
from inkweave.operators.graph.network import Network
from inkweave.operators.graph.registers import estimate_pairs_within
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import repartition_small_scan, repartition_for_grouping
from inkweave.plans.staging import RollingCheckpoint, stage, stage_with_totals
from inkweave.sources.tables import create_literal_table

# 2^10 registers estimate the size of a neighbourhood with a standard error of 3.3%.
SKETCH_BITS = 10
MAX_SENT_SKETCHES = 250_000


def _build_chain_shortcuts(network: Network, source: int | None) -> DataFrame:
    """Return `(vertex, target, length, horizon)` shortcuts along each chain.

    Each endpoint has a shortcut to the chain's interior vertices and to the opposite endpoint.
    Every target also has a self-loop whose `horizon` is the length of its longest incoming shortcut.
    """
    endpoints = find_chain_endpoints(network, stop_at=source)
    end_to_end = (
        endpoints.groupBy("vertex")
        .agg(
            F.expr("min(end) AS a"),
            F.expr("max(end) AS b"),
            F.expr("sum(length) AS length"),
        )
        .selectExpr("stack(2, a, b, b, a) AS (vertex, target)", "length")
        .distinct()
    )
    shortcuts = end_to_end.union(endpoints.select("end", "vertex", "length"))
    horizons = shortcuts.groupBy("target").agg(F.expr("max(length) AS horizon"))
    self_loops = horizons.selectExpr(
        "target AS vertex", "target", "0L AS length", "horizon"
    )
    return stage(shortcuts.unionByName(self_loops, allowMissingColumns=True))


def _expand_frontier(
    network: Network, shortcuts: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Relax the edges of vertices whose distance decreased; return `(vertex, hops, horizon, nearer)`."""
    changed = frontier.filter("nearer").select("vertex", "hops")
    shortcut_messages = lookup(shortcuts, changed, "vertex").selectExpr(
        "hops + length", "horizon", "target"
    )
    messages = network.send(changed, "hops + 1 AS offer", "1L AS horizon").union(
        shortcut_messages
    )
    return (
        frontier.unionByName(messages, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            F.expr("min(hops) AS before"),
            F.expr("min(least(hops, offer)) AS after"),
            F.expr("coalesce(max(horizon), 1) AS horizon"),
        )
        .selectExpr(
            "vertex", "after AS hops", "horizon", "NOT after <=> before AS nearer"
        )
    )


def _compute_hop_distances(network: Network, source: int | None) -> DataFrame:
    """Return `(vertex, hops)` for all vertices reachable from `source`.

    Each iteration writes only the frontier. A vertex closer to the source than all vertices that
    just changed will never change or send again. One that trails them by more than its horizon can
    therefore receive no more messages, so it is settled and removed from the frontier.
    """
    shortcuts = _build_chain_shortcuts(network, source)
    settled = []
    start = network.members.filter(F.col("vertex") == source)
    frontier = start.selectExpr(
        "vertex", "0L AS hops", "1L AS horizon", "true AS nearer"
    )
    while True:
        reached, totals = stage_with_totals(
            _expand_frontier(network, shortcuts, frontier),
            nearest="min(if(nearer, hops, NULL))",
        )
        if totals["nearest"] is None:
            return reduce(DataFrame.union, settled, reached).select("vertex", "hops")
        is_settled = F.expr("hops + horizon") < totals["nearest"]
        settled.append(reached.filter(is_settled))
        frontier = reached.filter(~is_settled)


def shortest_paths_from_top_hub(network: Network) -> DataFrame:
    """Return `(user_id, hops, via_id)`, the shortest paths from the highest-degree vertex.

    `via_id` is the smallest neighbour one hop closer to the source; it and `hops` are null for
    unreachable vertices. Each iteration advances the search by one edge or one chain of any length.
    """
    source = network.members.selectExpr("min(struct(-degree, vertex)).vertex").first()[
        0
    ]
    messages = network.send(
        _compute_hop_distances(network, source), "hops", "vertex AS sender"
    )
    reached = (
        messages.groupBy("vertex")
        .agg(F.expr("min(struct(hops, sender)) AS nearest"))
        .selectExpr(
            "vertex",
            "nearest.hops + int(nearest.sender != vertex) AS hops",
            "nullif(nearest.sender, vertex) AS via",
        )
    )
    all_vertices = network.members.join(reached, "vertex", "left")
    return network.named(all_vertices, "via", "via_id").select(
        "user_id", "hops", "via_id"
    )


def _init_neighbourhood_sketches(network: Network) -> DataFrame:
    """Return `(vertex, sketch)` with a HyperLogLog sketch of each vertex and its neighbours."""
    return (
        repartition_for_grouping(network.pages, "vertex")
        .selectExpr("vertex", "explode(targets) AS target")
        .groupBy("vertex")
        .agg(F.expr(f"hll_sketch_agg(target, {SKETCH_BITS}) AS sketch"))
    )


def _propagate_sketches(network: Network, sketches: DataFrame) -> DataFrame:
    """Extend each sketch by one hop (HyperANF: Boldi, Rosa and Vigna, 2011)."""
    messages = network.send(sketches, "sketch")
    return network.group_by_receiver(messages).agg(
        F.expr("hll_union_agg(sketch) AS sketch")
    )


def estimate_two_hop_reach(network: Network) -> DataFrame:
    """Return `(user_id, degree, reach)`, estimating the number of other users within two hops."""
    sketches = _propagate_sketches(network, _init_neighbourhood_sketches(network))
    sizes = sketches.selectExpr("vertex", "hll_sketch_estimate(sketch) - 1 AS estimate")
    return network.members.join(sizes, "vertex").selectExpr(
        "user_id",
        "degree",
        f"least(greatest(estimate, degree), {network.n_members - 1}) AS reach",
    )


def _estimate_pairs_by_message_passing(
    network: Network, max_hops: int
) -> Iterator[int]:
    """Estimate pair counts like `estimate_pairs_within`, but by sending sketches along the edges."""
    reach_sql = f"least(hll_sketch_estimate(sketch), {network.n_members}) - 1"
    checkpoint = RollingCheckpoint()
    sketches = _init_neighbourhood_sketches(network)
    for _ in range(1, max_hops):
        sketches, totals = checkpoint.advance(
            _propagate_sketches(network, sketches),
            n_pairs=f"coalesce(sum({reach_sql}), 0)",
        )
        sketches = repartition_small_scan(sketches, "vertex")
        yield totals["n_pairs"]


def estimate_neighbourhood_function(network: Network, max_hops: int = 6) -> DataFrame:
    """Return `(hops, n_pairs, n_members)`, estimating the number of ordered pairs within `hops`.

    Small networks shuffle whole sketches, which are almost exact at low cardinalities. Large
    networks merge the same registers where they are stored.
    """
    if network.n_links <= MAX_SENT_SKETCHES:
        estimates = _estimate_pairs_by_message_passing(network, max_hops)
    else:
        estimates = estimate_pairs_within(network, max_hops, SKETCH_BITS)
    n_pairs = accumulate(estimates, max, initial=network.n_links)
    return create_literal_table(
        network.members.sparkSession,
        [
            (hops, count, network.n_members)
            for hops, count in enumerate(n_pairs, start=1)
        ],
        "hops int, n_pairs bigint, n_members bigint",
    )
