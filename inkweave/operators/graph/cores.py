"""K-core decomposition of an undirected `Network` by lowering an upper `bound` for each vertex."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.graph.blocks import Block, BlockedGraph
from inkweave.operators.graph.chains import find_chain_endpoints
from inkweave.operators.graph.network import Network
from inkweave.plans.arrays import positions, grouped_suffix_sums
from inkweave.plans.joins import lookup
from inkweave.plans.staging import RollingCheckpoint

STEPS_PER_STAGE = 3
LINKS_PER_SHARD = 100_000
# Multiplicative hashing: the high bits of a product with this odd constant spread vertex ids evenly.
HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def _count_neighbour_bounds(
    block: Block, own: np.ndarray, theirs: np.ndarray
) -> pa.Table:
    """Return `(vertex, bound, n, before, n_links)`, where `n` neighbours on a page support `bound`.

    A page that holds a vertex's complete adjacency list emits only its h-index, the highest bound
    that enough neighbours support.
    """
    is_neighbour = block.targets != block.vertices[block.rows]
    n_bins = own.max() + 1
    capped_bounds = np.minimum(theirs, own[block.rows]) * is_neighbour
    keys, counts = np.unique(block.rows * n_bins + capped_bounds, return_counts=True)
    rows, bounds = np.divmod(keys, n_bins)
    h_index = np.zeros_like(own)
    is_complete = block.sizes > block.degrees
    n_at_least = grouped_suffix_sums(counts, np.bincount(rows)).astype(np.int64)
    np.maximum.at(h_index, rows, np.minimum(bounds, n_at_least))
    is_partial = ~is_complete[rows]
    rows = np.r_[np.flatnonzero(is_complete), rows[is_partial]]
    return pa.table(
        {
            "vertex": block.vertices[rows],
            "bound": np.r_[h_index[is_complete], bounds[is_partial]],
            "n": np.r_[h_index[is_complete], counts[is_partial]],
            "before": own[rows],
            "n_links": block.degrees[rows],
        }
    )


def _h_index_step(blocked_graph: BlockedGraph, bounds: DataFrame) -> DataFrame:
    """Lower each bound to the greatest `h` such that `h` neighbours have a bound of at least `h`.

    Bounds are pre-aggregated by value, so a hub's window has one row per page and distinct value.
    """
    schema = "vertex bigint, bound bigint, n bigint, before bigint, n_links bigint"
    return (
        blocked_graph.gather(bounds, "bound", _count_neighbour_bounds, schema)
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY vertex ORDER BY bound DESC) AS at_least"
        )
        .groupBy("vertex")
        .agg(
            F.expr("max(least(bound, at_least)) AS bound"),
            F.expr("max(before) AS before"),
            F.expr("max(n_links) AS n_links"),
        )
    )


def _find_unsupported_vertices(level: pa.Table) -> pa.Table:
    """Peel a shard of `(vertex, supporter, bound, n)` rows and return the vertices whose bound drops.

    Supporters outside the shard arrive as one count per vertex, with a null `supporter`. They are
    assumed to keep their bounds, so every result remains a valid upper bound.
    """
    # Each vertex counts as its own supporter, so its support must exceed its bound.
    bound = level["bound"][0].as_py()
    support = Counter()
    dependants = defaultdict(list)
    columns = (level[name].to_pylist() for name in ("vertex", "supporter", "n"))
    for vertex, supporter, n in zip(*columns, strict=True):
        support[vertex] += n
        dependants[supporter].append(vertex)
    peeled = [vertex for vertex, n in support.items() if n <= bound]
    for supporter in peeled:
        for vertex in dependants[supporter]:
            support[vertex] -= 1
            if support[vertex] == bound:
                peeled.append(vertex)
    new_bounds = pa.repeat(bound - 1, len(peeled))
    return pa.table({"vertex": pa.array(peeled, pa.int64()), "bound": new_bounds})


def _compute_support(
    network: Network,
    bounds: DataFrame,
    shard_links: int,
    blocked_graph: BlockedGraph | None = None,
) -> DataFrame:
    """Return `(bound, shard, vertex, supporter, n)` for each level (bound value) that lost vertices.

    Only supporters in the same level and shard get their own row, even for a hub. Levels are
    collected to the driver; there are at most about the square root of the edge count.
    """
    affected_levels = (
        bounds.selectExpr(
            "*", "explode(sequence(bound, least(before, bound + 1))) AS level"
        )
        .groupBy("level")
        .agg(
            F.expr("sum(n_links) AS n_links"),
            F.expr("bool_or(level > bound) AS weakened"),
        )
        .filter("weakened")
        .selectExpr("level AS bound", f"n_links DIV {int(shard_links)} + 1 AS n_shards")
        .toArrow()
    )

    def compute_block_support(
        block: Block, own: np.ndarray, theirs: np.ndarray
    ) -> pa.Table:
        level_indices = positions(pa.array(own), affected_levels["bound"])
        edge_indices = np.flatnonzero(
            (level_indices[block.rows] >= 0) & (theirs >= own[block.rows])
        )
        rows, supporters = block.rows[edge_indices], block.targets[edge_indices]

        def get_shard(vertices: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return (vertices * HASH_MULTIPLIER >> 32) % affected_levels[
                "n_shards"
            ].to_numpy()[level_indices[rows]]

        is_local = get_shard(supporters, rows) == get_shard(block.vertices[rows], rows)
        is_local &= theirs[edge_indices] == own[rows]
        remote_rows, n_remote = np.unique(rows[~is_local], return_counts=True)
        rows = np.r_[remote_rows, rows[is_local]]
        is_remote = np.arange(len(rows)) < len(remote_rows)
        return pa.table(
            {
                "bound": own[rows],
                "shard": get_shard(block.vertices[rows], rows),
                "vertex": block.vertices[rows],
                "supporter": pa.array(
                    np.r_[remote_rows, supporters[is_local]], mask=is_remote
                ),
                "n": np.r_[n_remote, np.ones(is_local.sum(), np.int64)],
            }
        )

    schema = "bound bigint, shard bigint, vertex bigint, supporter bigint, n bigint"
    return (blocked_graph or BlockedGraph.of(network)).gather(
        bounds, "bound", compute_block_support, schema
    )


def compute_core_numbers(
    network: Network, shard_links: int = LINKS_PER_SHARD
) -> DataFrame:
    """Return `(user_id, degree, core_number)` with exact core numbers.

    Bounds start at the degrees and are lowered to the h-index of the neighbours' bounds until they
    converge (Lü, Zhou, Zhang and Stanley, 2016). Most iterations would be spent on cascades
    that advance one vertex at a time. To avoid this, between stages each chain is lowered directly
    to its endpoints' bounds, and each level is peeled within shards of about `shard_links` edges.
    """
    chains = find_chain_endpoints(network).selectExpr(
        "vertex AS member", "end AS vertex"
    )
    blocked_graph = BlockedGraph.of(network)
    checkpoint = RollingCheckpoint()
    bounds = network.members.selectExpr("vertex", "degree AS bound")
    while True:
        for _ in range(STEPS_PER_STAGE):
            bounds = _h_index_step(blocked_graph, bounds)
        bounds, totals = checkpoint.advance(
            bounds, n_changed="count_if(bound != before)"
        )
        if not totals["n_changed"]:
            return network.members.join(bounds, "vertex").selectExpr(
                "user_id", "degree", "bound AS core_number"
            )
        chain_bounds = lookup(chains, bounds.filter("bound < 2"), "vertex").select(
            "member", "bound"
        )
        all_bounds = bounds.select("vertex", "bound").union(chain_bounds)
        shards = _compute_support(network, bounds, shard_links, blocked_graph).groupBy(
            "bound", "shard"
        )
        all_bounds = all_bounds.union(
            shards.applyInArrow(
                _find_unsupported_vertices, "vertex bigint, bound bigint"
            )
        )
        bounds = all_bounds.groupBy("vertex").agg(F.expr("min(bound) AS bound"))
