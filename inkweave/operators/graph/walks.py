"""Random-walk algorithms on a directed `Network`: PageRank and personalised PageRank."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.graph.blocks import Block, BlockedGraph
from inkweave.operators.graph.network import Network
from inkweave.plans.ranking import score_desc, top_k
from inkweave.plans.staging import RollingCheckpoint, stage
from inkweave.sources.tables import create_literal_table

STEPS_PER_STAGE = 6
WALKS_PER_PASS = 32
# Fraction of its score that a vertex retains in each iteration. This damps oscillation in pairs
# and chains, which are otherwise the slowest to converge. It does not change the solution.
INERTIA = 0.1


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Return PageRank scores as `(user_id, score)`, normalised to sum to 1.

    Dangling vertices distribute their score uniformly. That only rescales the solution, so it is
    handled by a single normalisation at the end. Iteration stops when the largest relative change,
    extrapolated as a geometric series, is within `tolerance`. Normalisation can at worst double
    that error.
    """
    restart = (1 - damping) * (1 - INERTIA)
    blocked_graph = BlockedGraph.of(network)
    checkpoint = RollingCheckpoint()

    def compute_contributions(block: Block, scores: np.ndarray) -> np.ndarray:
        score_per_link = damping * (1 - INERTIA) * scores / np.maximum(block.degrees, 1)
        is_self_loop = block.targets == block.vertices[block.rows]
        return np.where(
            is_self_loop, INERTIA * scores[block.rows], score_per_link[block.rows]
        )

    def update_scores(scores: DataFrame) -> DataFrame:
        incoming = blocked_graph.scatter(scores, "score", compute_contributions)
        return incoming.selectExpr("vertex", f"{restart}D + total AS score")

    scores = network.members.selectExpr("vertex", "1D AS score")
    while True:
        for _ in range(STEPS_PER_STAGE - 1):
            scores = update_scores(scores)
        scores, _ = checkpoint.advance(scores)
        scores, metrics = checkpoint.advance(
            update_scores(scores).join(
                scores.selectExpr("vertex", "score AS before"), "vertex"
            ),
            mass="coalesce(sum(score), 1)",
            change="coalesce(max(abs(score / before - 1)), 0)",
        )
        if metrics["change"] / restart <= tolerance:
            return network.named(scores, "vertex", "user_id").selectExpr(
                "user_id", f"score / {metrics['mass']}D AS score"
            )


def _propagate_walk_mass(
    network: Network, sources: Sequence[int], steps: int, damping: float
) -> DataFrame:
    """Return `(vertex, home, mass)` for random walks with restart from each vertex in `sources`.

    The walks are batched as columns of a single row per vertex, so they share every message.
    """
    sources_array = f"array({', '.join(f'{source}L' for source in sources)})"
    mass_columns = [f"mass_{i}" for i in range(len(sources))]
    # A vertex's self-loop message carries the restart mass, which returns to each walk's source.
    share_expr = (
        f"if(target = vertex, if(degree > 0, 1 - {damping}D, 1), {damping}D / degree)"
    )
    destinations_expr = (
        f"explode(if(goes_home, {sources_array}, array(vertex))) AS vertex"
    )
    mass_aggregates = [
        F.expr(
            f"sum(if(goes_home AND vertex != {source}L, 0, share * {column})) AS {column}"
        )
        for source, column in zip(sources, mass_columns, strict=True)
    ]
    checkpoint = RollingCheckpoint()
    walks = create_literal_table(
        network.members.sparkSession,
        [
            (vertex, *(float(vertex == source) for source in sources))
            for vertex in sources
        ],
        ", ".join(["vertex bigint", *(f"{column} double" for column in mass_columns)]),
    )
    for step in range(1, steps + 1):
        walks = (
            network.send(
                walks,
                *mass_columns,
                f"{share_expr} AS share",
                "target = vertex AS goes_home",
            )
            .selectExpr(*mass_columns, "share", "goes_home", destinations_expr)
            .groupBy("vertex")
            .agg(*mass_aggregates)
        )
        if step % STEPS_PER_STAGE == 0 or step == steps:
            walks, _ = checkpoint.advance(walks)
    mass_by_source = f"arrays_zip({sources_array}, array({', '.join(mass_columns)}))"
    return walks.selectExpr(
        "vertex", f"inline({mass_by_source}) AS (home, mass)"
    ).filter("mass > 0")


def recommend_by_personalised_pagerank(
    network: Network,
    users: DataFrame,
    k: int = 10,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Return the top `k` `(user_id, rank, candidate_id, score)` rows by personalised PageRank.

    Each walk starts at the user. At each step it follows a random link with probability `damping`;
    otherwise, or at a dangling vertex, it restarts at the user. `score` is the exact probability of
    ending at the candidate after `steps` steps. Intended for a small set of `users`, as the graph
    is traversed once per batch of `WALKS_PER_PASS`.
    """
    sources = stage(
        network.members.join(users, "user_id", "semi").select("vertex").sort("vertex")
    )
    batch_results = (
        _propagate_walk_mass(network, [row.vertex for row in batch], steps, damping)
        for batch in batched(sources.toLocalIterator(), WALKS_PER_PASS)
    )
    empty_df = create_literal_table(
        users.sparkSession, [], "vertex bigint, home bigint, mass double"
    )
    existing_links = network.send(sources, "vertex AS home")
    candidates = reduce(DataFrame.union, batch_results, empty_df).join(
        existing_links, ["home", "vertex"], "anti"
    )
    top_candidates = top_k(candidates, ["home"], [score_desc("mass", 9), "vertex"], k)
    recommendations = network.named(
        network.named(top_candidates, "home", "user_id"), "vertex", "candidate_id"
    )
    return recommendations.selectExpr(
        "user_id", "rank", "candidate_id", "mass AS score"
    )
