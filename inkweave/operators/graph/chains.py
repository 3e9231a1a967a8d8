"""Detection of chains of degree-2 vertices, so algorithms can traverse each in a single step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.graph.network import Network
from inkweave.plans.joins import lookup
from inkweave.plans.staging import RollingCheckpoint


def find_chain_endpoints(network: Network, stop_at: int | None = None) -> DataFrame:
    """Return `(vertex, end, length)`: each interior chain vertex's distance to both endpoints.

    A chain ends at a vertex whose degree is not 2, or at `stop_at`. An isolated cycle has no
    endpoints and produces no rows. Pointer jumping (Wyllie, 1979) doubles the walk length on each
    iteration, so a million-vertex chain takes twenty iterations, over the chain vertices only.
    """
    interior_pages = network.pages.filter(
        F.expr("degree = 2") & ~F.col("vertex").eqNullSafe(stop_at)
    )
    # Each walk heads away from the neighbour `back`; its latest edge is from `last` to `end`.
    walks = (
        interior_pages.groupBy("vertex")
        .agg(F.expr("array_remove(flatten(collect_list(targets)), vertex) AS sides"))
        .selectExpr(
            "vertex", "stack(2, sides[0], sides[1], sides[1], sides[0]) AS (back, end)"
        )
        .selectExpr("vertex", "back", "vertex AS last", "end", "1L AS length")
    )
    checkpoint, prev_n_ended = RollingCheckpoint(), 0
    while True:
        successors = walks.selectExpr(
            "vertex AS end", "back AS last", "(last, end, length) AS next"
        )
        walks, totals = checkpoint.advance(
            lookup(walks, successors, ["end", "last"], "left").selectExpr(
                "vertex",
                "back",
                "coalesce(next.last, last) AS last",
                "coalesce(next.end, end) AS end",
                "length + coalesce(next.length, 0) AS length",
                "next IS NULL AS ended",
            ),
            n_walks="count(*)",
            n_ended="count_if(ended)",
        )
        if totals["n_ended"] in (prev_n_ended, totals["n_walks"]):
            return walks.filter("ended").select("vertex", "end", "length")
        prev_n_ended = totals["n_ended"]
