"""A block-partitioned `Network` for iterative algorithms that send one value along every edge.

Adjacency pages are staged once in blocks, and each vertex is assigned a home partition. The routing
table of vertices shared by each block and home partition never changes, so it is also staged once.
Each iteration then shuffles one array of values per (block, home) pair, with no ids or edges and
only one value per block for a hub.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inkweave.operators.graph.network import MESSAGES_PER_TASK, Network
from inkweave.plans.arrays import (
    to_list_array,
    dictionary_encode,
    flatten_lists,
    lengths,
    positions,
)
from inkweave.plans.tiles import (
    StagedPartitions,
    apply_per_partition,
    map_partition_ids,
    stage_partitions,
    estimate_partition_count,
)


class Block:
    """One block's adjacency pages in a task. `rows` and `targets` hold each edge's page and target."""

    def __init__(self, pages: StagedPartitions, block_id: int):
        table = pages.read(block_id)
        self.vertices = table["vertex"].to_numpy()
        self.degrees = table["degree"].to_numpy()
        self.targets = flatten_lists(table["targets"])
        self.sizes = lengths(table["targets"])
        self.rows = np.repeat(np.arange(len(table)), self.sizes)
        codes, unique_vertices = dictionary_encode(
            pa.chunked_array([self.vertices, self.targets])
        )
        self.own_slots, self.slots = np.split(codes, [len(table)])
        self.contacts = unique_vertices.to_numpy()
        self._number, self._homes = block_id, ((self.contacts >> 5) % pages.n).astype(
            np.int32
        )
        self._by_home = np.argsort(self._homes, stable=True)

    def packed(self, values: np.ndarray) -> pa.Table:
        """Pack one value per vertex in `contacts` into `(block, home, values)` messages."""
        home_ids, sizes = np.unique(self._homes, return_counts=True)
        block_ids = np.full_like(home_ids, self._number)
        payloads = to_list_array(values[self._by_home], sizes)
        return pa.table({"block": block_ids, "home": home_ids, "values": payloads})

    def unpacked(self, messages: pa.Table) -> np.ndarray:
        """Unpack messages into one value per vertex in `contacts`; the inverse of `packed`."""
        received = flatten_lists(messages.sort_by("home")["values"])
        values = np.empty_like(received)
        values[self._by_home] = received
        return values


def _lookup_values(vertices: np.ndarray, state: pa.Table) -> np.ndarray:
    return (
        state["value"].take(positions(pa.array(vertices), state["vertex"])).to_numpy()
    )


def _message_schema(element_type: str) -> str:
    return f"block int, home int, values array<{element_type}>"


@dataclass(frozen=True)
class BlockedGraph:
    """Adjacency `pages` partitioned by block, and the routing table `routes` partitioned by home.

    `routes` lists the vertices that each home partition shares with each block.
    """

    pages: StagedPartitions
    routes: StagedPartitions

    @classmethod
    def of(cls, network: Network) -> BlockedGraph:
        """Stage the adjacency pages of `network`, spreading each hub's pages across blocks."""
        spark = network.pages.sparkSession
        n_blocks = estimate_partition_count(
            spark, network.n_links + network.n_members, MESSAGES_PER_TASK
        )
        block_sql = f"int((shiftright(vertex, 5) + page) % {n_blocks}) AS block"
        page_rows = network.pages.selectExpr(block_sql, "vertex", "degree", "targets")
        pages = stage_partitions(page_rows, "block", n_blocks)

        def build_routes(block_id: int) -> list[pa.Table]:
            if not pages.read(block_id):
                return []
            block = Block(pages, block_id)
            return [block.packed(block.contacts)]

        return cls(
            pages,
            stage_partitions(
                map_partition_ids(
                    spark, n_blocks, build_routes, _message_schema("bigint")
                ),
                "home",
                n_blocks,
            ),
        )

    def gather(
        self,
        state: DataFrame,
        value_sql: str,
        block_fn: Callable[[Block, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `block_fn` with each block, its source value per page and its target value per edge.

        `state` must have one `(vertex, ...)` row per vertex, and `value_sql` must fit in 32 bits.
        """
        pages = self.pages
        routes = self.routes
        n_blocks = self.pages.n

        def send(home_id: int, home_state: pa.Table) -> pa.Table:
            home_routes = routes.read(home_id)
            values = _lookup_values(flatten_lists(home_routes["values"]), home_state)
            payloads = to_list_array(values, lengths(home_routes["values"]))
            home_ids = np.full(len(home_routes), home_id, np.int32)
            return pa.table(
                {"block": home_routes["block"], "home": home_ids, "values": payloads}
            )

        def receive(block_id: int, messages: pa.Table) -> pa.Table:
            block = Block(pages, block_id)
            values = block.unpacked(messages).astype(np.int64)
            return block_fn(block, values[block.own_slots], values[block.slots])

        home_sql = f"int(pmod(shiftright(vertex, 5), {n_blocks})) AS home"
        vertex_values = state.selectExpr(
            home_sql, "vertex", f"int({value_sql}) AS value"
        )
        messages = apply_per_partition(
            vertex_values, "home", n_blocks, send, _message_schema("int")
        )
        return apply_per_partition(messages, "block", n_blocks, receive, schema)

    def scatter(
        self,
        state: DataFrame,
        value_sql: str,
        message_fn: Callable[[Block, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return `(vertex, total)`, the sum of the values sent to each vertex, including self-loops.

        `message_fn` computes one value per edge of a block from `value_sql` of each page's vertex.
        """
        pages = self.pages
        routes = self.routes
        n_blocks = self.pages.n

        def send(block_id: int, block_state: pa.Table) -> pa.Table:
            block = Block(pages, block_id)
            edge_values = message_fn(block, _lookup_values(block.vertices, block_state))
            return block.packed(
                np.bincount(block.slots, edge_values, len(block.contacts))
            )

        def receive(home_id: int, messages: pa.Table) -> pa.Table:
            receivers = flatten_lists(routes.read(home_id).sort_by("block")["values"])
            codes, vertices = dictionary_encode(pa.array(receivers))
            totals = np.bincount(
                codes, flatten_lists(messages.sort_by("block")["values"])
            )
            return pa.table({"vertex": vertices, "total": totals})

        page_sql = f"explode(sequence(0, least(shiftleft(1, int(vertex & 31)), {n_blocks}) - 1)) AS page"
        vertex_values = state.selectExpr(
            "vertex", f"{value_sql} AS value", page_sql
        ).selectExpr(
            f"int((shiftright(vertex, 5) + page) % {n_blocks}) AS block",
            "vertex",
            "value",
        )
        messages = apply_per_partition(
            vertex_values, "block", n_blocks, send, _message_schema("double")
        )
        return apply_per_partition(
            messages, "home", n_blocks, receive, "vertex bigint, total double"
        )
