"""HyperLogLog sketches of k-hop neighbourhoods, computed without shuffling a sketch per link.

Registers merge independently, so the sketches are partitioned into a grid of member blocks by
register bands, with one task per cell. A task reads its block's incoming links and its band, one
cell at a time. Each iteration writes every sketch once, with no shuffle, for all blocks to read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.operators.graph.network import MESSAGES_PER_TASK, Network
from inkweave.plans.arrays import to_list_array, flatten_lists, lengths
from inkweave.plans.filesystem import Location
from inkweave.plans.tiles import (
    StagedPartitions,
    apply_per_partition,
    map_partition_ids,
    stage_partitions,
    estimate_partition_count,
    stage_without_shuffle,
)

BAND_REGISTERS = 64
BLOCK_MEMBERS = 1_500_000
TILE_LINKS = 8_000_000
MEMBERS_PER_ROW = 16_384
CELL_ROWS = (
    "cell int, first int, registers binary, n_empty array<tinyint>, mass array<float>"
)
# A register with value `k` adds `2^-k` to its sketch's `mass`; empty ones are counted separately.
MASSES = np.r_[0, 0.5 ** np.arange(1, 64)].astype(np.float32)


@dataclass(frozen=True)
class BlockGrid:
    """Assigns members to blocks round-robin; `offsets` counts the members in earlier partitions."""

    n_members: int
    n_blocks: int
    n_bands: int
    offsets: np.ndarray

    @classmethod
    def of(cls, network: Network, precision: int) -> BlockGrid:
        """Build a grid for sketches of `2^precision` registers, with task-sized cells and tiles."""
        partition_sizes = dict(
            network.members.groupBy(F.expr("shiftright(vertex, 38)")).count().collect()
        )
        offsets = np.cumsum(
            [
                0,
                *(
                    partition_sizes.get(partition_id, 0)
                    for partition_id in range(max(partition_sizes))
                ),
            ]
        )
        min_blocks_for_links = math.ceil(math.sqrt(network.n_links / TILE_LINKS))
        n_blocks = max(
            2, min_blocks_for_links, math.ceil(network.n_members / BLOCK_MEMBERS)
        )
        return cls(network.n_members, n_blocks, 2**precision // BAND_REGISTERS, offsets)

    def places(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vertex's index within its block, and its block id."""
        partition_ids, row_indices = np.divmod(vertices >> 5, 2**33)
        return np.divmod(self.offsets[partition_ids] + row_indices, self.n_blocks)

    def block_of(self, vertex: str) -> str:
        """Return a SQL expression for the block id of `vertex`, consistent with `places`."""
        offset_sql = (
            f"array({', '.join(map(str, self.offsets))})[int(shiftright({vertex}, 38))]"
        )
        return (
            f"int(({offset_sql} + shiftright({vertex}, 5) % {2**33}) % {self.n_blocks})"
        )

    def empty_cell(self, block: int) -> np.ndarray:
        """Allocate one band of zeroed registers for each member of `block`."""
        block_size = len(range(block, self.n_members, self.n_blocks))
        return np.zeros((block_size, BAND_REGISTERS), np.uint8)


def _stage_link_tiles(network: Network, grid: BlockGrid) -> StagedPartitions:
    """Stage links as block-local indices `(receivers, senders)`, partitioned by endpoint blocks.

    The receivers in a row are distinct and have the same number of senders. `senders` is stored in
    column-major order: every receiver's first sender, then every receiver's second, and so on.
    """

    def build_tile_rows(chunk_id: int, pages: pa.Table) -> pa.Table:
        receivers = np.repeat(
            grid.places(pages["vertex"].to_numpy())[0], lengths(pages["targets"])
        )
        senders, source_blocks = grid.places(flatten_lists(pages["targets"]))
        _, group_ids, sender_counts = np.unique(
            receivers * grid.n_blocks + source_blocks,
            return_inverse=True,
            return_counts=True,
        )
        order = np.lexsort(
            (receivers, sender_counts := sender_counts[group_ids], source_blocks)
        )
        receivers, senders = receivers[order].astype(np.int32), senders[order].astype(
            np.int32
        )
        sender_counts, source_blocks = sender_counts[order], source_blocks[order]
        boundaries = np.r_[
            0,
            np.flatnonzero(np.diff(sender_counts) | np.diff(source_blocks)) + 1,
            len(order),
        ]
        row_receivers = np.concatenate(
            [
                receivers[start : end : sender_counts[start]]
                for start, end in pairwise(boundaries)
            ]
        )
        row_senders = [
            senders[start:end].reshape(-1, sender_counts[start]).T.ravel()
            for start, end in pairwise(boundaries)
        ]
        tile_ids = (
            chunk_id % grid.n_blocks * grid.n_blocks + source_blocks[boundaries[:-1]]
        )
        return pa.table(
            {
                "tile": tile_ids.astype(np.int32),
                "receivers": to_list_array(
                    row_receivers, np.diff(boundaries) // sender_counts[boundaries[:-1]]
                ),
                "senders": to_list_array(
                    np.concatenate(row_senders), np.diff(boundaries)
                ),
            }
        )

    spark = network.pages.sparkSession
    n_links = network.n_links + network.n_members
    chunks_per_block = math.ceil(
        estimate_partition_count(spark, n_links, MESSAGES_PER_TASK) / grid.n_blocks
    )
    chunk_sql = f"pmod(hash(vertex, page), {chunks_per_block}) * {grid.n_blocks} + {grid.block_of('vertex')}"
    pages = network.pages.selectExpr(f"{chunk_sql} AS chunk", "vertex", "targets")
    schema = "tile int, receivers array<int>, senders array<int>"
    tile_rows = apply_per_partition(
        pages, "chunk", chunks_per_block * grid.n_blocks, build_tile_rows, schema
    )
    return stage_without_shuffle(tile_rows, "tile", grid.n_blocks**2)


def _stage_initial_registers(
    network: Network, grid: BlockGrid, precision: int
) -> StagedPartitions:
    """Stage `(vertex, register, value)` by block, from each member's single-item Spark HLL sketch.

    In the DataSketches format, a single-item sketch is an eight-byte header followed by one
    little-endian coupon, with a six-bit value above a 26-bit address.
    """
    big_endian_sql = " || ".join(
        f"substr(sketch, {byte_pos}, 1)" for byte_pos in (12, 11, 10, 9)
    )
    coupon_sql = f"bigint(conv(hex({big_endian_sql}), 16, 10))"
    initial_registers = (
        network.members.groupBy("vertex")
        .agg(F.expr(f"hll_sketch_agg(vertex, {precision}) AS sketch"))
        .selectExpr(
            f"{grid.block_of('vertex')} AS block", "vertex", f"{coupon_sql} AS coupon"
        )
        .selectExpr(
            "block",
            "vertex",
            f"coupon % {2**precision} AS register",
            "shiftright(coupon, 26) AS value",
        )
    )
    return stage_partitions(initial_registers, "block", grid.n_blocks)


def _load_initial_cell(
    own: StagedPartitions, grid: BlockGrid, block: int, band: int
) -> np.ndarray:
    cell = grid.empty_cell(block)
    members = own.read(block)
    bands, register_indices = np.divmod(members["register"].to_numpy(), BAND_REGISTERS)
    members = members.filter(bands == band)
    member_indices = grid.places(members["vertex"].to_numpy())[0]
    cell[member_indices, register_indices[bands == band]] = members["value"].to_numpy()
    return cell


def _load_stored_cell(
    cells: StagedPartitions, grid: BlockGrid, block: int, band: int
) -> np.ndarray:
    cell = grid.empty_cell(block)
    rows = cells.read(block * grid.n_bands + band, ["first", "registers"])
    for start, compressed in zip(
        rows["first"].to_pylist(), rows["registers"], strict=True
    ):
        chunk = cell[start : start + MEMBERS_PER_ROW].reshape(-1)
        chunk[:] = np.frombuffer(
            pa.decompress(compressed.as_buffer(), len(chunk), "zstd"), np.uint8
        )
    return cell


def _serialise_cell(
    cell_id: int, cell: np.ndarray, is_last: bool
) -> Iterator[pa.Table]:
    for start in range(0, len(cell), MEMBERS_PER_ROW):
        chunk = cell[start : start + MEMBERS_PER_ROW]
        compressed = (
            None if is_last else pa.compress(chunk.reshape(-1), "zstd", asbytes=True)
        )
        list_lengths = np.array([len(chunk)])
        yield pa.table(
            {
                "cell": pa.array([cell_id], pa.int32()),
                "first": pa.array([start], pa.int32()),
                "registers": pa.array([compressed], pa.binary()),
                "n_empty": to_list_array(
                    (chunk == 0).sum(axis=1, dtype=np.int8), list_lengths
                ),
                "mass": to_list_array(MASSES.take(chunk).sum(axis=1), list_lengths),
            }
        )


def _propagate_registers(
    spark: SparkSession,
    grid: BlockGrid,
    tiles: StagedPartitions,
    cells: StagedPartitions,
    is_first: bool,
    is_last: bool,
) -> StagedPartitions:
    """Propagate registers one hop. If `is_first`, `cells` comes from `_stage_initial_registers`."""
    read_cell = _load_initial_cell if is_first else _load_stored_cell

    def merge_cell(cell_id: int) -> Iterator[pa.Table]:
        block, band = divmod(cell_id, grid.n_bands)
        cell = grid.empty_cell(block)
        for source_block in range(grid.n_blocks):
            if links := tiles.read(block * grid.n_blocks + source_block):
                source_cell = read_cell(cells, grid, source_block, band)
                for row in zip(links["receivers"], links["senders"], strict=True):
                    receivers, senders = (indices.values.to_numpy() for indices in row)
                    incoming_max = source_cell.take(
                        senders.reshape(-1, len(receivers)), axis=0
                    ).max(axis=0)
                    cell[receivers] = np.maximum(
                        incoming_max, cell.take(receivers, axis=0), out=incoming_max
                    )
        return _serialise_cell(cell_id, cell, is_last)

    n_cells = grid.n_blocks * grid.n_bands
    return stage_without_shuffle(
        map_partition_ids(spark, n_cells, merge_cell, CELL_ROWS), "cell", n_cells
    )


def _estimate_cardinalities(
    n_empty: np.ndarray, mass: np.ndarray, n_registers: int
) -> np.ndarray:
    """Estimate the cardinalities of non-empty sets using the improved estimator of Ertl (2017)."""
    empty_fractions = np.arange(n_registers) / n_registers
    sigma = empty_fractions + sum(
        empty_fractions ** (2**k) * 2 ** (k - 1) for k in range(1, 32)
    )
    return np.rint(n_registers**2 / math.log(4) / (n_registers * sigma[n_empty] + mass))


def _count_reachable(
    spark: SparkSession, grid: BlockGrid, cells: StagedPartitions
) -> DataFrame:
    def count_block_pairs(block: int) -> list[pa.Table]:
        n_empty = mass = 0
        for band in range(grid.n_bands):
            rows = cells.read(block * grid.n_bands + band, ["first", "n_empty", "mass"])
            rows = rows.sort_by("first")
            n_empty += flatten_lists(rows["n_empty"]).astype(np.int32)
            mass += flatten_lists(rows["mass"]).astype(np.float64)
        cardinalities = _estimate_cardinalities(
            n_empty, mass, grid.n_bands * BAND_REGISTERS
        )
        return [
            pa.table(
                {
                    "n": [
                        (
                            cardinalities.clip(1, grid.n_members).astype(np.int64) - 1
                        ).sum()
                    ]
                }
            )
        ]

    return map_partition_ids(spark, grid.n_blocks, count_block_pairs, "n bigint")


def estimate_pairs_within(
    network: Network, max_hops: int, precision: int
) -> Iterator[int]:
    """Yield estimated ordered pair counts within 2 to `max_hops` hops. `network` must have links."""
    spark = network.pages.sparkSession
    grid = BlockGrid.of(network, precision)
    tiles, cells = _stage_link_tiles(network, grid), _stage_initial_registers(
        network, grid, precision
    )
    for hops in range(1, max_hops + 1):
        previous_cells, cells = cells, _propagate_registers(
            spark, grid, tiles, cells, hops == 1, hops == max_hops
        )
        Location(spark, previous_cells.folder).remove()
        if hops > 1:
            yield sum(row.n for row in _count_reachable(spark, grid, cells).collect())
