"""Partition-local star contraction of edges, preserving connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 32 * 1024**2


def _connected_component_labels(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the lowest node in its component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_block_to_stars(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[col_index] for col_index in (0, 1) for batch in block]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    members = endpoints.dictionary
    hashes = np.empty(len(members), np.int64)
    hashes[codes] = np.concatenate(
        [batch[col_index] for col_index in (2, 3) for batch in block]
    )
    hash_order = np.argsort(hashes)
    src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
    members = members.take(hash_order)
    centres = members.take(_connected_component_labels(src, dst, len(members)))
    return pa.record_batch({"user_id": members, "friend_id": centres})


def contract_to_local_stars(
    edges: DataFrame, salt: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Edges `(user_id, friend_id)` with the same members and components as `edges`, unshuffled.

    Each task reads its edges in blocks of about `block_bytes`. Every member of a block gets one
    edge, to the member of lowest salted hash that the block connects it to, which may be itself.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, buffered_bytes = [], 0
        for batch in batches:
            block.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield _contract_block_to_stars(block)
                block, buffered_bytes = [], 0
        if block:
            yield _contract_block_to_stars(block)

    endpoints = edges.select("user_id", "friend_id")
    hash_exprs = (
        f"xxhash64({salt}, {column}) AS {column}_hash" for column in endpoints.columns
    )
    return endpoints.selectExpr("*", *hash_exprs).mapInArrow(
        contract_partition, endpoints.schema
    )
