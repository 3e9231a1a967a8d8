"""Connected components of an edge list, using per-partition union-find and iterative merging."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage, stage_with_totals

MAX_FOREST_NODES = 500_000


class _UnionFind:
    """Disjoint-set forest in which each set's root is the node with the lowest priority value."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}
        self._priorities: dict[int, int] = {}

    def _root(self, node: int) -> int:
        parents = self.parents
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    def link(self, src: int, dst: int, src_priority: int, dst_priority: int) -> None:
        self._priorities[src], self._priorities[dst] = src_priority, dst_priority
        parent, child = sorted(
            (self._root(src), self._root(dst)), key=self._priorities.get
        )
        self.parents[child] = parent

    def roots(self) -> pa.RecordBatch:
        columns = {
            "node": list(self.parents),
            "root": list(map(self._root, self.parents)),
        }
        return pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )


def _find_local_roots(edges: DataFrame, forest_nodes: int) -> DataFrame:
    """Return `(node, roots)`: each node's roots across all local forests, lowest priority first."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = _UnionFind()
        for batch in batches:
            for edge in zip(
                *(column.to_numpy().tolist() for column in batch.columns), strict=True
            ):
                forest.link(*edge)
                if len(forest.parents) >= forest_nodes:
                    yield forest.roots()
                    forest = _UnionFind()
        yield forest.roots()

    return (
        edges.selectExpr("one", "other", "xxhash64(one)", "xxhash64(other)")
        .mapInArrow(process_partition, "node bigint, root bigint")
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(xxhash64(root), root))).root AS roots"
            )
        )
    )


def components(edges: DataFrame, forest_nodes: int = MAX_FOREST_NODES) -> DataFrame:
    """Return `(doc_id, component_id)` for every id in the two columns of `edges`.

    The component id is the smallest id in the component. Each task runs union-find on its own
    partition, flushing the forest when it reaches `forest_nodes` nodes. Edges are never grouped by
    key, so high-degree nodes do not cause skew. If a node gets several roots (at most one per
    forest), they are merged in the next iteration. Roots are chosen by hash, so even a long chain
    converges in a logarithmic number of iterations.
    """
    edges = edges.toDF("one", "other").selectExpr(
        "bigint(one) AS one", "bigint(other) AS other"
    )
    label_history = []
    while True:
        local_roots, unresolved = stage_with_totals(
            _find_local_roots(edges, forest_nodes), n="count_if(size(roots) > 1)"
        )
        label_history.append(local_roots.selectExpr("node", "roots[0] AS label"))
        if not unresolved["n"]:
            break
        edges = local_roots.selectExpr(
            "roots[0] AS one", "explode(roots) AS other"
        ).filter("one != other")

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = lookup(
            previous_labels, labels.toDF("label", "final"), "label", "left"
        ).selectExpr("node", "coalesce(final, label) AS label")
    labels = stage(labels) if label_history else labels
    component_ids = labels.groupBy("label").agg(F.expr("min(node) AS component_id"))
    return stage(
        lookup(labels, component_ids, "label").selectExpr(
            "node AS doc_id", "component_id"
        )
    )
