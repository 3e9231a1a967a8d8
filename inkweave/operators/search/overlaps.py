"""Cosine similarity between a block of sparse document vectors and other shards, within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from inkweave.operators.search.max_score import TIE_MARGIN, TopKAccumulator
from inkweave.plans.arrays import (
    dictionary_encode,
    flatten_lists,
    lengths,
    positions,
    concat_ranges,
    grouped_suffix_sums,
)

PRODUCTS_AT_ONCE = 250_000


def _batch_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split `sizes` into consecutive `(start, end)` batches.

    Excluding its first item, each batch sums to less than `PRODUCTS_AT_ONCE`.
    """
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // PRODUCTS_AT_ONCE)) + 1
    return pairwise([0, *boundaries, len(sizes)])


class SparseVectors:
    """`(doc_id, terms, units)` rows in a flat, CSR-style layout; `rows` maps entries to rows."""

    def __init__(self, table: pa.Table):
        self.ids = table["doc_id"].combine_chunks()
        self.sizes = lengths(table["terms"])
        self.terms = flatten_lists(table["terms"])
        self.units = flatten_lists(table["units"])
        self.starts = np.r_[0, self.sizes.cumsum()]
        self.rows = np.repeat(np.arange(len(table)), self.sizes)

    def tails(self) -> np.ndarray:
        """Return each entry's suffix norm: the L2 norm of its vector from that entry onwards."""
        return np.sqrt(grouped_suffix_sums(self.units * self.units, self.sizes))

    def postings(self, *names: str) -> pa.Table:
        """Return each entry's id, term and normalised weight, using `names` as the column names."""
        return pa.table([self.ids.take(self.rows), self.terms, self.units], list(names))


class IndexedBlock(SparseVectors):
    """Sparse vectors indexed once for repeated comparison with other vectors."""

    def __init__(self, table: pa.Table):
        super().__init__(table)
        self.codes, self.vocabulary = dictionary_encode(pa.array(self.terms))
        cells = self.rows * len(self.vocabulary) + self.codes
        order = np.argsort(cells)
        self._cells, self._cell_units = cells[order], self.units[order]

    def _cosines(
        self, own: np.ndarray, others: SparseVectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the full dot product of each pair of rows in `own` and `other_rows`."""
        cosines = np.zeros(len(own))
        for start, end in _batch_ranges(others.sizes[other_rows]):
            sizes = others.sizes[other_rows[start:end]]
            entries = concat_ranges(others.starts[other_rows[start:end]], sizes)
            codes = positions(pa.array(others.terms[entries]), self.vocabulary)
            cells = np.repeat(own[start:end], sizes) * len(self.vocabulary) + codes
            cell_idx = self._cells[:-1].searchsorted(cells)
            is_shared = (codes >= 0) & (self._cells[cell_idx] == cells)
            products = is_shared * self._cell_units[cell_idx] * others.units[entries]
            np.add.at(cosines, np.repeat(np.arange(start, end), sizes), products)
        return cosines

    def _overlaps(
        self,
        entry_idx: np.ndarray,
        others: SparseVectors,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of this block's rows, rows of `others` and their partial dot products.

        Each entry of `others` is multiplied by this block's entries in the slice of `entry_idx`
        given by `starts` and `sizes`. Each pair of rows is yielded once.
        """
        rows = self.rows[entry_idx]
        weights = self.units[entry_idx]
        n_others = len(others.ids)
        for start, end in _batch_ranges(np.bincount(others.rows, sizes, n_others)):
            batch = slice(others.starts[start], others.starts[end])
            matched = concat_ranges(starts[batch], sizes[batch])
            pairs = rows[matched] * n_others + np.repeat(
                others.rows[batch], sizes[batch]
            )
            pairs, pair_idx = np.unique(pairs, return_inverse=True)
            partial_scores = np.bincount(
                pair_idx,
                weights[matched] * np.repeat(others.units[batch], sizes[batch]),
            )
            yield *np.divmod(pairs, n_others), partial_scores

    def close_pairs(
        self, shards: Iterable[SparseVectors], threshold: float, cutoff: float
    ) -> Iterator:
        """Yield `(doc_a, doc_b, score)` tables covering all pairs whose cosine reaches `threshold`.

        Pairs up to `TIE_MARGIN` below the threshold may also be included.

        By the Cauchy-Schwarz inequality, a shared term and all more frequent terms contribute at
        most the product of its two suffix norms. Terms whose product is below `cutoff` can thus be
        skipped during candidate generation, which prunes the frequent terms that would cause an
        all-pairs comparison (Anastasiu and Karypis, 2014). The remaining terms must contribute at
        least `threshold - cutoff`.
        """
        suffix_norms = self.tails()
        # Composite sort key: term ascending, then suffix norm descending.
        keys = 4 * self.codes - suffix_norms
        entry_idx = np.flatnonzero(suffix_norms >= cutoff)
        entry_idx = entry_idx[np.argsort(keys[entry_idx])]
        keys = keys[entry_idx]
        term_starts = keys.searchsorted(4 * np.arange(len(self.vocabulary)) - 2)
        for others in shards:
            suffix_norms = others.tails()
            prefix_idx = np.flatnonzero(suffix_norms >= cutoff)
            codes = positions(pa.array(others.terms[prefix_idx]), self.vocabulary)
            prefix_idx = prefix_idx[codes >= 0]
            codes = codes[codes >= 0]
            starts, sizes = np.zeros((2, len(suffix_norms)), np.int64)
            starts[prefix_idx] = term_starts[codes]
            ends = keys.searchsorted(
                4 * codes - cutoff / suffix_norms[prefix_idx], "right"
            )
            sizes[prefix_idx] = ends - starts[prefix_idx]
            for own_rows, other_rows, partial_scores in self._overlaps(
                entry_idx, others, starts, sizes
            ):
                is_candidate = partial_scores >= threshold - cutoff - TIE_MARGIN
                if others is self:
                    is_candidate &= own_rows < other_rows
                own_rows = own_rows[is_candidate]
                other_rows = other_rows[is_candidate]
                scores = self._cosines(own_rows, others, other_rows)
                is_similar = scores >= threshold - TIE_MARGIN
                ids = self.ids.take(own_rows[is_similar]), others.ids.take(
                    other_rows[is_similar]
                )
                yield pa.table([*ids, scores[is_similar]], ["doc_a", "doc_b", "score"])

    def _shortlist(
        self, champion_lists: Iterable[SparseVectors], n_candidates: int
    ) -> pa.Table | None:
        """Return each row's top `n_candidates` other documents, scored on champion list entries."""
        entry_idx = np.argsort(self.codes)
        accumulator = TopKAccumulator(len(self.ids), n_candidates)
        # The extra trailing slot gives unknown terms (code -1) a size of 0.
        sizes = np.bincount(self.codes, minlength=len(self.vocabulary) + 1)
        starts, pending = sizes.cumsum() - sizes, []

        def flush() -> None:
            own_rows, ids, partial_scores = zip(*pending, strict=True)
            accumulator.offer(
                np.concatenate(own_rows),
                pa.concat_arrays(ids),
                np.concatenate(partial_scores),
            )
            pending.clear()

        for others in champion_lists:
            codes = positions(pa.array(others.terms), self.vocabulary)
            other_to_own = positions(others.ids, self.ids)
            for own_rows, other_rows, partial_scores in self._overlaps(
                entry_idx, others, starts[codes], sizes[codes]
            ):
                if (
                    is_candidate := (partial_scores >= accumulator.floors[own_rows])
                    & (own_rows != other_to_own[other_rows])
                ).any():
                    pending.append(
                        (
                            own_rows[is_candidate],
                            others.ids.take(other_rows[is_candidate]),
                            partial_scores[is_candidate],
                        )
                    )
                    if (
                        sum(len(batch[0]) for batch in pending)
                        > len(self.ids) * n_candidates
                    ):
                        flush()
        if pending:
            flush()
        return accumulator.rows

    def neighbours(
        self,
        champion_lists: Iterable[SparseVectors],
        shards: Iterable[SparseVectors],
        n_candidates: int,
        k: int,
    ) -> Iterator[pa.Table]:
        """Yield each row's top `k` candidates by exact cosine as `(query_id, doc_id, score)`."""
        if not (candidates := self._shortlist(champion_lists, n_candidates)):
            return
        own_rows = candidates["query"].to_numpy()
        scores = np.zeros(len(candidates))
        for others in shards:
            other_rows = positions(candidates["doc_id"], others.ids)
            scores[other_rows >= 0] = self._cosines(
                own_rows[other_rows >= 0], others, other_rows[other_rows >= 0]
            )
        accumulator = TopKAccumulator(len(self.ids), k)
        accumulator.offer(own_rows, candidates["doc_id"], scores)
        yield accumulator.rows.set_column(
            0, "query_id", self.ids.take(accumulator.rows["query"])
        )
