"""Top-k retrieval for a block of queries within a task, one shard of postings at a time.

Implements MaxScore (Turtle and Flood, 1995), which is exact. The scores seen so far give a lower
bound on a query's `k`-th score. Its most frequent terms generate no candidates as long as their
combined contribution cannot reach that threshold; they only add to existing candidates' scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from inkweave.plans.arrays import (
    dictionary_encode,
    flatten_lists,
    lengths,
    positions,
    concat_ranges,
    grouped_suffix_sums,
)

# Scores this close may tie once rounded for ranking, so pruning must keep both.
TIE_MARGIN = 2e-6


def _round_to_millionths(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 1e6 + 0.5)


class TopKAccumulator:
    """Running top `k` results per query, with ties broken by lowest document id.

    `rows` holds `(query, doc_id, score)`, where `query` is the query's index. `floors` holds each
    query's pruning threshold: lower scores can no longer enter its top `k`.
    """

    def __init__(self, n_queries: int, k: int):
        self.k, self.floors = k, np.zeros(n_queries)
        self.rows: pa.Table | None = None

    def offer(self, queries: np.ndarray, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Merge scored query-document pairs into the top `k`. Each may be offered only once."""
        rows = pa.table({"query": queries, "doc_id": doc_ids, "score": scores})
        if self.rows is not None:
            rows = pa.concat_tables([self.rows, rows])
        queries = rows["query"].to_numpy()
        scores = rows["score"].to_numpy()
        order = np.lexsort(
            (
                dictionary_encode(rows["doc_id"])[0],
                -_round_to_millionths(scores),
                queries,
            )
        )
        ranks = concat_ranges(1, np.bincount(queries))
        kth_idx = order[ranks == self.k]
        self.floors[queries[kth_idx]] = scores[kth_idx] - TIE_MARGIN
        self.rows = rows.take(order[ranks <= self.k])


def _top_k_for_query(
    terms: list[tuple],
    docs: np.ndarray,
    doc_weights: np.ndarray,
    score_buffer: np.ndarray,
    threshold: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` documents scoring at least `threshold`, and their scores.

    Each term is `(start, end, query_weight, upper_bound)`: its slice of `docs` and `doc_weights`,
    its weight in the query, and the maximum combined contribution of it and all later terms.
    `score_buffer` must be all zeros on entry and is reset before returning.
    """
    scanned = []
    for start, end, query_weight, upper_bound in terms:
        if upper_bound < threshold:
            break
        scanned.append(candidates := docs[start:end])
        score_buffer[candidates] = scores = (
            score_buffer[candidates] + query_weight * doc_weights[start:end]
        )
        if end - start >= k:
            kth_score = (
                scores[scores.argmax()] if k == 1 else np.partition(scores, -k)[-k]
            )
            threshold = max(threshold, kth_score - TIE_MARGIN)
    if len(scanned) > 1:
        scores = score_buffer[candidates := np.concatenate(scanned)]
    score_buffer[candidates] = 0
    for start, end, query_weight, upper_bound in terms[len(scanned) :]:
        keep_idx = (scores >= threshold - upper_bound).nonzero()[0]
        candidates = candidates[keep_idx]
        scores = scores[keep_idx]
        if not len(candidates):
            return candidates, scores
        posting_idx = docs[start : end - 1].searchsorted(candidates) + start
        scores += (
            query_weight * doc_weights[posting_idx] * (docs[posting_idx] == candidates)
        )
    keep_idx = (scores >= threshold).nonzero()[0]
    if len(keep_idx) > 1:
        keep_idx = keep_idx[
            np.lexsort((candidates[keep_idx], -_round_to_millionths(scores[keep_idx])))
        ]
        ranked = candidates[keep_idx]
        keep_idx = keep_idx[np.concatenate(([True], ranked[1:] != ranked[:-1]))][:k]
    return candidates[keep_idx], scores[keep_idx]


def best_in_shards(
    shards: Iterable[pa.Table], block: pa.Table, k: int
) -> Iterator[pa.Table]:
    """Yield the top `k` dot products for each query in `block` as `(query_id, doc_id, score)`.

    `block` must contain complete queries `(query_id, term, share)`, and each shard must contain
    complete documents `(doc_id, term, unit)`. All weights must be non-negative.
    """
    (queries, query_ids), (query_terms, vocabulary) = dictionary_encode(
        block["query_id"]
    ), dictionary_encode(block["term"])
    accumulator = TopKAccumulator(len(query_ids), k)
    for shard in shards:
        terms, (docs, doc_ids) = positions(
            shard["term"], vocabulary
        ), dictionary_encode(shard["doc_id"])
        posting_idx = np.flatnonzero(terms >= 0)
        posting_idx = posting_idx[
            np.argsort(terms[posting_idx] * len(doc_ids) + docs[posting_idx])
        ]
        terms, docs, doc_weights = (
            terms[posting_idx],
            docs[posting_idx],
            shard["unit"].to_numpy()[posting_idx],
        )
        doc_freqs = np.bincount(terms, minlength=len(vocabulary))
        max_weights = np.zeros(len(vocabulary))
        np.maximum.at(max_weights, terms, doc_weights)

        matched_rows = np.flatnonzero(doc_freqs[query_terms])
        matched_rows = matched_rows[
            np.lexsort((doc_freqs[query_terms[matched_rows]], queries[matched_rows]))
        ]
        terms = query_terms[matched_rows]
        query_weights = block["share"].to_numpy()[matched_rows]
        matched_queries, starts, n_terms = np.unique(
            queries[matched_rows], return_index=True, return_counts=True
        )
        max_squared_norm = np.bincount(docs, doc_weights * doc_weights).max(initial=0)
        upper_bounds = np.minimum(
            grouped_suffix_sums(query_weights * max_weights[terms], n_terms),
            np.sqrt(
                grouped_suffix_sums(query_weights * query_weights, n_terms)
                * max_squared_norm
            )
            + TIE_MARGIN,
        )
        ends = doc_freqs.cumsum()[terms]
        term_records = np.rec.fromarrays(
            [ends - doc_freqs[terms], ends, query_weights, upper_bounds]
        ).view(np.ndarray)
        active_queries = np.c_[matched_queries, starts, n_terms][
            upper_bounds[starts] >= accumulator.floors[matched_queries]
        ]
        score_buffer, thresholds = np.zeros(len(doc_ids)), accumulator.floors.tolist()
        hits = [
            _top_k_for_query(
                term_records[start : start + n].tolist(),
                docs,
                doc_weights,
                score_buffer,
                thresholds[query],
                k,
            )
            for query, start, n in active_queries.tolist()
        ]
        if hits:
            hit_docs, scores = map(np.concatenate, zip(*hits, strict=True))
            hit_queries = np.repeat(
                active_queries[:, 0], [len(top_docs) for top_docs, _ in hits]
            )
            accumulator.offer(hit_queries, doc_ids.take(hit_docs), scores)
    if top_hits := accumulator.rows:
        yield top_hits.set_column(0, "query_id", query_ids.take(top_hits["query"]))


def best_in_counts(
    shards: Iterable[pa.Table], block: pa.Table, k: int
) -> Iterator[pa.Table]:
    """Run `best_in_shards` on `(doc_id, norm, terms, tfs)` shards. `block` must include `idf`."""

    def to_postings(shard: pa.Table) -> pa.Table:
        terms = flatten_lists(shard["terms"])
        block_rows = positions(pa.array(terms), block["term"])
        posting_idx = np.flatnonzero(block_rows >= 0)
        docs = np.repeat(np.arange(len(shard)), lengths(shard["terms"]))[posting_idx]
        weights = (
            flatten_lists(shard["tfs"])[posting_idx]
            * block["idf"].to_numpy()[block_rows[posting_idx]]
        )
        unit_weights = weights / shard["norm"].to_numpy()[docs]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(docs),
                "term": terms[posting_idx],
                "unit": unit_weights,
            }
        )

    return best_in_shards(filter(None, map(to_postings, shards)), block, k)
