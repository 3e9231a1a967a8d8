"""Task-local mutual friend counting from friends' adjacency lists, in small batches of users."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkweave.plans.arrays import dictionary_encode, lengths, concat_ranges

# The `kind` of ids in a `parcel` array: existing friends, candidates to consider, or entries of a
# friend's adjacency list, which each add one mutual friend.
KNOWN, NOMINATED, LISTED = range(3)


def _rebatch_by_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `user_id` and `slice` so that no slice spans two tables."""
    pending = []
    for batch in batches:
        key_changes = np.diff(batch["user_id"].to_numpy()) | np.diff(
            batch["slice"].to_numpy()
        )
        if key_changes.any():
            split_index = np.flatnonzero(key_changes)[-1] + 1
            yield pa.Table.from_batches([*pending, batch.slice(0, split_index)])
            pending, batch = [], batch.slice(split_index)
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _select_top_candidates(table: pa.Table, k: int) -> pa.Table:
    user_ids = table["user_id"].to_numpy()
    sizes = lengths(table["parcel"])
    codes, ids = dictionary_encode(pc.list_flatten(table["parcel"]))
    # Encode each user as their first row index, so one sort groups paths by (user, candidate).
    offsets = user_ids.searchsorted(user_ids) * len(ids) * 4 + table["kind"].to_numpy()
    keys = np.sort(np.repeat(offsets, sizes) + codes * 4)
    pairs, kinds = keys >> 2, keys & 3
    group_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    n_mutual = np.add.reduceat(kinds == LISTED, group_starts, dtype=np.int64)
    user_rows, codes = np.divmod(pairs[group_starts], len(ids))
    is_eligible = (kinds[group_starts] != KNOWN) & (
        ids.to_numpy()[codes] != user_ids[user_rows]
    )
    user_rows = user_rows[is_eligible]
    codes = codes[is_eligible]
    n_mutual = n_mutual[is_eligible]

    order = np.argsort(
        user_rows * (n_mutual.max(initial=0) + 1) - n_mutual, stable=True
    )
    kth_indices = order[concat_ranges(1, np.bincount(user_rows)) == k]
    scores = (n_mutual + 1) * len(ids) - codes
    thresholds = np.zeros(len(table), np.int64)
    thresholds[user_rows[kth_indices]] = scores[kth_indices]
    thresholds -= table["n_hubs"].to_numpy().astype(np.int64) * len(ids)
    selected = np.flatnonzero(scores >= thresholds[user_rows])
    return (
        table.select(["user_id", "circle"])
        .take(user_rows[selected])
        .append_column("candidate_id", ids.take(codes[selected]))
        .append_column("mutual", pa.array(n_mutual[selected]))
    )


def count_contenders(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield `(user_id, circle, candidate_id, mutual)` for candidates that may reach a user's top `k`.

    Input rows `(user_id, slice, circle, n_hubs, kind, parcel)` must be sorted by user and slice. The
    adjacency lists of the hubs in `circle` are counted later, so each candidate may still gain up
    to `n_hubs` mutual friends.
    """
    for table in _rebatch_by_slice(batches):
        yield from _select_top_candidates(table, k).to_batches()
