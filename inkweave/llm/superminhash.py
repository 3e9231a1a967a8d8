"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkweave.llm.batches import Words, splitmix64, counts_to_offsets

SHINGLE_WORDS = 5
# An odd constant close to 2^64 divided by the golden ratio; its multiples are evenly distributed.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FRACTION_BITS = 44
EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a
    text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * width] = words.hashes()
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles * np.uint64(GOLDEN_GAMMA) + padded[offset : offset + len(shingles)]
        )
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_sets = []
    for start, size in zip(
        counts_to_offsets(words.counts + width).tolist(), sizes.tolist(), strict=False
    ):
        sorted_hashes = np.sort(shingles[start : start + size])
        duplicates = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        shingle_sets.append(
            np.delete(sorted_hashes, duplicates) if len(duplicates) else sorted_hashes
        )
    return shingle_sets


def compute_signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return a SuperMinHash signature of `size` slots for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element permutes the slots and hashes to `j` plus a random fraction in its `j`-th slot;
    each slot keeps its minimum. One element rarely supplies two minima, which reduces variance.
    Values increase with `j`, so a set can stop early once all its slots are filled, which takes one
    rank for a large set. Permutations are generated lazily, one Fisher-Yates step per rank.
    """
    signatures = np.full((len(sets), size), EMPTY_SLOT)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    permutations = rows = None
    for rank in range(size):
        hashes = splitmix64(elements + np.uint64((rank + 1) * GOLDEN_GAMMA % 2**64))
        swap_indices = rank + (
            (hashes >> FRACTION_BITS) * (size - rank) >> 64 - FRACTION_BITS
        ).astype(int)
        if rank:
            slots = permutations[rows, swap_indices]
            permutations[rows, swap_indices] = permutations[rows, rank]
        else:
            slots = swap_indices
        candidates = hashes & (1 << FRACTION_BITS) - 1 | rank << FRACTION_BITS
        np.minimum.at(signatures.ravel(), set_ids * size + slots, candidates)
        active_set_ids = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        has_empty_slot = np.zeros(len(sets), bool)
        has_empty_slot[active_set_ids] = (
            signatures[active_set_ids].max(axis=1) == EMPTY_SLOT
        )
        is_active = has_empty_slot[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank:
            rows = rows[is_active]
        else:
            rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), (len(rows), 1)
            )
            permutations[rows, swap_indices[is_active]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per signature and band, seeded so that bands differ."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys + bands[:, :, row])
    return keys.view(np.int64)
