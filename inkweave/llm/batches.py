"""Executor-side helpers for processing Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from inkweave.llm.corpus import sanitise_text

SLICE_BYTES = 2 * 1024**2
MAX_CACHE_BYTES = 48 * 1024**2

Built = TypeVar("Built")


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices totalling about `target_size`. Rows are never split."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        if len(sizes)
    )


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about `target_bytes` to bound memory use per slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
) -> Column:
    """Apply `func` to slices of `column`. It never receives nulls and returns one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield func(texts[row_slice])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(sanitise_text(column))


def broadcast_singleton(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter that lazily calls `factory(*args)` once per Python worker.

    The arguments are broadcast, so their size must be bounded. The instance is reused across tasks,
    which suits lazily populated caches; if a worker is lost, they are simply repopulated.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_instance() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_instance


def bounded_cache(
    max_size: int,
) -> Callable[[Callable[..., Built]], Callable[..., Built]]:
    """Memoise a function, clearing the cache when full. Unlike `lru_cache`, the wrapper can be
    serialised to workers that do not have this package installed."""

    def decorator(func: Callable[..., Built]) -> Callable[..., Built]:
        cache: dict[tuple, Built] = {}

        @wraps(func)
        def wrapper(*args: Any) -> Built:
            if (result := cache.get(args)) is None:
                if len(cache) >= max_size:
                    cache.clear()
                result = cache[args] = func(*args)
            return result

        return wrapper

    return decorator


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_token_id_array(id_lists: Iterable[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of token IDs to an Arrow list array."""
    flat_ids, lengths = [], []
    for ids in id_lists:
        flat_ids += ids
        lengths.append(len(ids))
    return to_list_array(np.array(flat_ids, np.int32), np.array(lengths, int))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate groups of consecutive lists, with the group sizes given by `counts`."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(counts_to_offsets(counts)), lists.values
    )


def to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    """Convert an Arrow boolean mask to a NumPy array."""
    return mask.to_numpy(zero_copy_only=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class TokenIdCache:
    """Caches the token IDs that `encode` returns per string, resetting the cache when full."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._strings = pa.array([], pa.string())
        self._ids = to_token_id_array([])

    def __call__(self, distinct_strings: pa.Array) -> pa.ListArray:
        """Return the token IDs for each of `distinct_strings`, encoding only the cache misses."""
        matches = pc.index_in(self._strings, distinct_strings)
        cache_indices = np.full(len(distinct_strings), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            to_numpy_mask(matches.is_valid())
        )
        misses = distinct_strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        all_ids = pa.concat_arrays([self._ids, self._encode(misses)])
        ids = all_ids.take(cache_indices)
        if self._strings.nbytes + misses.nbytes + all_ids.nbytes < self._max_bytes:
            self._strings, self._ids = (
                pa.concat_arrays([self._strings, misses]),
                all_ids,
            )
        else:
            self._strings, self._ids = distinct_strings, ids
        # Otherwise the allocator retains the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return ids


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded so each is processed only once.

    Word `i` is `vocabulary[codes[i]]` and belongs to text `rows[i]`; `counts` is words per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Build a batch by splitting `texts` on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def totals(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each text's index in `rows`, or sum its `weights` if given."""
        return np.bincount(rows, weights, len(self.counts))
