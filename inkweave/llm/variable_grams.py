"""Variable-length gram index for finding words at edit distance 1 (Li, Wang and Yang, 2007).

Grams that are frequent in the vocabulary are pruned from the dictionary and replaced by their
longer extensions, so common substrings are split into long grams and rare ones into short grams.
Each positional gram has an inverted list of the words that contain it at that position.

An edit affects a contiguous range of a word's grams, and the bounds of that range are computed for
every edit position. A matching word must appear in the inverted lists of all grams outside the
range. Counting the lists that two words share would scan every long list once per word in it, so
the lists outside each range are intersected instead. Each intersection is keyed by the sum of its
lists' hashes, so a single shuffle co-locates all the words that need it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.llm.batches import (
    to_list_array,
    splitmix64,
    counts_to_offsets,
    slice_texts,
)

SHORTEST, LONGEST = 2, 4
# Maximum number of frequent grams of each length, which bounds the dictionary size.
MAX_FREQUENT_GRAMS = 10_000
PADDING = "\0"
SLICE_BYTES = 128 * 1024
MERGED_LISTS_SCHEMA = """list bigint, word_id bigint, is_shorter boolean, head int, tail int,
    middle string, first int, last int"""


class PackedWords:
    """Words concatenated into one string, each left-padded so that no gram spans two words."""

    def __init__(self, words: pa.Array, longest: int):
        pad = PADDING * (longest - 1)
        self.text = pad + pad.join(words.to_pylist()) + pad + PADDING
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.bounds = counts_to_offsets(self.lengths + len(pad))
        self.starts, self.ends = self.bounds[:-1] + len(pad), self.bounds[1:]
        code_points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        # hashes[n][i] is the hash of the n-gram at position i, up to one position past the end.
        self.hashes = [np.zeros(self.bounds[-1] + 1, np.uint64)]
        for shift in range(longest):
            self.hashes.append(
                splitmix64(
                    self.hashes[-1] + code_points[shift:][: self.bounds[-1] + 1] + 1
                )
            )


class Grams(NamedTuple):
    """The grams of a `PackedWords`, ordered by position. No gram is contained in another."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each pair of `starts` and `counts`."""
    return np.arange(counts.sum()) + (starts - counts_to_offsets(counts)[:-1]).repeat(
        counts
    )


def _hash_prefix_sums(grams: Grams, positions: np.ndarray) -> np.ndarray:
    """Return prefix sums of the grams' inverted-list hashes.

    The difference of two sums is the intersection key for that range of grams.
    """
    list_hashes = splitmix64(grams.hashes + splitmix64(positions.astype(np.uint64)))
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(list_hashes)))


@dataclass(frozen=True)
class GramDictionary:
    """Grams of `shortest` to `longest` characters, represented by the hashes of pruned grams."""

    frequent: np.ndarray
    shortest: int = SHORTEST
    longest: int = LONGEST

    @classmethod
    def fit(
        cls,
        words: DataFrame,
        shortest: int = SHORTEST,
        longest: int = LONGEST,
        max_frequent: int = MAX_FREQUENT_GRAMS,
    ) -> GramDictionary:
        """Count the grams in `word` and prune those above `1 / max_frequent` relative frequency."""

        def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_texts(batch["word"], SLICE_BYTES):
                    for hashes in PackedWords(batch["word"][chunk], longest).hashes[
                        shortest:longest
                    ]:
                        grams, counts = np.unique(
                            hashes[:-1].view(np.int64), return_counts=True
                        )
                        yield pa.record_batch({"gram": grams, "n": counts})

        n_grams = words.selectExpr(f"sum(length(word) + {longest - 1})").first()[0] or 0
        frequent = (
            words.select("word")
            .mapInArrow(count_grams, "gram bigint, n bigint")
            .groupBy("gram")
            .agg(F.expr("sum(n) AS n"))
            .filter(f"n > {max(1, n_grams // max_frequent)}")
            .toArrow()["gram"]
        )
        return cls(np.array(frequent, np.int64).view(np.uint64), shortest, longest)

    def decompose(self, packed: PackedWords) -> Grams:
        """Return the shortest unpruned gram at each position, unless it contains the next gram."""
        hashes = packed.hashes[self.shortest].copy()
        lengths = np.full(len(hashes), self.shortest)
        to_extend = np.arange(len(hashes))
        for longer_hashes in packed.hashes[self.shortest + 1 :]:
            to_extend = to_extend[np.isin(hashes[to_extend], self.frequent)]
            hashes[to_extend] = longer_hashes[to_extend]
            lengths[to_extend] += 1
        starts = np.flatnonzero(lengths[1:] >= lengths[:-1])
        return Grams(starts, starts + lengths[starts], hashes[starts])

    def merged_lists(self, words: DataFrame) -> DataFrame:
        """Emit an intersection key per `(word_id, word)` for each gram set an edit leaves intact.

        The intact grams cover the word's first `head` and last `tail` characters. `middle` is the
        remainder plus one extra character, and the edit position is between `first` and `last`
        within it. The edit is an insertion if `is_shorter`, otherwise a substitution or deletion.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_texts(batch["word"], SLICE_BYTES):
                    yield from self._merge(
                        batch["word_id"][chunk], batch["word"][chunk]
                    )

        return words.select("word_id", "word").mapInArrow(
            process_partition, MERGED_LISTS_SCHEMA
        )

    def _merge(self, word_ids: pa.Array, words: pa.Array) -> Iterator[pa.RecordBatch]:
        packed = PackedWords(words, self.longest)
        grams = self.decompose(packed)
        chars = pa.array(list(packed.text))
        gram_offsets = np.searchsorted(grams.starts, packed.bounds)
        gram_to_word = np.arange(len(words)).repeat(np.diff(gram_offsets))
        # Grams before an edit keep their offset from the word's start; grams after it, from the end.
        head_sums = _hash_prefix_sums(grams, grams.starts - packed.bounds[gram_to_word])
        tail_sums = _hash_prefix_sums(grams, grams.starts - packed.ends[gram_to_word])
        for is_shorter in (False, True):
            longer_lengths = packed.lengths + is_shorter
            word_idx = np.arange(len(words)).repeat(longer_lengths)
            positions = _concat_ranges(packed.starts, longer_lengths)
            low, high = affected_gram_bounds(grams, positions, is_shorter)
            is_run_start = np.diff([word_idx, low, high], prepend=-1).any(axis=0)
            first_pos = positions[is_run_start]
            last_pos = positions[np.roll(is_run_start, -1)]
            word_idx = word_idx[is_run_start]
            low = low[is_run_start]
            high = high[is_run_start]
            head_hashes = head_sums[low] - head_sums[gram_offsets[word_idx]]
            tail_hashes = tail_sums[gram_offsets[word_idx + 1]] - tail_sums[high]
            list_keys = (
                head_hashes
                + tail_hashes
                + splitmix64(longer_lengths[word_idx].astype(np.uint64))
            )
            start = np.maximum(np.append(0, grams.ends)[low], packed.starts[word_idx])
            end = np.minimum(
                np.append(grams.starts, len(chars))[high] + 1, packed.ends[word_idx]
            )
            middle_chars = to_list_array(
                chars.take(_concat_ranges(start, end - start)), end - start
            )
            yield pa.record_batch(
                {
                    "list": list_keys.view(np.int64),
                    "word_id": word_ids.take(word_idx),
                    "is_shorter": np.full(len(word_idx), is_shorter),
                    "head": (start - packed.starts[word_idx]).astype(np.int32),
                    "tail": (packed.ends[word_idx] - end).astype(np.int32),
                    "middle": pc.binary_join(middle_chars, ""),
                    "first": (first_pos - start).astype(np.int32),
                    "last": (last_pos - start).astype(np.int32),
                }
            )


def affected_gram_bounds(
    grams: Grams, positions: np.ndarray, is_insertion: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of gram indices that an edit at each of `positions` can affect."""
    return (
        np.searchsorted(grams.ends, positions, side="right"),
        np.searchsorted(grams.starts, positions + (not is_insertion)),
    )
