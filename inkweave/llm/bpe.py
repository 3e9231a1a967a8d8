"""Shuffle-free byte-level BPE encoding and decoding for DataFrames."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from inkweave.llm.batches import (
    TokenIdCache,
    to_list_array,
    to_struct_array,
    concat_lists,
    to_token_id_array,
    map_texts,
    broadcast_singleton,
    slice_by_size,
)
from inkweave.llm.bpe_machines import (
    REPLACEMENT_CHAR,
    BpeTransducer,
    IncrementalUtf8Decoder,
)
from inkweave.plans.parallelism import repartition_small_scan

# The GPT-2 pre-tokenisation pattern, used to train the public 50k-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SLICE_IDS = 1_000_000


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split before spaces known to follow non-whitespace; return the chunks and counts per text."""
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    raw_bytes = np.frombuffer(data, np.uint8)
    space_offsets = (
        text_offsets[0]
        + 3
        + np.flatnonzero(raw_bytes[text_offsets[0] + 3 : text_offsets[-1]] == 0x20)
    )
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two bytes long) or E1 to E3 (three bytes).
    prev1, prev2, prev3 = (raw_bytes[space_offsets - lag] for lag in (1, 2, 3))
    is_safe = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    split_points = space_offsets[is_safe]
    chunk_offsets = pa.py_buffer(
        np.sort(np.concatenate([text_offsets, split_points])).astype(np.int32)
    )
    chunks = pa.StringArray.from_buffers(
        len(texts) + len(split_points), chunk_offsets, data
    )
    return chunks, 1 + np.diff(np.searchsorted(split_points, text_offsets))


class PreTokenizer:
    """Splits text into regex matches, consistent with the tokenizer libraries' Unicode tables.

    The `regex` module is faster, but may recognise letters and digits that are unassigned in those
    tables. The rare texts containing such code points fall back to the `tokenizers` regex engine.
    """

    def __init__(self, pattern: str):
        self._quickly = regex.compile(pattern).findall
        self._engine = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._unassigned = normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str

    def __call__(self, texts: Sequence[str]) -> list[list[str]]:
        """Return the pre-tokens of each text."""
        alphabet = set("".join(filterfalse(str.isascii, texts)))
        unassigned = set(self._unassigned("".join(alphabet)))
        if not unassigned:
            return list(map(self._quickly, texts))
        return [
            self._quickly(t) if unassigned.isdisjoint(t) else self._slowly(t)
            for t in texts
        ]

    def _slowly(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._engine.pre_tokenize_str(text)]


class BpeCodec:
    """Executor-side BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = BpeTransducer(ranks)
        self._memo = TokenIdCache(self._transduce)
        self._split = PreTokenizer(pattern)
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._unknown = max(self._spellings) + 1
        token_texts = [
            "".join(self.stream([token_id])) for token_id in range(self._unknown + 1)
        ]
        self._texts = pa.array(token_texts)
        self._is_fragment = np.array([REPLACEMENT_CHAR in text for text in token_texts])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, running the transducer only on uncached chunks."""
        chunks, counts = _split_into_chunks(texts.cast(pa.string()))
        encoded = chunks.dictionary_encode()
        return concat_lists(
            self._memo(encoded.dictionary).take(encoded.indices), counts
        )

    def _transduce(self, chunks: pa.Array) -> pa.ListArray:
        pre_tokens = self._split(chunks.to_numpy(zero_copy_only=False))
        ids = to_token_id_array(
            map(
                self._transducer.encode,
                map(str.encode, chain.from_iterable(pre_tokens)),
            )
        )
        return concat_lists(ids, np.fromiter(map(len, pre_tokens), int))

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode incrementally, yielding the text each token completes, then flush the decoder."""
        decoder = IncrementalUtf8Decoder()
        for token_id in ids:
            yield decoder.feed(
                self._spellings.get(token_id) or REPLACEMENT_CHAR.encode()
            )
        yield decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to the same text that `stream` would produce.

        Tokens made of complete characters leave the UTF-8 decoder in its initial state, so they use
        a lookup table. Only runs of the remaining fragment tokens are decoded incrementally.
        """
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        fragment_positions = np.flatnonzero(self._is_fragment[ids])
        is_run_start = (np.diff(fragment_positions, prepend=-2) > 1) | np.isin(
            fragment_positions, np.cumsum(counts)
        )
        run_starts = np.flatnonzero(is_run_start).tolist()
        fragment_ids = ids[fragment_positions].tolist()
        run_to_index: dict[tuple[int, ...], int] = {(): 0}
        run_indices = [
            run_to_index.setdefault(tuple(fragment_ids[start:end]), len(run_to_index))
            for start, end in zip(
                run_starts, [*run_starts[1:], len(fragment_ids)], strict=False
            )
        ]
        ids[fragment_positions] = len(self._texts)
        ids[fragment_positions[is_run_start]] += np.array(run_indices, ids.dtype)
        run_texts = pa.array(["".join(self.stream(run)) for run in run_to_index])
        token_texts = pa.concat_arrays([self._texts, run_texts]).take(ids)
        return pc.binary_join(to_list_array(token_texts, counts), "")


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary whose token IDs are merge ranks, together with its pre-tokenisation pattern.

    Rows are processed independently, so duplicate rows and null IDs pass through. Special tokens
    are not supported and are encoded as ordinary text. Like all common patterns, `pattern` must
    have no capturing groups and must start a new pre-token at any space following non-whitespace.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes((byte,)) in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")

    @classmethod
    def load(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoding:
        """Load a vocabulary from a local file with a Base64 token and its rank on each line."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def _codec(self, df: DataFrame) -> Callable[[], BpeCodec]:
        return broadcast_singleton(
            df.sparkSession, BpeCodec, dict(self.ranks), self.pattern
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Encode `(doc_id, text)` to `(doc_id, ids)`. Null or empty text yields an empty array."""
        get_codec = self._codec(docs_df)
        ids_col = map_texts(lambda texts: get_codec().encode(texts), "array<int>")
        return repartition_small_scan(docs_df.select("doc_id", "text")).select(
            "doc_id", ids_col.alias("ids")
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `(doc_id, ids)` to `(doc_id, text)`.

        A null array decodes to an empty string. Null IDs, unknown IDs and invalid UTF-8 sequences
        decode to U+FFFD.
        """
        get_codec = self._codec(encoded_df)

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(
                    id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_IDS
                ):
                    yield get_codec().decode(id_lists[row_slice])

        text_col = F.arrow_udf(decode_batches, "string")(
            F.col("ids").try_cast("array<int>")
        )
        return encoded_df.select("doc_id", text_col.alias("text"))

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning `(doc_id, ids, decoded, lossless)`."""
        get_codec = self._codec(docs_df)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            decoded = get_codec().decode(ids)
            return to_struct_array(
                ids=ids, decoded=decoded, lossless=pc.equal(decoded, texts)
            )

        result_col = map_texts(
            encode_and_decode, "ids array<int>, decoded string, lossless boolean"
        )
        texts_df = repartition_small_scan(docs_df.select("doc_id", "text"))
        return texts_df.select("doc_id", result_col.alias("trip")).select(
            "doc_id", "trip.*"
        )
