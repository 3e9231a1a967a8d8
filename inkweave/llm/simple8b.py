"""Simple-8b integer encoding (Anh and Moffat, 2010) and the token file format built on it.

The top 4 bits of each 64-bit word are a selector that determines how many equal-width ids are
packed into the other 60. Out-of-range ids, such as negative ones, are encoded as `ESCAPE` and
stored separately. Each block of `IDS_PER_BLOCK` ids starts a new word, allowing random access.

A file consists of little-endian 64-bit integers:

    words       the encoded ids of all documents, concatenated
    escapes     the original values of the escaped ids, in order
    blocks      word and escape offsets for each block, followed by the end offsets
    documents   for each document: its id, a not-null flag, and its token count
    footer      the word, escape, block and document counts, `IDS_PER_BLOCK` and `MAGIC`
"""

from __future__ import annotations

from typing import BinaryIO, NamedTuple

import numpy as np

from inkweave.llm.batches import counts_to_offsets

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
ESCAPE = 2**PAYLOAD_BITS - 1
IDS_PER_BLOCK = 512
MAGIC = int.from_bytes(b"INKS8B\x00\x01", "little")
FOOTER_SIZE = 6
INT64_DTYPE = np.dtype("<i8")


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. Each row of `blocks` holds one block's word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most ids within the block."""
    widths = np.full(-(-len(values) // IDS_PER_BLOCK) * IDS_PER_BLOCK, 255, np.uint8)
    widths[: len(values)] = np.minimum(np.frexp(values)[1], PAYLOAD_BITS)
    max_widths = widths.reshape(-1, IDS_PER_BLOCK)
    selectors = np.full(max_widths.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        n_extra = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-n_extra], max_widths[:, n_extra:])
        selectors[:, : max_widths.shape[1]] -= max_widths <= int(
            SELECTOR_BITS[selector]
        )
    return selectors.ravel()[: len(values)]


def encode(ids: np.ndarray) -> EncodedIds:
    """Greedily encode arbitrary 64-bit ids, vectorised across blocks at one word per iteration."""
    ids = ids.astype(np.int64)
    is_escaped = (ids < 0) | (ids >= ESCAPE)
    values = np.where(is_escaped, ESCAPE, ids)
    selectors = _find_densest_selectors(values)
    is_word_start = np.zeros(len(ids), bool)
    positions = np.arange(0, len(ids), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[(positions % IDS_PER_BLOCK > 0) & (positions < len(ids))]
    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = selectors.astype(np.int64) << PAYLOAD_BITS
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BITS)) * SELECTOR_BITS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        words[word_indices] |= (
            values[starts[word_indices] + slots] << slots * SELECTOR_BITS[selector]
        ).sum(axis=0)
    block_bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    block_offsets = [
        np.searchsorted(indices, block_bounds)
        for indices in (starts, np.flatnonzero(is_escaped))
    ]
    return EncodedIds(words, ids[is_escaped], np.diff(block_offsets).T)


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode complete blocks into ids, unpacking all words with the same selector at once."""
    selectors = words >> PAYLOAD_BITS & 15
    starts = counts_to_offsets(SELECTOR_COUNTS[selectors])
    ids = np.zeros(starts[-1], np.int64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BITS)) * SELECTOR_BITS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        mask = (1 << int(SELECTOR_BITS[selector])) - 1
        ids[starts[word_indices] + slots] = (
            words[word_indices] >> slots * SELECTOR_BITS[selector] & mask
        )
    if len(escapes):
        ids[ids == ESCAPE] = escapes
    return ids


class FileWriter:
    """Streaming token file writer. Only the indexes, escapes and a partial block are buffered."""

    def __init__(self, sink: BinaryIO):
        self._sink = sink
        self._unwritten = np.zeros(0, np.int64)
        self._escapes = []
        self._blocks = [np.zeros((1, 2), np.int64)]
        self._documents = [np.zeros((0, 3), np.int64)]
        self.n_documents = self.n_ids = 0

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append `(doc_id, has_id, n_ids)` rows and their concatenated token ids."""
        self._documents.append(documents)
        self.n_documents += len(documents)
        self.n_ids += len(ids)
        ids = np.concatenate([self._unwritten, ids])
        aligned_length = len(ids) - len(ids) % IDS_PER_BLOCK
        self._code(ids[:aligned_length])
        self._unwritten = ids[aligned_length:]

    def finish(self) -> None:
        """Flush the last block, then write the escapes, indexes and footer."""
        self._code(self._unwritten)
        block_offsets = np.concatenate(self._blocks).cumsum(axis=0)
        footer = np.array(
            [
                *block_offsets[-1],
                len(block_offsets) - 1,
                self.n_documents,
                IDS_PER_BLOCK,
                MAGIC,
            ]
        )
        for section in (*self._escapes, block_offsets, *self._documents, footer):
            self._sink.write(section.astype(INT64_DTYPE).tobytes())

    def _code(self, ids: np.ndarray) -> None:
        encoded = encode(ids)
        self._sink.write(encoded.words.astype(INT64_DTYPE).tobytes())
        self._escapes.append(encoded.escapes)
        self._blocks.append(encoded.blocks)


class FileReader:
    """Random-access token file reader. `documents` holds the `(doc_id, has_id, n_ids)` rows."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_offset = source.seek(0, 2) // INT64_DTYPE.itemsize - FOOTER_SIZE
        footer = (
            self._integers(footer_offset, FOOTER_SIZE).tolist()
            if footer_offset >= 0
            else [0] * FOOTER_SIZE
        )
        self._n_words, n_escapes, n_blocks, n_documents, self._block_ids, magic = footer
        blocks_offset = self._n_words + n_escapes
        documents_offset = blocks_offset + 2 * (n_blocks + 1)
        if magic != MAGIC or documents_offset + 3 * n_documents != footer_offset:
            raise ValueError("this is not a complete token file")
        self._blocks = self._integers(blocks_offset, 2 * (n_blocks + 1)).reshape(-1, 2)
        self.documents = self._integers(documents_offset, 3 * n_documents).reshape(
            -1, 3
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions `[start, stop)`, reading only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        (start_word, start_escape), (end_word, end_escape) = self._blocks[
            [first_block, -(-stop // self._block_ids)]
        ]
        words = self._integers(start_word, end_word - start_word)
        escapes = self._integers(
            self._n_words + start_escape, end_escape - start_escape
        )
        return decode(words, escapes)[offset : offset + stop - start]

    def _integers(self, offset: int, count: int) -> np.ndarray:
        self._source.seek(int(offset) * INT64_DTYPE.itemsize)
        return np.frombuffer(
            self._source.read(int(count) * INT64_DTYPE.itemsize), INT64_DTYPE
        )
