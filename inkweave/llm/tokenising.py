"""Apply a Hugging Face `tokenizers` tokenizer to Arrow columns."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from inkweave.llm.batches import (
    TokenIdCache,
    Words,
    to_list_array,
    concat_lists,
    to_numpy_mask,
    to_token_id_array,
    broadcast_singleton,
    counts_to_offsets,
)

TEXTS_PER_CALL = 1024
# A plain word consists of these Latin letters and at most one trailing punctuation mark.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
TRAILING_PUNCTUATION = ".,"
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{TRAILING_PUNCTUATION}]?$"


def _build_plain_word_encoder(
    tokenizer: Tokenizer,
) -> Callable[[str], list[int]] | None:
    """Build a fast path that passes plain words directly to the tokenizer's model.

    Normalisation and pre-tokenisation dominate encoding time. If they only map individual letters
    and split off trailing punctuation, a translation table can replace them. Returns None if either
    step is missing or the fast path disagrees with the full pipeline on a set of probe words.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None

    def encode_with_pipeline(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    def normalise_letter(letter: str) -> str:
        normalised = tokenizer.normalizer.normalize_str(letter)
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )

    char_map = str.maketrans(
        {char: normalise_letter(char) for char in LETTERS}
        | dict.fromkeys(TRAILING_PUNCTUATION)
    )
    suffix_ids = {mark: encode_with_pipeline(mark) for mark in TRAILING_PUNCTUATION}
    tokenize = tokenizer.model.tokenize

    def encode_with_model(word: str) -> list[int]:
        ids = [token.id for token in tokenize(word.translate(char_map))]
        return ids + suffix_ids[word[-1]] if word[-1] in suffix_ids else ids

    probe_words = (
        f"{letter}in{letter * 2}{mark}"
        for letter in LETTERS
        for mark in ("", *TRAILING_PUNCTUATION)
    )
    return (
        encode_with_model
        if all(
            encode_with_model(word) == encode_with_pipeline(word)
            for word in probe_words
        )
        else None
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode_plain = _build_plain_word_encoder(self._tokenizer)
        self._memo = TokenIdCache(self._new_words if self._encode_plain else self.whole)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        return to_token_id_array(
            encoding.ids
            for batch in batched(texts.to_numpy(zero_copy_only=False), TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = to_numpy_mask(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        plain_ids = map(
            self._encode_plain, words.filter(is_plain).to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays(
            [self.whole(words.filter(~is_plain)), to_token_id_array(plain_ids)]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts.cast(pa.string()))
        return concat_lists(
            self._memo(words.vocabulary).take(words.codes), words.counts
        )


def build_text_encoder(
    spark: SparkSession,
    tokenizer_file: str,
    end_id: int | None = None,
    by_word: bool = False,
) -> Callable[[pa.Array], pa.ListArray]:
    """Build an executor-side function that encodes texts, appending `end_id` to each if given.

    No special tokens are added. Set `by_word` only if the tokenizer splits on whitespace and
    discards it. Each worker then caches token ids per word, which produces the same output
    several times faster.
    """
    get_encoder = broadcast_singleton(
        spark, _Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        token_lists = (
            get_encoder().by_word(texts) if by_word else get_encoder().whole(texts)
        )
        if end_id is None:
            return token_lists
        sizes = token_lists.value_lengths().to_numpy()
        terminated_ids = np.insert(
            token_lists.flatten().to_numpy(), counts_to_offsets(sizes)[1:], end_id
        )
        return to_list_array(terminated_ids, sizes + 1)

    return encode
