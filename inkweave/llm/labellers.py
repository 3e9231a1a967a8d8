"""Cheap, overlapping, noisy labelling functions for text quality, and the features they use."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkweave.llm.batches import Words, to_numpy_mask

GOOD, ABSTAIN, BAD = 1, 0, -1
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
# Word ratios are unreliable for texts with fewer words than this.
MIN_WORDS = 15
# Common function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that it for with was on as are be this "
    "der die das und ist nicht mit von zu den ein eine für auf "
    "le la les de des et un une du est que pour dans qui "
    "el los las y en por con para del una se no"
).split()
# Word categories, assigned after stripping leading and trailing punctuation.
NOTHING, LOWER_CASE, CAPITALISED, UPPER_CASE, OTHER_LETTERS, DIGITS, MIXED = range(7)


class Profile:
    """Word shape and repetition features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        vocabulary = self.words.vocabulary
        right_trimmed = pc.utf8_rtrim(vocabulary, PUNCTUATION)
        trimmed = pc.utf8_ltrim(right_trimmed, PUNCTUATION)
        is_alpha = to_numpy_mask(pc.utf8_is_alpha(trimmed))
        kind_masks = {
            NOTHING: to_numpy_mask(pc.equal(trimmed, "")),
            LOWER_CASE: is_alpha & to_numpy_mask(pc.utf8_is_lower(trimmed)),
            CAPITALISED: is_alpha & to_numpy_mask(pc.utf8_is_title(trimmed)),
            UPPER_CASE: is_alpha & to_numpy_mask(pc.utf8_is_upper(trimmed)),
            OTHER_LETTERS: is_alpha,
            DIGITS: to_numpy_mask(pc.utf8_is_digit(trimmed)),
        }
        self.kinds = np.select(list(kind_masks.values()), list(kind_masks), MIXED)
        self.end_marks = pc.subtract(
            pc.utf8_length(vocabulary), pc.utf8_length(right_trimmed)
        ).to_numpy()
        mark_index = pc.index_in(
            pc.utf8_slice_codeunits(vocabulary, -1), pa.array(list(PUNCTUATION))
        )
        self.last_mark = mark_index.fill_null(len(PUNCTUATION)).to_numpy()

    @cached_property
    def shapes(self) -> np.ndarray:
        """Per-word shape code, below 2048, that packs the category and trailing punctuation."""
        shapes = self.kinds << 8 | np.minimum(self.end_marks, 3) << 6 | self.last_mark
        return shapes[self.words.codes]

    @cached_property
    def follows(self) -> np.ndarray:
        """Mask of words that have a preceding word in the same text."""
        return np.diff(self.words.rows, prepend=-1) == 0

    @cached_property
    def doubled(self) -> np.ndarray:
        """Mask of words that equal the preceding word in the same text."""
        return self.follows & (np.diff(self.words.codes, prepend=-1) == 0)

    @cached_property
    def repeated_pair_rows(self) -> np.ndarray:
        """Row index of every bigram that repeats an earlier one in the same text."""
        vocab_size = len(self.words.vocabulary)
        codes = self.words.codes
        bigrams = (
            self.words.rows * vocab_size + np.roll(codes, 1)
        ) * vocab_size + codes
        bigrams = np.sort(bigrams[self.follows])
        return bigrams[1:][bigrams[1:] == bigrams[:-1]] // max(1, vocab_size**2)

    @cached_property
    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Row index and term frequency of each distinct word in each text."""
        vocab_size = max(1, len(self.words.vocabulary))
        keys, counts = np.unique(
            self.words.rows * vocab_size + self.words.codes, return_counts=True
        )
        return keys // vocab_size, counts

    def per_word(self, totals: np.ndarray) -> np.ndarray:
        """Divide each text's total by its word count."""
        return totals / np.maximum(self.words.counts, 1)

    def share(self, vocab_mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words that are selected by `vocab_mask`."""
        return self.per_word(
            self.words.totals(self.words.rows[vocab_mask[self.words.codes]])
        )

    def ends_with(self, marks: str) -> np.ndarray:
        """Return a mask of the vocabulary entries whose last character is in `marks`."""
        return np.isin(self.last_mark, [PUNCTUATION.index(mark) for mark in marks])

    def vote(
        self, bad: np.ndarray | bool = False, good: np.ndarray | bool = False
    ) -> np.ndarray:
        """Convert two masks to votes. Texts with fewer than `MIN_WORDS` words never get `BAD`."""
        return np.where(
            bad & (self.words.counts >= MIN_WORDS), BAD, np.where(good, GOOD, ABSTAIN)
        )


Labeller = Callable[[Profile], np.ndarray]
"""A labelling function that returns `GOOD`, `BAD` or `ABSTAIN` for each text in a profile."""


def plain_words(texts: Profile) -> np.ndarray:
    """Vote on the fraction of alphabetic, non-uppercase words with at most one trailing mark."""
    is_plain = np.isin(texts.kinds, (LOWER_CASE, CAPITALISED, OTHER_LETTERS))
    fraction = texts.share(is_plain & (texts.end_marks < 2))
    return texts.vote(bad=fraction < 0.65, good=fraction > 0.85)


def symbols(texts: Profile) -> np.ndarray:
    """Vote `BAD` if many words end in a symbol, as in markup, tables and keyword lists."""
    return texts.vote(bad=texts.share(texts.ends_with("#*$%&|<>=_~^{}\\/+@")) > 0.2)


def stray_marks(texts: Profile) -> np.ndarray:
    """Vote `BAD` if many words are only punctuation or end in a run of it."""
    return texts.vote(
        bad=texts.share((texts.kinds == NOTHING) | (texts.end_marks > 1)) > 0.3
    )


def shouting(texts: Profile) -> np.ndarray:
    """Vote `BAD` if many words are all uppercase."""
    return texts.vote(bad=texts.share(texts.kinds == UPPER_CASE) > 0.4)


def figures(texts: Profile) -> np.ndarray:
    """Vote `BAD` if many words are numbers or mixed-character codes, as in logs and dumps."""
    return texts.vote(bad=texts.share(texts.kinds >= DIGITS) > 0.4)


def stutter(texts: Profile) -> np.ndarray:
    """Vote `BAD` if many words repeat the preceding word."""
    repeat_counts = texts.words.totals(texts.words.rows[texts.doubled])
    return texts.vote(bad=texts.per_word(repeat_counts) > 0.3)


def repetition(texts: Profile) -> np.ndarray:
    """Vote `BAD` if most bigrams are repeats, as in generated filler text."""
    return texts.vote(
        bad=texts.per_word(texts.words.totals(texts.repeated_pair_rows)) > 0.55
    )


def variety(texts: Profile) -> np.ndarray:
    """Vote `BAD` on low lexical diversity; vocabulary normally grows at least as sqrt(length)."""
    diversity = texts.words.totals(texts.uses[0]) / np.sqrt(
        np.maximum(texts.words.counts, 1)
    )
    return texts.vote(bad=diversity < 2.5)


def dominant_word(texts: Profile) -> np.ndarray:
    """Vote `BAD` if a single word makes up more than a third of the text."""
    rows, term_counts = texts.uses
    return texts.vote(
        bad=texts.words.totals(rows[3 * term_counts > texts.words.counts[rows]]) > 0
    )


def function_words(texts: Profile) -> np.ndarray:
    """Vote `GOOD` on a prose-like fraction of function words. Abstain on unsupported languages."""
    fraction = texts.share(
        to_numpy_mask(pc.is_in(texts.words.vocabulary, pa.array(FUNCTION_WORDS)))
    )
    return texts.vote(good=(fraction > 0.1) & (fraction < 0.6))


def sentences(texts: Profile) -> np.ndarray:
    """Vote `GOOD` if sentence-ending punctuation occurs at a rate typical of prose."""
    fraction = texts.share(texts.ends_with(".!?") & (texts.end_marks == 1))
    return texts.vote(good=(fraction > 0.03) & (fraction < 0.3))


LABELLERS: Mapping[str, Labeller] = {
    labeller.__name__: labeller
    for labeller in (
        plain_words,
        symbols,
        stray_marks,
        shouting,
        figures,
        stutter,
        repetition,
        variety,
        dominant_word,
        function_words,
        sentences,
    )
}
