"""Context-aware scoring of offensive terms in text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkweave.llm.batches import Words, to_numpy_mask, bounded_cache
from inkweave.llm.fuzzy_lexicon import FuzzyLexicon
from inkweave.plans.tiles import StagedPartitions

QUOTES = "\"'«»‘’“”„"
PUNCTUATION = ".,;:!?()[]{}<>*_~#%&|/\\-–—…¡¿"
# Cue words for direct address and for reported speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = """you your you're yours yourself u ur
    dich dir dein deine toi vous tú eres usted""".split()
REPORTED_SPEECH_WORDS = (
    """said says wrote called calling quote quoted word words term phrase insult slur
    sagte nannte wort zitat dit mot terme citation dijo llamó palabra término""".split()
)
# Maximum distance, in words, at which a quotation mark or a cue word affects a term.
QUOTE_WINDOW, CUE_WINDOW = 12, 4
# Term weight multipliers for each context type; they compound when several apply.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.3, 2.0
EDIT_DISCOUNT = 0.85
# Smoothing constant added to a text's word count when computing density.
PADDING_WORDS = 20
MAX_CACHED_SHARDS = 2


def normalise_words(words: Words) -> pa.Array:
    """Lowercase the vocabulary and strip leading and trailing punctuation from each word."""
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION + QUOTES)


def _distance_to_nearest_marked(
    words: Words, positions: np.ndarray, is_marked: np.ndarray, offsets: range
) -> np.ndarray:
    """Return each position's distance to the first marked word at `offsets` in its text, or inf."""
    distances = np.full(len(positions), np.inf)
    for offset in reversed(offsets):
        neighbours = (positions + offset).clip(0, len(words.codes) - 1)
        in_same_text = (neighbours == positions + offset) & (
            words.rows[neighbours] == words.rows[positions]
        )
        distances[in_same_text & is_marked[words.codes[neighbours]]] = abs(offset)
    return distances


def _is_quoted(words: Words, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is enclosed by quotation marks, both within `QUOTE_WINDOW`."""
    trimmed = pc.utf8_trim(words.vocabulary, PUNCTUATION)
    opens_quote = to_numpy_mask(pc.not_equal(pc.utf8_ltrim(trimmed, QUOTES), trimmed))
    closes_quote = to_numpy_mask(pc.not_equal(pc.utf8_rtrim(trimmed, QUOTES), trimmed))
    prev_open_dist = _distance_to_nearest_marked(
        words, positions, opens_quote, range(0, -QUOTE_WINDOW - 1, -1)
    )
    prev_close_dist = _distance_to_nearest_marked(
        words, positions, closes_quote, range(-1, -QUOTE_WINDOW - 1, -1)
    )
    next_close_dist = _distance_to_nearest_marked(
        words, positions, closes_quote, range(QUOTE_WINDOW + 1)
    )
    return (prev_open_dist < prev_close_dist) & np.isfinite(next_close_dist)


def compute_context_scores(
    words: Words, normalised_vocab: pa.Array, positions: np.ndarray
) -> np.ndarray:
    """Return a multiplier per position: below 1 if quoted or reported, above 1 if targeted."""

    def has_cue(cues: Sequence[str], offsets: range) -> np.ndarray:
        is_cue = to_numpy_mask(
            pc.is_in(normalised_vocab, pa.array(cues, normalised_vocab.type))
        )
        return np.isfinite(
            _distance_to_nearest_marked(words, positions, is_cue, offsets)
        )

    return (
        np.where(_is_quoted(words, positions), QUOTED, 1.0)
        * np.where(has_cue(REPORTED_SPEECH_WORDS, range(-CUE_WINDOW, 0)), REPORTED, 1.0)
        * np.where(
            has_cue(SECOND_PERSON_WORDS, range(-CUE_WINDOW, CUE_WINDOW + 1)),
            ADDRESSED,
            1.0,
        )
    )


class _LexiconShard:
    """A shard of `(term, weight, trust, harmless)` lexicon rows and its fuzzy-match automaton."""

    def __init__(self, rows: pa.Table):
        self._lexicon = FuzzyLexicon(rows["term"].to_pylist())
        self._weights = rows["weight"].to_pylist()
        self._trust = rows["trust"].to_pylist()
        self._harmless = frozenset(pc.list_flatten(rows["harmless"]).to_pylist())

    def raise_strengths(self, vocab: Sequence[str], strengths: np.ndarray) -> None:
        for i, matches in enumerate(map(self._lexicon.disguised, vocab)):
            for term_idx, edits in matches:
                if not edits or vocab[i] not in self._harmless:
                    confidence = (
                        self._trust[term_idx] * EDIT_DISCOUNT**edits if edits else 1
                    )
                    strengths[i] = max(
                        strengths[i], self._weights[term_idx] * confidence
                    )


class AbuseScorer:
    """Scores texts against a sharded lexicon, caching only a few shards per worker at a time.

    Each term has a `weight` and a `trust`, the confidence that a fuzzy match is not an ordinary
    word. `harmless` is an allowlist of ordinary words that never count as fuzzy matches.
    """

    def __init__(self, lexicon: StagedPartitions, shard_ids: range):
        @bounded_cache(MAX_CACHED_SHARDS)
        def load_shard(shard_id: int) -> _LexiconShard | None:
            return (rows := lexicon.read(shard_id)) and _LexiconShard(rows)

        self._load, self._shards = load_shard, shard_ids

    def _strengths(self, vocab: Sequence[str]) -> np.ndarray:
        strengths = np.zeros(len(vocab))
        for shard in filter(None, map(self._load, self._shards)):
            shard.raise_strengths(vocab, strengths)
        return strengths

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: a bias, then log1p of abuse, abuse per 100 words and mentions."""
        words = Words.of(texts)
        normalised_vocab = normalise_words(words)
        encoded = normalised_vocab.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        strengths = self._strengths(distinct_words)[encoded.indices.to_numpy()][
            words.codes
        ]
        positions = np.flatnonzero(strengths)
        context_scores = compute_context_scores(words, normalised_vocab, positions)
        rows = words.rows[positions]
        abuse = words.totals(rows, strengths[positions] * context_scores)
        mentions = words.totals(rows, strengths[positions] * (context_scores < 1))
        density = 100 * abuse / (words.counts + PADDING_WORDS)
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([abuse, density, mentions])]
        )
