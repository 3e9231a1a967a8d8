"""Named entity chunking with a model trained on `(tokens, marks)` sentences.

The tagger predicts each token's role: outside any entity, ending one, or continuing into the next
token. This is easier to predict from local context than where an entity begins: `of` always
continues `Bank of England`, while `England` usually appears on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import string_array_literal, text_literal
from inkweave.functions.spans import span_text, extract_spans
from inkweave.functions.text import (
    SENTENCE_BOUNDARY_PATTERN,
    TOKEN_PATTERN,
    extract_matches,
    tokenise_sentence,
)
from inkweave.operators.books.text import BLOCK_LINES, blocks_with_context
from inkweave.operators.classify.bayes import NaiveBayes
from inkweave.operators.classify.tagging import (
    FEATURE_ALPHA,
    FEATURES,
    SENTENCE_BREAK,
    extract_token_features,
)
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import run_concurrently
from inkweave.plans.staging import stage
from inkweave.sources.store import TableStore

# Captures each pair of tokens with no space between them; an isolated token gives an empty capture.
ADJACENT_TOKENS_PATTERN = f"(?=((?>{TOKEN_PATTERN}){{2}})?)(?:{TOKEN_PATTERN})"
# Matches a sentence boundary unless it follows a possible abbreviation, such as `Mr.`.
UNAMBIGUOUS_SENTENCE_GAP = SENTENCE_BOUNDARY_PATTERN + r"(?<!\p{Lu}\p{L}{0,30}\. )"
# In space-joined tokens, matches the space between a standalone full stop and a capital letter.
INNER_SENTENCE_GAP = r" (?<=\. )(?<![^ ]\. )(?=\p{Lu})"
BLOCK_KEY = ["book_id", "block"]
ROLE_NAMES = ("continues", "ends", "outside")
ROLES_SQL = """transform(marks, (mark, i) -> CASE
    WHEN mark = 'O' THEN 'outside'
    WHEN get(marks, i + 1) = 'I' THEN 'continues'
    ELSE 'ends' END)"""


def _find_unsplit_tokens(sentences: DataFrame) -> DataFrame:
    """Return `(start, token)` for annotated tokens, like `Mr.`, that `tokenise_sentence` would split.

    `start` is the prefix made up of the first two tokens that the split would produce.
    """
    return (
        sentences.selectExpr("explode(tokens) AS token")
        .distinct()
        .selectExpr(
            f"get({extract_matches('token', ADJACENT_TOKENS_PATTERN, 1)}, 0) AS start",
            "token",
        )
        .filter("start != '' AND NOT contains(token, ' ')")
    )


def _fit_role_tagger(sentences: DataFrame) -> NaiveBayes:
    label_sql = (
        f"array_position({string_array_literal(ROLE_NAMES)}, roles[pos]) - 1 AS label"
    )
    examples = extract_token_features(
        sentences.selectExpr("tokens", f"{ROLES_SQL} AS roles"), label_sql
    )
    return NaiveBayes.fit(
        examples, ROLE_NAMES, alpha=FEATURE_ALPHA, denominator="tokens"
    )


def _roles_to_marks(roles: DataFrame, keys: Sequence[str]) -> DataFrame:
    sentence_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY pos)"
    bio_tag_sql = f"""CASE
        WHEN coalesce(predicted, 'outside') = 'outside' THEN 'O'
        WHEN lag(if(predicted = 'continues', pos, NULL)) {sentence_window} = pos - 1 THEN 'I'
        ELSE 'B' END"""
    return roles.withColumn("predicted", F.expr(bio_tag_sql))


def _tokenise_with_breaks(text: str) -> str:
    """Build SQL that tokenises `text` with sentence breaks, keeping the `unsplit` tokens intact."""

    def insert_breaks(text_sql: str, pattern: str) -> str:
        return f"regexp_replace({text_sql}, {text_literal(pattern)}, {text_literal(SENTENCE_BREAK)})"

    joined_tokens = f"array_join({tokenise_sentence(insert_breaks(text, UNAMBIGUOUS_SENTENCE_GAP), 'unsplit')}, ' ')"
    return f"array_remove(split({insert_breaks(joined_tokens, INNER_SENTENCE_GAP)}, ' '), '')"


def _merge_cross_block_spans(spans: DataFrame) -> DataFrame:
    """Return `(book_id, entity)`, merging each `runs_on` span with the next block's `opens` span."""
    book_window = "OVER (PARTITION BY book_id ORDER BY block, pos)"
    is_continuation = (
        f"opens AND lag(if(runs_on, block, NULL)) {book_window} = previous_block"
    )
    boundary_mentions = (
        spans.filter("opens OR runs_on")
        .selectExpr("*", f"if({is_continuation}, 0, 1) AS begins")
        .withColumn("mention", F.expr(f"sum(begins) {book_window}"))
        .groupBy("book_id", "mention")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(block, entity))).entity, ' ')"
            )
        )
    )
    interior_mentions = spans.filter("NOT (opens OR runs_on)").select(
        "book_id", "entity"
    )
    return interior_mentions.union(boundary_mentions.drop("mention"))


@dataclass(frozen=True)
class Chunker:
    """A token role tagger and a lookup table of the tokens left unsplit in the training data."""

    tagger: NaiveBayes
    unsplit_tokens: DataFrame

    @classmethod
    def fit(cls, sentences: DataFrame) -> Chunker:
        """Train a chunker on `tokens` and their BIO tags in `marks`."""
        return cls(
            *run_concurrently(
                sentences.sparkSession,
                lambda: _fit_role_tagger(sentences),
                lambda: stage(_find_unsplit_tokens(sentences)),
            )
        )

    @classmethod
    def load(cls, store: TableStore) -> Chunker:
        """Load a previously saved chunker from `store`."""
        return cls(NaiveBayes.load(store), store.read("unsplit_tokens"))

    def save(self, store: TableStore) -> None:
        """Commit the chunker to `store`, overwriting any existing one."""
        self.tagger.save(store, {"unsplit_tokens": self.unsplit_tokens})

    def _roles(self, sentences: DataFrame, *columns: str) -> DataFrame:
        tokens = extract_token_features(
            sentences, *columns, "bigint(pos) AS pos", "token"
        )
        roles = self.tagger.predict(tokens, ties="first", width=len(FEATURES))
        roles = roles.drop("scores", "prediction")
        return roles.withColumnRenamed("predicted_category", "predicted")

    def mark_tokens(
        self, sentences: DataFrame, keys: Sequence[str], *columns: str
    ) -> DataFrame:
        """Predict a BIO tag for each of `tokens`, as `(*keys, *columns, pos, token, predicted)`."""
        return _roles_to_marks(self._roles(sentences, *keys, *columns), keys)

    def tokenise(self, lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
        """Tokenise as in training, returning `(book_id, block, previous_block, tokens, first, last)`.

        A block's own tokens run from `first` to `last`. The rest come from one word of context on
        either side. The tagger needs no more than that, so block boundaries do not affect results.
        Each block looks up the unsplit tokens it may contain. A full stop outside an unsplit token
        ends a sentence.
        """
        padded_text = "trim(concat_ws(' ', word_before, text, word_after))"
        blocks = blocks_with_context(lines, block_lines)
        adjacent_pairs = f"array_distinct({extract_matches(padded_text, ADJACENT_TOKENS_PATTERN, 1)})"
        prefixes = blocks.selectExpr(*BLOCK_KEY, f"explode({adjacent_pairs}) AS start")
        unsplit_by_block = (
            lookup(prefixes, self.unsplit_tokens, "start")
            .groupBy(*BLOCK_KEY)
            .agg(F.expr("collect_set(token) AS unsplit"))
        )
        return blocks.join(unsplit_by_block, BLOCK_KEY, "left").selectExpr(
            *BLOCK_KEY,
            "previous_block",
            f"{_tokenise_with_breaks(padded_text)} AS tokens",
            f"size({_tokenise_with_breaks('word_before')}) AS first",
            f"size(tokens) - 1 - size({_tokenise_with_breaks('word_after')}) AS last",
        )

    def find_mentions(
        self, lines: DataFrame, block_lines: int = BLOCK_LINES
    ) -> DataFrame:
        """Return `(book_id, entity)` for each mention in `lines`, regardless of line wrapping."""
        keys = [*BLOCK_KEY, "previous_block", "first", "last"]
        entity_tokens = self._roles(self.tokenise(lines, block_lines), *keys).filter(
            r"predicted != 'outside' AND pos BETWEEN first AND last AND token NOT IN ('\r', '\n')"
        )
        entity_tokens = entity_tokens.selectExpr(
            "*", "pos = last AND predicted = 'continues' AS runs_on"
        )
        spans = (
            _roles_to_marks(entity_tokens, BLOCK_KEY)
            .groupBy(*keys)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(pos, token, predicted, runs_on))) found"
                )
            )
            .selectExpr("*", "found.token AS tokens", "found.predicted AS marks")
            .selectExpr("*", f"explode({extract_spans('marks')}) AS span")
            .selectExpr(
                *BLOCK_KEY,
                "previous_block",
                "found[span.first].pos AS pos",
                "found[span.first].pos = first AS opens",
                "found[span.last].runs_on AS runs_on",
                f"{span_text('tokens', 'span')} AS entity",
            )
        )
        return _merge_cross_block_spans(stage(spans))
