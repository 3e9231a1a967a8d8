"""Annotate sentences with a user-supplied language model and extract entities from chunk tags."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from inkweave.functions.spans import to_bio_tags, span_text, extract_spans
from inkweave.functions.text import StopWords, is_name_candidate
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import repartition_for_grouping

SentenceModel = Callable[[list[str | None]], Sequence[tuple[str, str]]]
"""Maps a sentence's tokens to one `(tag, BIO tag)` pair per token."""


def annotate(
    sentences: DataFrame, load_model: Callable[[], SentenceModel]
) -> DataFrame:
    """Add `tags` and `marks` array columns, keeping only rows with a non-empty `tokens` array.

    `load_model` runs once per task, so the model itself need not be serialisable. The job fails
    if the model does not return exactly one pair per token.
    """

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in batches:
            tags, bio_tags = [], []
            for tokens in batch.column("tokens").to_pylist():
                n_tokens = len(tokens)
                pairs = list(model(tokens))
                if len(pairs) != n_tokens:
                    raise ValueError(
                        f"the model gave {len(pairs)} tags for {n_tokens} tokens"
                    )
                tags.append([tag for tag, _ in pairs])
                bio_tags.append([bio_tag for _, bio_tag in pairs])
            for name, values in (("tags", tags), ("marks", bio_tags)):
                batch = batch.append_column(
                    name, pa.array(values, pa.list_(pa.string()))
                )
            yield batch

    new_fields = [
        StructField(name, ArrayType(StringType())) for name in ("tags", "marks")
    ]
    return sentences.filter("size(tokens) > 0").mapInArrow(
        annotate_batches, StructType([*sentences.schema.fields, *new_fields])
    )


def filter_fully_annotated(tagged: DataFrame, annotation_col: str) -> DataFrame:
    """Return distinct `(sentence_id, tokens, <annotation_col>)` rows with every token annotated."""
    return (
        repartition_for_grouping(tagged, "sentence_id")
        .select("sentence_id", "tokens", annotation_col)
        .filter(
            f"""
            array_size(tokens) = array_size({annotation_col})
            AND NOT exists(concat(tokens, {annotation_col}), element -> element IS NULL)"""
        )
        .distinct()
    )


def select_chunked_sentences(tagged: DataFrame) -> DataFrame:
    """Return `(sentence_id, tokens, marks)` for hand-annotated sentences with complete chunk tags."""
    return filter_fully_annotated(tagged, "chunk_tags").selectExpr(
        "sentence_id", "tokens", f"{to_bio_tags('chunk_tags')} AS marks"
    )


def extract_marked_mentions(sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `(*keys, pos, entity)` for each span of `tokens` given by the BIO tags in `marks`."""
    spans = sentences.selectExpr(
        *keys, "tokens", f"explode({extract_spans('marks')}) AS span"
    )
    return spans.selectExpr(
        *keys, "span.first AS pos", f"{span_text('tokens', 'span')} AS entity"
    )


def count_annotated_entities(tagged: DataFrame) -> DataFrame:
    """Count hand-annotated entities as `(entity, n, n_sentences)`; adjacent ones are not merged."""
    return (
        extract_marked_mentions(select_chunked_sentences(tagged), ["sentence_id"])
        .groupBy("entity")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(DISTINCT sentence_id) AS n_sentences"),
        )
    )


def evaluate_capitalisation_rule(tagged: DataFrame, stop_words: StopWords) -> DataFrame:
    """Compute precision, recall and F1 of the capitalisation rule against hand-annotated spans.

    The rule accepts a sentence-initial word only if it also occurs mid-sentence in the same book.
    Here, all sentences are treated as a single book.
    """
    sentences = select_chunked_sentences(tagged)
    mid_sentence_names = (
        sentences.selectExpr("posexplode(tokens) AS (pos, word)")
        .filter(f"pos > 0 AND {is_name_candidate('word', stop_words)}")
        .selectExpr("word", "true AS attested")
        .distinct()
    )
    rule_tags_sql = f"""transform(tokens, (token, pos) ->
        if({is_name_candidate("token", stop_words)} AND (pos > 0 OR attested), 'I', 'O'))"""
    return (
        lookup(
            sentences.withColumn("word", F.expr("get(tokens, 0)")),
            mid_sentence_names,
            "word",
            "left",
        )
        .selectExpr("marks", f"{rule_tags_sql} AS rule_marks")
        .selectExpr(
            f"{extract_spans('marks')} AS annotated",
            f"{extract_spans('rule_marks')} AS found",
        )
        .selectExpr(
            "coalesce(sum(size(annotated)), 0) AS n_true",
            "coalesce(sum(size(found)), 0) AS n_found",
            "coalesce(sum(size(array_intersect(annotated, found))), 0) AS n_correct",
        )
        .selectExpr(
            "*",
            "try_divide(n_correct, n_found) AS precision",
            "try_divide(n_correct, n_true) AS recall",
            "try_divide(2 * n_correct, n_found + n_true) AS f1",
        )
    )
