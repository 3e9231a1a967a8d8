"""Classify entities as people, places or organisations from their spelling and preceding word.

Each distinct `(entity, preceding word)` pair in the library is classified once. An entity's type
is then chosen by a vote weighted by mention count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.spans import to_bio_tags, span_text, extract_spans
from inkweave.functions.text import StopWords, is_name_candidate, tokenise_sentence
from inkweave.operators.books.annotation import filter_fully_annotated
from inkweave.operators.classify.many_classes import MulticlassNaiveBayes
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage

FEATURES = {
    "first": "substring_index(entity, ' ', 1)",
    "last": "substring_index(entity, ' ', -1)",
    "ending2": "right(entity, 2)",
    "ending3": "right(entity, 3)",
    "ending4": "right(entity, 4)",
    "compound": "contains(entity, ' ')",
    "before": "before",
}
FEATURE_ALPHA = 0.1


def _extract_mention_contexts(sentences: DataFrame, *columns: str) -> DataFrame:
    """Return `(entity, before, *columns)` for each `span` of `tokens` tagged in `marks`."""
    return sentences.selectExpr(
        "*", f"explode({extract_spans('marks')}) AS span"
    ).selectExpr(
        f"{span_text('tokens', 'span')} AS entity",
        "coalesce(lower(get(tokens, span.first - 1)), '') AS before",
        *columns,
    )


def _with_features(contexts: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"concat('{name}:', {value})" for name, value in FEATURES.items()
    )
    return contexts.selectExpr("*", f"array_compact(array({features_sql})) AS terms")


def fit_type_classifier(tagged: DataFrame) -> MulticlassNaiveBayes:
    """Train a classifier on the type, such as PERSON, in each hand-annotated span's first tag."""
    sentences = filter_fully_annotated(tagged, "chunk_tags")
    bio_tagged = sentences.selectExpr("*", f"{to_bio_tags('chunk_tags')} AS marks")
    spans = _extract_mention_contexts(
        bio_tagged, "substr(chunk_tags[span.first], 3) AS entity_type"
    )
    return MulticlassNaiveBayes.fit(_with_features(spans), "entity_type", FEATURE_ALPHA)


def predict_entity_types(
    classifier: MulticlassNaiveBayes,
    counts: DataFrame,
    passages: DataFrame,
    stop_words: StopWords,
) -> DataFrame:
    """Add `entity_type` to `(book_id, entity, n)`, based on each entity's mentions in all `passages`.

    A prediction from spelling alone gets half a vote, which breaks ties and covers entities with no
    mention in `passages`. The type is null only if the training data contained no spans.
    """
    counts = stage(counts)
    is_name = is_name_candidate("token", stop_words)
    entities = counts.select("entity").distinct()
    bio_tagged = passages.selectExpr(
        f"{tokenise_sentence('sentence')} AS tokens"
    ).selectExpr(
        "tokens", f"transform(tokens, token -> if({is_name}, 'I', 'O')) AS marks"
    )
    contexts = (
        _extract_mention_contexts(bio_tagged)
        .groupBy("entity", "before")
        .agg(F.expr("2 * count(*) AS votes"))
    )
    examples = lookup(contexts, entities, "entity", "semi").union(
        entities.selectExpr("entity", "NULL", "1")
    )
    entity_types = (
        classifier.predict(_with_features(examples))
        .groupBy("entity", "predicted")
        .agg(F.expr("sum(votes) AS votes"))
        .groupBy("entity")
        .agg(F.expr("min(struct(-votes, predicted)).predicted AS entity_type"))
    )
    return lookup(counts, entity_types, "entity", "left").select(
        *counts.columns, "entity_type"
    )
