"""Movie genre prediction from plot text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkweave.functions.sampling import is_train_split
from inkweave.functions.text import StopWords, extract_search_terms
from inkweave.operators.classify.many_classes import MulticlassNaiveBayes
from inkweave.plans.staging import stage


def predict_held_out_genres(
    documents: DataFrame, genres: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return `(doc_id, genre, predicted_genre, score)` for the 30% of movies held out for testing.

    Joins `documents (doc_id, text)` to `genres (doc_id, genre)`, dropping movies with no terms or a
    null genre.
    """
    examples = stage(
        documents.join(genres.filter("genre IS NOT NULL"), "doc_id").selectExpr(
            "doc_id", "genre", f"{extract_search_terms('text', stop_words)} AS terms"
        )
    ).filter("size(terms) > 0")
    is_train = is_train_split("doc_id")
    model = MulticlassNaiveBayes.fit(examples.filter(is_train), "genre")
    predictions = model.predict(examples.filter(f"NOT {is_train}"))
    return predictions.selectExpr(
        "doc_id", "genre", "predicted AS predicted_genre", "score"
    )
