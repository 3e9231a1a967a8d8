"""Token taggers trained on annotated sentences.

Each token is classified by Naive Bayes using features of itself and its neighbours. Suffix and
word shape features let the tagger handle out-of-vocabulary words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkweave.functions.literals import text_literal
from inkweave.operators.classify.many_classes import MulticlassNaiveBayes

# Word shapes, matched in order: all caps, capitalised, other letters, digits.
SHAPE_PATTERNS = {
    "U": r"\A\p{Lu}{2,}\z",
    "X": r"\A\p{Lu}",
    "x": r"\A\p{L}",
    "9": r"\A\p{N}",
}
# `words` and `shapes` are padded at both ends, so the token at `pos` has index `pos + 1` in them.
FEATURES = {
    "word": "words[pos + 1]",
    "ending3": "right(words[pos + 1], 3)",
    "ending2": "right(words[pos + 1], 2)",
    "shapes": "shapes[pos], shapes[pos + 1], shapes[pos + 2]",
    "before": "right(words[pos], 3), shapes[pos], shapes[pos + 1]",
    "after": "right(words[pos + 2], 3), shapes[pos + 2]",
}
# Features are sparse and reliable, so they need far less smoothing than message terms.
FEATURE_ALPHA = 0.03
SENTENCE_BREAK = " \r \n "


def extract_token_features(sentences: DataFrame, *select_exprs: str) -> DataFrame:
    """Return one row per token with `select_exprs` (which may use `pos`) and its features as `terms`.

    `tokens` may contain several sentences, separated by the two tokens of `SENTENCE_BREAK`.
    """
    shape_cases = " ".join(
        f"WHEN token RLIKE {text_literal(pattern)} THEN '{shape}'"
        for shape, pattern in SHAPE_PATTERNS.items()
    )

    def transform_and_pad(token_sql: str) -> str:
        element_sql = (
            rf"CASE token WHEN '\r' THEN '$' WHEN '\n' THEN '^' ELSE {token_sql} END"
        )
        return (
            f"concat(array('^'), transform(tokens, token -> {element_sql}), array('$'))"
        )

    features_sql = ", ".join(
        f"concat('{name}:', {parts})" for name, parts in FEATURES.items()
    )
    return (
        sentences.selectExpr(
            "*",
            transform_and_pad("lower(token)") + " AS words",
            transform_and_pad(f"CASE {shape_cases} ELSE '.' END") + " AS shapes",
        )
        .selectExpr("*", "posexplode_outer(tokens) AS (pos, token)")
        .filter("pos IS NOT NULL")
        .selectExpr(*select_exprs, f"array({features_sql}) AS terms")
    )


def fit_tagger(sentences: DataFrame, tags_col: str) -> MulticlassNaiveBayes:
    """Train a tagger on `tokens` and the equal-length array `tags_col`, with a tag set of any size."""
    examples = extract_token_features(sentences, f"{tags_col}[pos] AS tag")
    return MulticlassNaiveBayes.fit(examples, "tag", FEATURE_ALPHA)


def tag_tokens(
    tagger: MulticlassNaiveBayes, sentences: DataFrame, *key_exprs: str
) -> DataFrame:
    """Return `(*key_exprs, pos, token, predicted)`. `key_exprs` must uniquely identify a sentence."""
    tokens = extract_token_features(
        sentences, *key_exprs, "bigint(pos) AS pos", "token"
    )
    return tagger.predict(tokens).drop("score")
