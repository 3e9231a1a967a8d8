"""Scaling tests for named entity tagging in a long synthetic book."""

import pytest

from inkweave.operators.books.chunking import Chunker
from inkweave.operators.classify.bayes import NaiveBayes
from inkweave.plans import joins
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_texts, shuffling_at_most


def test_token_features_are_not_shuffled(spark, table, as_on_a_cluster):
    train_rows = [
        (["Anna", *text.split()], list("BOOOOOOOO"))
        for text in generate_texts(200, 8, 50)
    ]
    train_rows += [
        (tokens[::-1] + tokens[1:], tags[::-1] + tags[1:])
        for tokens, tags in train_rows
    ]
    chunker = Chunker.fit(
        table("tokens array<string>, marks array<string>", *train_rows)
    )
    lines = [
        (1, n, f"Anna {text}") for n, text in enumerate(generate_texts(1000, 20, 50))
    ]
    with shuffling_at_most(spark, 500):
        mentions = sorted_rows(chunker.find_mentions(table("book_lines", *lines)))
    assert mentions == [(1, "Anna")] * 1000


def test_map_side_scores_match_default_for_rare_long_and_unknown_terms(
    table, monkeypatch
):
    texts = [["often", *text.split()] for text in generate_texts(60, 2, 30)]
    texts += [["often"] * 3, ["often", "z" * 100, "z" * 100]]
    train_df = table(
        "label int, terms array<string>", *((n % 2, t) for n, t in enumerate(texts))
    )
    model = NaiveBayes.fit(train_df, ["even", "odd", "untrained"])
    test_df = table(
        "id int, terms array<string>", *enumerate([*texts, ["new", None, "often"]])
    )
    expected = [
        (n, pytest.approx(scores)) for n, scores in sorted_rows(model.score(test_df))
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 40)
    assert sorted_rows(model.score(test_df, width=3)) == expected
