"""Tests for finding the approximate nearest neighbours of every plot. Uses synthetic plots."""

import numpy as np
import pytest

from inkweave.operators.search import similarity
from inkweave.operators.search.index import SearchIndex
from inkweave.plans import tiles
from tests.comparison import sorted_rows
from tests.scaling.helpers import (
    DOCUMENT_SCHEMA,
    tfidf_cosines,
    generate_texts,
    shuffling_at_most,
)


def test_vectors_are_not_shuffled_per_candidate_list(
    spark, table, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(tiles, "MIN_PART_ROWS", 100)
    plots = generate_texts(1200, 20, 400)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    with shuffling_at_most(spark, 4500):
        neighbours = sorted_rows(
            similarity.find_nearest_neighbours(index, quality=0.7, n_exact=250)
        )
    scores = tfidf_cosines(plots, plots) - np.eye(len(plots))
    assert [row[2] for row in neighbours] == pytest.approx(
        [scores[row[:2]] for row in neighbours]
    )
    assert len({row[:2] for row in neighbours}) == len(neighbours) == 10 * len(plots)
    assert sum(row[2] for row in neighbours) >= 0.7 * np.sort(scores)[:, -10:].sum()
