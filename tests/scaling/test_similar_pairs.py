"""Tests for finding pairs of similar plots across partitions. Uses synthetic plots."""

import numpy as np
import pytest

from inkweave.operators.search import overlaps, similarity
from inkweave.operators.search.index import SearchIndex
from tests.comparison import assert_same_rows, sorted_rows
from tests.scaling.helpers import DOCUMENT_SCHEMA, tfidf_cosines, generate_texts


@pytest.mark.parametrize("tile_entries", [250, 300])
def test_each_pair_is_found_once_regardless_of_tile_size(
    table, monkeypatch, tile_entries
):
    monkeypatch.setattr(similarity, "TILE_ENTRIES", tile_entries)
    monkeypatch.setattr(overlaps, "PRODUCTS_AT_ONCE", 50)
    plots = generate_texts(150, 8, 40) + generate_texts(5, 8, 40)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    scores = np.triu(tfidf_cosines(plots, plots), 1)
    similar_pairs = np.argwhere(scores.round(6) >= 0.5).tolist()
    expected = [(a, b, float(scores[a, b])) for a, b in similar_pairs]
    assert_same_rows(sorted_rows(similarity.find_similar_pairs(index)), expected)
