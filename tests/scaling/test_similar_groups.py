"""Tests for grouping similar plots when there are many near matches. Uses synthetic plots."""

import numpy as np

from inkweave.operators.search import similarity
from inkweave.operators.search.index import SearchIndex
from tests.comparison import assert_same_rows, sorted_rows
from tests.scaling.helpers import (
    DOCUMENT_SCHEMA,
    tfidf_cosines,
    generate_texts,
    shuffling_at_most,
)


def test_vectors_are_not_shuffled_per_candidate_pair(spark, table, as_on_a_cluster):
    plots = generate_texts(700, 20, 80)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    with shuffling_at_most(spark, 1200):
        edges = sorted_rows(similarity.find_similar_groups(index)[1])
    scores = np.triu(tfidf_cosines(plots, plots), 1)
    similar_pairs = np.argwhere(scores.round(6) >= 0.5).tolist()
    assert_same_rows(edges, [(a, b, float(scores[a, b])) for a, b in similar_pairs])
