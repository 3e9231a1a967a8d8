"""Tests for running long queries against long documents. Uses synthetic texts."""

from inkweave.operators.search import ranking
from inkweave.operators.search.index import SearchIndex
from tests.comparison import assert_same_rows, sorted_rows
from tests.scaling import helpers
from tests.scaling.helpers import (
    DOCUMENT_SCHEMA,
    QUERY_SCHEMA,
    generate_texts,
    shuffling_at_most,
)


def test_candidates_are_not_shuffled_per_term(
    spark, table, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(ranking, "MAX_UNPRUNED_PRODUCTS", 0)
    texts = generate_texts(500, 60, 150)
    passages = generate_texts(100, 60, 150, seed=2)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(texts)), [])
    with shuffling_at_most(spark, 2500):
        hits = sorted_rows(
            ranking.passage_hits(index, table(QUERY_SCHEMA, *enumerate(passages)))
        )
    assert_same_rows(
        hits, helpers.top_k_hits(helpers.tfidf_cosines(passages, texts), 10)
    )
