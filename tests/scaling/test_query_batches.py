"""Tests that large query batches give exact results without shuffling candidates. Uses synthetic plots."""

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


def test_common_term_queries_do_not_shuffle_candidates(spark, table, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(ranking, "MAX_UNPRUNED_PRODUCTS", 0)
    plots = generate_texts(1000, 12, 40)
    query_texts = generate_texts(500, 8, 40, seed=2)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    with shuffling_at_most(spark, 1000):
        hits = sorted_rows(
            ranking.best_hits(
                index, table(QUERY_SCHEMA, *enumerate(query_texts)), 1
            ).drop("mode")
        )
    assert_same_rows(
        hits, helpers.top_k_hits(helpers.tfidf_cosines(query_texts, plots), 1)
    )


def test_ties_across_shards_are_broken_by_lowest_id(table, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_UNPRUNED_PRODUCTS", 0)
    monkeypatch.setattr(ranking, "TILE_POSTINGS", 300)
    monkeypatch.setattr(ranking, "TILE_TERMS", 40)
    plots = generate_texts(60, 5, 30) * 5
    query_texts = generate_texts(40, 5, 30, seed=2)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    hits = sorted_rows(
        ranking.passage_hits(index, table(QUERY_SCHEMA, *enumerate(query_texts)), k=7)
    )
    assert_same_rows(
        hits, helpers.top_k_hits(helpers.tfidf_cosines(query_texts, plots), 7)
    )
