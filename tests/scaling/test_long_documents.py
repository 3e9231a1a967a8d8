"""Tests for indexing and searching long documents without shuffling postings. Uses synthetic texts."""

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


def test_in_place_index_matches_grouped_index_without_shuffling_postings(spark, table):
    edge_cases = [
        None,
        "",
        "the THE",
        "a aa a aaa aa a ab b b",
        "Él él r2d2 it's жук",
        "ho " * 50_000,
    ]
    documents = table(
        DOCUMENT_SCHEMA, *enumerate(edge_cases + generate_texts(500, 200, 400))
    )
    with shuffling_at_most(spark, 100):
        in_place = SearchIndex.build(documents, ["the"], in_place=True)
    grouped = SearchIndex.build(documents, ["the"])
    assert (in_place.n_docs, in_place.size) == (len(edge_cases) + 500, grouped.size)
    assert sorted_rows(in_place.postings) == sorted_rows(grouped.postings)


def test_in_place_index_merges_rows_with_duplicate_ids(table):
    documents = table(
        DOCUMENT_SCHEMA, (1, "a b"), (1, "a"), (2, "b b"), (None, "c"), (None, "c")
    )
    index = SearchIndex.build(documents, [], in_place=True)
    assert (index.n_docs, index.size) == (3, (3, 4))
    assert set(index.postings.collect()) == {
        (1, "a", 2),
        (1, "b", 1),
        (2, "b", 2),
        (None, "c", 2),
    }


def test_documents_are_shuffled_to_shards_as_count_vectors(spark, table, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_UNPRUNED_PRODUCTS", 0)
    monkeypatch.setattr(ranking, "TILE_POSTINGS", 60_000)
    monkeypatch.setattr(ranking, "TILE_TERMS", 1000)
    texts = generate_texts(1000, 200, 400)
    passages = generate_texts(20, 100, 400, seed=2)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(texts)), [])
    with shuffling_at_most(spark, 2500):
        hits = sorted_rows(
            ranking.passage_hits(index, table(QUERY_SCHEMA, *enumerate(passages)))
        )
    assert_same_rows(
        hits, helpers.top_k_hits(helpers.tfidf_cosines(passages, texts), 10)
    )
