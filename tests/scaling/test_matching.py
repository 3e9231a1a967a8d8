"""Tests for matching many queries against plots with high term overlap. Uses synthetic data."""

from inkweave.operators.search.matching import match_all_terms
from tests.comparison import sorted_rows
from tests.scaling.helpers import (
    DOCUMENT_SCHEMA,
    QUERY_SCHEMA,
    generate_texts,
    shuffling_at_most,
)


def test_document_terms_are_not_replicated_per_term(spark, table, as_on_a_cluster):
    plots = generate_texts(300, 150, 400)
    query_texts = generate_texts(150, 4, 400, seed=2)
    documents = table(DOCUMENT_SCHEMA, *enumerate(plots))
    queries = table(QUERY_SCHEMA, *enumerate(query_texts))
    with shuffling_at_most(spark, 1400):
        matches = sorted_rows(match_all_terms(documents, queries, []))
    assert matches == [
        (query_id, doc_id)
        for query_id, query_text in enumerate(query_texts)
        for doc_id, text in enumerate(plots)
        if all(word in text for word in query_text.split())
    ]
