"""Tests for query expansion with pseudo-relevance feedback. Uses synthetic plots."""

import math

import pytest

from inkweave.operators.search import ranking
from inkweave.operators.search.expansion import ExpansionConfig, search_with_expansion
from inkweave.operators.search.index import SearchIndex
from inkweave.plans import joins
from inkweave.queries import search, search_sql
from tests.comparison import assert_matches_sql, assert_same_rows, sorted_rows

PLOTS = [
    "robot android film",
    "android film",
    "robot garden film",
    "garden film",
    "film",
]


@pytest.fixture
def expand(table):
    index = SearchIndex.build(
        table("doc_id bigint, text string", *enumerate(PLOTS)), set()
    )
    return lambda texts, **options: search_with_expansion(
        index, table("query_id bigint, text string", *enumerate(texts)), **options
    )


def test_expansion_from_top_hit_finds_document_without_query_term(expand):
    # Plots 0 and 2 tie for "robot" and the higher id wins; both its terms have normalised weight sqrt(0.5).
    terms, hits = expand(
        ["robot", "film", "zebra", "", None], expansion=ExpansionConfig(n_hits=1)
    )
    sqrt_half = math.sqrt(0.5)
    robot_weight, garden_weight = 1 + 0.75 * sqrt_half, 0.75 * sqrt_half
    robot_weight, garden_weight = (
        w / math.hypot(robot_weight, garden_weight)
        for w in (robot_weight, garden_weight)
    )
    assert_same_rows(
        sorted_rows(terms),
        [(0, "garden", garden_weight, True), (0, "robot", robot_weight, False)],
    )
    assert_same_rows(
        sorted_rows(hits),
        [
            (0, 1, 2, (robot_weight + garden_weight) * sqrt_half, 1),
            (0, 2, 0, robot_weight * sqrt_half, 2),
            (0, 3, 3, garden_weight, None),
        ],
    )


def test_feedback_hits_can_exceed_k_and_term_ties_break_alphabetically(expand):
    terms, hits = expand(["robot"], k=1, expansion=ExpansionConfig(n_hits=2, n_terms=1))
    assert sorted_rows(terms.select("term", "is_added")) == [
        ("android", True),
        ("robot", False),
    ]
    assert sorted_rows(hits.drop("score")) == [(0, 1, 0, None)]


def test_large_batch_plans_match_sql(spark, data_dirs, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(ranking, "MAX_UNPRUNED_PRODUCTS", 0)
    monkeypatch.setattr(joins, "SHARD_ROWS", 2)
    hits = search.expanded_search(spark, data_dirs["awkward"])
    assert_matches_sql(hits, search_sql.EXPANDED_SEARCH, data_dirs["awkward"])


@pytest.mark.parametrize("setting", [{"n_hits": 0}, {"n_terms": -1}, {"pull": 0}])
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        ExpansionConfig(**setting)
