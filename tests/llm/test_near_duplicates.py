"""Tests comparing near-duplicate groups with a brute-force reference. All texts are synthetic."""

from random import Random

import numpy as np
import pytest

from inkweave.llm import near_duplicates, queries, queries_sql
from inkweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from inkweave.llm.superminhash import FRACTION_BITS, compute_signatures
from inkweave.llm.union_find import components
from inkweave.plans import joins
from tests.comparison import assert_matches_sql, sorted_rows
from tests.llm.brute_force import duplicate_groups
from tests.llm.conftest import EDGE_CASE_TEXTS, prose


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_full_corpus_groups_match_sql(spark, data_dirs):
    groups = queries.near_duplicate_groups(spark, data_dirs["sf0.01"])
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_GROUPS, data_dirs["sf0.01"])


def test_early_termination_matches_minimum_over_full_permutations():
    elements = np.random.default_rng(1).integers(0, 2**63, 900).astype(np.uint64)
    singleton_signatures = compute_signatures(list(elements[:, None]), 32)
    assert (
        np.sort(singleton_signatures >> FRACTION_BITS, axis=1) == np.arange(32)
    ).all()
    sizes = (2, 5, 40, 900)
    set_signatures = compute_signatures([elements[:size] for size in sizes], 32)
    assert (
        set_signatures == [singleton_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(2).integers(0, 2**63, (1000, 60)).astype(np.uint64)
    agreement = compute_signatures(list(elements[:, :45]), 128) == compute_signatures(
        list(elements[:, 15:]), 128
    )
    assert agreement.mean() == pytest.approx(0.5, abs=0.005)
    assert agreement.mean(axis=1).var() < 0.7 * 0.5 * 0.5 / 128


def test_threshold_transitivity_case_folding_and_short_texts(documents):
    texts = [
        make_numbered_words(0, 11),
        make_numbered_words(1, 12),
        make_numbered_words(2, 13),
        make_numbered_words(4, 15),
    ]
    texts += ["a B", "A\tb", "É", "é"]
    assert [
        row[1:3] for row in sorted_rows(find_duplicate_groups(documents(texts)))
    ] == [
        *[(7, 0)] * 3,
        (7, 3),
        *[(1, 4)] * 2,
        (1, 6),
        (1, 7),
    ]


def test_finds_edges_between_non_leader_documents(
    documents, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(joins, "SHARD_ROWS", 8)
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 0)
    texts = [prose("root")]
    for i in range(150):
        texts.append(
            apply_random_edits(texts[Random(i).randrange(len(texts))], 1 + i % 3, i)
        )
    component_calls = []
    monkeypatch.setattr(
        near_duplicates,
        "components",
        lambda edges: component_calls.append(edges) or components(edges),
    )
    groups = find_duplicate_groups(
        documents(texts), SimilarityConfig(n_bands=12, band_rows=1)
    )
    assert (
        sorted_rows(groups) == duplicate_groups(dict(enumerate(texts)))
        and len(component_calls) == 2
    )


def test_skewed_groups_and_shared_passage_need_few_comparisons(documents, monkeypatch):
    pair_counts = []

    def counting_lookup(facts, table, keys, how="inner"):
        if facts.columns == ["doc_id", "other_id"]:
            pair_counts.append(facts.count())
        return joins.lookup(facts, table, keys, how)

    monkeypatch.setattr(near_duplicates, "lookup", counting_lookup)
    texts = [prose("same")] * 400 + [
        apply_random_edits(prose("near"), i % 5, i) for i in range(400)
    ]
    texts += [f"{prose('passage')} {prose(i, 20 + i % 30)}" for i in range(400)]
    assert sorted_rows(find_duplicate_groups(documents(texts))) == duplicate_groups(
        dict(enumerate(texts))
    )
    assert 0 < sum(pair_counts) < 4 * len(texts)


def test_components_merge_small_forests_in_chain_and_star_graphs(spark):
    chain = spark.range(-20, 300).selectExpr("id", "id + 1 AS other")
    edges = chain.union(spark.range(400, 700).selectExpr("999", "id")).orderBy("other")
    expected = [(i, -20) for i in range(-20, 301)] + [
        (i, 400) for i in (*range(400, 700), 999)
    ]
    assert sorted_rows(components(edges, forest_nodes=8)) == expected


def test_edge_case_rows(odd_documents):
    expected = [
        *duplicate_groups(dict(enumerate(EDGE_CASE_TEXTS))),
        (None, 0, None, True),
    ]
    assert sorted_rows(find_duplicate_groups(odd_documents)) == expected
    duplicated_df = odd_documents.union(odd_documents.filter("doc_id = 7"))
    assert sorted_rows(drop_near_duplicates(duplicated_df)) == sorted_rows(
        odd_documents.filter("NOT doc_id <=> 8")
    )


def test_empty_table(documents):
    assert sorted_rows(find_duplicate_groups(documents([]))) == []
