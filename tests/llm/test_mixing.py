"""Tests for domain mixing with soft memberships. All texts are synthetic."""

import numpy as np
import pytest

from inkweave.llm import queries, recipe
from inkweave.llm.corpus import read_table
from inkweave.llm.mixing import (
    TOLERANCE,
    DomainClassifier,
    apply_mixing_plan,
    fit_sampling_rates,
    build_mixing_plan,
)
from tests.comparison import sorted_rows
from tests.llm.brute_force import split_words
from tests.llm.conftest import CONFLICTING_COLUMNS, load_column_mapping

LABEL_SCHEMA = "doc_id bigint, domain string"


def expected_tokens(plan):
    plan_pdf = plan.toArrow().to_pandas()
    return (plan_pdf.rate * plan_pdf.n_tokens).to_numpy() @ np.stack(
        plan_pdf.memberships
    )


@pytest.fixture
def blends(documents, table):
    """Return documents mixing two domains in varying ratios (skewed to the first) and a classifier."""
    texts = [
        "sea " * 9,
        "hill " * 9,
        *("sea " * (2 + i % 6) + "hill " * 4 for i in range(300)),
    ]
    docs_df = documents(texts)
    labels_df = table(LABEL_SCHEMA, (0, "sea"), (1, "hill"), (2, "other"), (3, None))
    return docs_df, DomainClassifier.fit(
        docs_df, labels_df, ["sea", "hill", "unlabelled"]
    )


def test_expected_token_shares_match_target_weights(spark, data_dirs):
    plan = queries.domain_mixture(spark, data_dirs["sf0.01"])
    texts = load_column_mapping(data_dirs["sf0.01"], "documents", "doc_id", "text")
    token_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert sorted_rows(plan.select("doc_id", "n_tokens")) == sorted(
        token_counts.items()
    )
    shares = expected_tokens(plan) / sum(token_counts.values())
    assert shares == pytest.approx(list(recipe.LANGUAGE_WEIGHTS.values()), abs=2e-4)


def test_classifies_held_out_documents_without_python_udfs(spark, data_dirs):
    docs_df = read_table(spark, data_dirs["sf0.01"], "documents")
    held_out_df = docs_df.where(recipe.IS_HELD_OUT)
    classifier = recipe.train_language_classifier(
        docs_df.where(f"NOT {recipe.IS_HELD_OUT}")
    )
    plan = build_mixing_plan(held_out_df, classifier, recipe.LANGUAGE_WEIGHTS)
    assert (
        plan.join(held_out_df, "doc_id")
        .selectExpr("avg(int(domain = lang))")
        .first()[0]
        > 0.97
    )
    assert (
        "Python"
        not in classifier.memberships(held_out_df)._jdf.queryExecution().toString()
    )


def test_rates_converge_within_bounds_for_soft_memberships(blends):
    plan = build_mixing_plan(
        *blends, {"sea": 3, "hill": 7, "unlabelled": 5}, 3, total_tokens=2000
    )
    assert expected_tokens(plan) == pytest.approx([600, 1400, 0], abs=1)
    stats_df = plan.selectExpr("min(rate)", "max(rate)", "sum(n_copies * n_tokens)")
    min_rate, max_rate, sampled_tokens = stats_df.first()
    assert (
        min_rate == 0
        and 1 < max_rate <= 3
        and sampled_tokens == pytest.approx(2000, rel=0.1)
    )
    copy_counts = sorted_rows(
        apply_mixing_plan(blends[0], plan).groupBy("doc_id").count()
    )
    assert copy_counts == sorted_rows(
        plan.where("n_copies > 0").select("doc_id", "n_copies")
    )


def test_largest_sample_without_replacement_has_feasible_targets(blends):
    sea_tokens, hill_tokens, _ = expected_tokens(
        build_mixing_plan(*blends, {"sea": 1, "hill": 1}, max_rate=1)
    )
    assert hill_tokens > 500 and sea_tokens == pytest.approx(hill_tokens, abs=1)


def test_infeasible_targets_saturate_at_max_rate(blends):
    plan = build_mixing_plan(
        *blends, {"sea": 1, "hill": 1}, max_rate=2, total_tokens=10**9
    )
    assert sorted_rows(plan.select("rate", "n_copies").distinct()) == [(2, 2)]
    assert plan.first().miss == pytest.approx(0.5, abs=1e-4)
    with pytest.raises(ValueError, match="weights"):
        build_mixing_plan(*blends, {"sky": 1})


def least_squares_totals(tokens, targets, max_rate):
    """Return the optimal domain totals for a documents x domains matrix using coordinate descent."""
    available_tokens = tokens.sum(axis=0)
    rates = np.zeros(len(tokens))
    residual = -targets
    for _ in range(1500):
        for i, row in enumerate(tokens):
            step = (
                row @ (residual / available_tokens) / (row @ (row / available_tokens))
            )
            rate = min(max(rates[i] - step, 0), max_rate)
            residual, rates[i] = residual + (rate - rates[i]) * row, rate
    return residual + targets


@pytest.mark.parametrize(
    ("softness", "share", "reachable"),
    [(0.03, 0.51, True), (0.05, 0.52, True), (0.3, 0.9, False)],
)
def test_rates_converge_to_optimum_for_nearly_equal_memberships(
    table, softness, share, reachable
):
    memberships = [
        [x, 1 - x] for x in np.linspace(0.5 - softness, 0.5 + softness, 400).tolist()
    ]
    memberships_df = table(
        "n_tokens bigint, memberships array<double>", *((100, m) for m in memberships)
    )
    targets = np.array([share, 1 - share]) * 40_000
    rates_df, residual = fit_sampling_rates(
        memberships_df, [20_000, 20_000], targets, max_rate=4
    )
    optimal_totals = (
        targets
        if reachable
        else least_squares_totals(100 * np.array(memberships), targets, 4)
    )
    abs_tolerance = TOLERANCE * 40_000 * (1 if reachable else 5)
    assert expected_tokens(rates_df) == pytest.approx(optimal_totals, abs=abs_tolerance)
    assert expected_tokens(rates_df) == pytest.approx(targets + residual, abs=0.01)


def test_membership_ties_resolve_to_first_domain(documents, table):
    docs_df = documents(["sea", "hill", "sea hill"])
    classifier = DomainClassifier.fit(
        docs_df, table(LABEL_SCHEMA, (0, "sea"), (1, "hill")), ["sea", "hill"]
    )
    tied = (
        build_mixing_plan(docs_df, classifier, {"sea": 1, "hill": 1})
        .where("doc_id = 2")
        .first()
    )
    assert (tied.memberships, tied.domain, tied.rate, tied.miss) == (
        [0.5, 0.5],
        "sea",
        1,
        0,
    )


def test_edge_case_rows(odd_documents):
    classifier = recipe.train_language_classifier(odd_documents)
    plan = build_mixing_plan(odd_documents, classifier, recipe.LANGUAGE_WEIGHTS)
    assert sorted_rows(plan.select("doc_id", "n_tokens"))[-3:] == [
        (7, 80),
        (8, 160),
        (None, 0),
    ]
    mixture = apply_mixing_plan(odd_documents, plan)
    assert mixture.columns[4:] == CONFLICTING_COLUMNS and sorted_rows(
        mixture
    ) == sorted_rows(odd_documents)


@pytest.mark.parametrize("texts", [[], [None, ""], ["no labels", "at all"]])
def test_keeps_each_document_once_without_labels_or_tokens(documents, table, texts):
    docs_df = documents(texts)
    plan = build_mixing_plan(
        docs_df,
        DomainClassifier.fit(docs_df, table(LABEL_SCHEMA), "ab"),
        {"a": 1, "b": 3},
    )
    assert sorted_rows(apply_mixing_plan(docs_df, plan)) == sorted_rows(docs_df)
