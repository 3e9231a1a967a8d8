"""Tests for adaptive quality rules and quantile sketches, using synthetic texts, some deliberately corrupted."""

from itertools import product

import numpy as np
import pytest

from inkweave.llm import quality_rules, queries
from inkweave.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from tests.comparison import sorted_rows
from tests.llm.brute_force import text_counts
from tests.llm.conftest import DOCUMENT_SCHEMA, load_column_mapping, prose


def with_symbols(text):
    return (
        text.replace(" the ", " <the> ").replace(" and ", " && ").replace(". ", " | ")
    )


def test_counts_match_reference_and_verdicts_match_labels(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    rows = sorted_rows(queries.adaptive_quality_rules(spark, data_dir))
    texts = load_column_mapping(data_dir, "documents", "doc_id", "text")
    assert [row[:6] for row in rows] == sorted(
        (i, *text_counts(t)) for i, t in texts.items()
    )
    assert all(row[6] == (row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in rows)
    labels = load_column_mapping(data_dir, "labels", "doc_id", "quality")
    mismatches = [
        r for r in rows if r[0] in labels and r[7] != (labels[r[0]] and not r[6])
    ]
    assert len(mismatches) <= 0.01 * len(labels)


def test_counts_match_hand_computed_examples(documents):
    eight_words = "a b c d e f g h"
    filler = " ".join(f"w{i}" for i in range(42))
    texts = [
        "é# $\n \n \né# $\né# $\r",
        "x " * 8,
        "x " * 9,
        f"{eight_words} i {filler} {eight_words} i",
    ]
    assert [row[:7] for row in sorted_rows(quality_rules.judge(documents(texts)))] == [
        (0, 6, 9, 6, 1, 0, True),
        (1, 8, 8, 0, 0, 0, True),
        (2, 9, 9, 0, 0, 9, True),
        (3, 60, 134, 0, 0, 18, False),
    ]


def test_thresholds_are_per_group_with_fallback_for_small_groups(table):
    rows = [(i, prose(i), "en", "news") for i in range(200)]
    rows += [(200 + i, with_symbols(prose(i)), "en", "code") for i in range(25)]
    rows += [(300 + i, with_symbols(prose(i)), None, None) for i in range(25)]
    probe_groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "new"),
        (None, "new"),
        ("xx", "code"),
    ]
    rows += [
        (-1 - i, with_symbols(prose(0)), *group) for i, group in enumerate(probe_groups)
    ]
    verdicts_df = quality_rules.judge(table(DOCUMENT_SCHEMA, *rows), min_documents=20)
    assert sorted_rows(verdicts_df.filter("NOT kept").select("doc_id", "outliers")) == [
        (-5, "symbols"),
        (-3, "symbols"),
        (-1, "symbols"),
    ]


def make_text_with_mean_word_length(mean_length):
    """Return a text of 200 distinct words with the given mean length."""
    stems = ("".join(letters) for letters in product("abcdef", repeat=3))
    sizes = np.diff(np.round(np.arange(201) * mean_length)).astype(int)
    return " ".join(
        stem.ljust(size, "x") for size, stem in zip(sizes, stems, strict=False)
    )


def test_groups_with_same_median_use_their_own_iqr(table):
    lengths = {"narrow": np.linspace(5.8, 6.2, 41), "wide": np.linspace(4.5, 7.5, 41)}
    rows = [
        (0, make_text_with_mean_word_length(x), "en", source)
        for source in lengths
        for x in lengths[source]
    ]
    rows += [
        (1, make_text_with_mean_word_length(9), "en", "narrow"),
        (2, make_text_with_mean_word_length(9), "en", "wide"),
    ]
    df = table(DOCUMENT_SCHEMA, *rows)
    verdicts_df = quality_rules.judge(df, min_documents=20)
    assert sorted_rows(verdicts_df.filter("NOT kept").select("doc_id", "outliers")) == [
        (1, "word_length")
    ]
    sketches = quality_rules.build_signal_sketches(quality_rules.compute_text_stats(df))
    for bounds in quality_rules.compute_thresholds(
        sketches, reach=1, min_documents=20
    ).collect():
        values = [*lengths[bounds.source], 9]
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        expected = (2 * q1 - q3, 2 * q3 - q1)
        tolerance = 3 * q3 * RELATIVE_ERROR
        assert (bounds.word_length_low, bounds.word_length_high) == pytest.approx(
            expected, abs=tolerance
        )


def test_value_equal_to_threshold_is_not_an_outlier(documents):
    verdicts_df = quality_rules.judge(
        documents([prose(0) + "#", *map(prose, range(20))]), reach=0
    )
    assert sorted_rows(
        verdicts_df.filter("contains(outliers, 'symbols')").select("doc_id")
    ) == [(0,)]


def test_stored_sketches_set_thresholds_for_later_batch(documents):
    earlier_sketches = quality_rules.build_signal_sketches(
        quality_rules.compute_text_stats(documents(map(prose, range(40))))
    )
    verdicts_df = quality_rules.judge(
        documents([with_symbols(prose(0))]), earlier_sketches=earlier_sketches
    )
    assert sorted_rows(verdicts_df.select("kept")) == [(False,)]


def test_merged_sketches_match_single_sketch(spark):
    values_df = spark.range(5000).selectExpr(
        "0 AS key", "id % 7 AS part", "pow(id / 50, 3) AS value"
    )
    merged_df = merge(sketch(values_df, ["key", "part"], "value"), ["key"])
    assert sorted_rows(merged_df) == sorted_rows(sketch(values_df, ["key"], "value"))
    actual = estimate_quantiles(merged_df, ["key"], low=0.1, middle=0.5, top=1).first()
    expected = (np.array([499, 2499, 4999]) / 50) ** 3
    assert actual.n == 5000 and actual[2:] == pytest.approx(
        expected, rel=RELATIVE_ERROR
    )


def test_handles_edge_case_rows(odd_documents, odd_rows):
    rows = sorted_rows(quality_rules.judge(odd_documents))
    assert [row[:6] for row in rows] == [
        (i, *text_counts(text)) for i, text in odd_rows
    ]
    assert sorted_rows(quality_rules.keep(odd_documents)) == sorted_rows(
        odd_documents.filter("doc_id > 5")
    )


def test_handles_empty_input_and_plan_has_no_python_udfs(documents):
    assert sorted_rows(quality_rules.judge(documents([]))) == []
    plan = (
        quality_rules.compute_text_stats(documents(["a"]))
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
