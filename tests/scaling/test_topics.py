"""Tests for fitting a topic model across several shards. Uses synthetic plots."""

import numpy as np
import pytest

from inkweave.operators.search import topics
from inkweave.operators.search.index import SearchIndex
from inkweave.plans import tiles
from tests.comparison import sorted_rows
from tests.scaling.helpers import (
    DOCUMENT_SCHEMA,
    WORDS,
    generate_texts,
    shuffling_at_most,
)


def test_updates_match_numpy_without_shuffling_posteriors(
    spark, table, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(tiles, "MIN_PART_ROWS", 100)
    plots = generate_texts(400, 50, 80)
    clusters = table(
        "doc_id bigint, cluster_id int", *((n, n % 4) for n in range(1, len(plots)))
    )
    monkeypatch.setattr(topics, "assign_clusters", lambda *_: clusters)
    index = SearchIndex.build(table(DOCUMENT_SCHEMA, *enumerate(plots)), [])
    with shuffling_at_most(spark, 1500):
        actual = sorted_rows(
            topics.compute_topic_mixtures(index, n_topics=4, updates=3)
        )

    tf = np.array([[plot.count(word) for word in WORDS[:80]] for plot in plots])[
        :, :, None
    ]
    posteriors = 0.8 * np.eye(4)[np.arange(len(plots)) % 4, None] + 0.05
    posteriors[0] = 0.25
    for _ in range(3):
        counts = tf * posteriors
        weights = (counts.sum(1, keepdims=True) - posteriors + 0.1) * (
            counts.sum(0) - posteriors + 0.01
        )
        weights /= counts.sum((0, 1)) + 0.01 * 80
        posteriors = weights / weights.sum(2, keepdims=True)
    mixtures = (tf * posteriors).sum(1) / tf.sum(1)
    assert [row[2] for row in actual] == pytest.approx(
        mixtures.ravel().tolist(), abs=1e-6
    )
