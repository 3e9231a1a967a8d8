"""Tests for the weak-label quality model. Texts are synthetic, some deliberately corrupted."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from inkweave.llm import queries
from inkweave.llm.batches import splitmix64
from inkweave.llm.labellers import LABELLERS, PUNCTUATION, Profile
from inkweave.llm.quality_model import LabelModel, QualityModel, count_vote_patterns
from tests.comparison import sorted_rows
from tests.llm.conftest import load_column_mapping, prose


def test_predictions_agree_with_unseen_labels(spark, data_dirs):
    predictions = dict(
        sorted_rows(
            queries.weak_label_quality(spark, data_dirs["sf0.01"]).drop("score")
        )
    )
    labels = load_column_mapping(data_dirs["sf0.01"], "labels", "doc_id", "quality")
    assert np.mean([predictions[i] for i, is_good in labels.items() if is_good]) >= 0.99
    assert (
        np.mean([predictions[i] for i, is_good in labels.items() if not is_good])
        <= 0.05
    )


def test_accuracies_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, 1, -1)
    is_correct, has_voted = rng.random((2, 50_000, 5)) < [[accuracies], [[0.8] * 5]]
    votes = np.where(is_correct, true_labels, -true_labels) * has_voted
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    majority_vote_accuracy = np.mean(
        (votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)
    )
    assert (
        np.mean((model.posterior(votes) >= 0.5) == (true_labels[:, 0] > 0))
        > majority_vote_accuracy
    )


def reference_posteriors(label_matrix, n_steps=200):
    """Compute posteriors by per-document EM, with a prior of four correct votes to one incorrect."""
    posteriors = [float(votes.count(-1) <= 1) for votes in label_matrix]
    for _ in range(n_steps):
        n_good = sum(posteriors) + 5
        n_bad = len(posteriors) - sum(posteriors) + 5
        odds = [n_good / n_bad] * len(label_matrix)
        for labeller, vote in product(range(len(label_matrix[0])), (1, -1)):
            doc_indices = [
                i for i, votes in enumerate(label_matrix) if votes[labeller] == vote
            ]
            p_given_good = (
                sum(posteriors[i] for i in doc_indices) + (4 if vote > 0 else 1)
            ) / n_good
            p_given_bad = (
                sum(1 - posteriors[i] for i in doc_indices) + (1 if vote > 0 else 4)
            ) / n_bad
            for i in doc_indices:
                odds[i] *= (max if vote > 0 else min)(p_given_good / p_given_bad, 1)
        posteriors = [x / (1 + x) for x in odds]
    return posteriors


def test_posteriors_from_pattern_counts_match_reference_em(documents):
    texts = [prose(i, 10 + 3 * i) for i in range(60)] + [
        prose(i, 9) * i for i in range(10)
    ]
    texts += [prose(i, 8 * i).upper().replace(" ", "!! ") for i in range(10)]
    label_matrix = np.array(
        [labeller(Profile(pa.array(texts))) for labeller in LABELLERS.values()]
    ).T
    model = LabelModel.fit(*count_vote_patterns(documents(texts)))
    assert model.posterior(label_matrix) == pytest.approx(
        reference_posteriors(label_matrix.tolist()), abs=1e-5
    )


def reference_word_shape(word):
    stripped = word.strip(PUNCTUATION)
    n_trailing_marks = len(word) - len(word.rstrip(PUNCTUATION))
    case_flags = (stripped.islower(), stripped.istitle(), stripped.isupper(), True)
    category_flags = [
        not stripped,
        *(stripped.isalpha() and flag for flag in case_flags),
        stripped.isdigit(),
        True,
    ]
    last_mark_index = (
        PUNCTUATION.index(word[-1]) if n_trailing_marks else len(PUNCTUATION)
    )
    return (
        category_flags.index(True) * 256
        + min(n_trailing_marks, 3) * 64
        + last_mark_index
    )


def plain_features(text):
    """Return features by index: bias, and rates of repeated bigrams and hashed words, shapes and shape bigrams."""
    words = text.split()
    counts = Counter({1: len(words) - 1 - len(set(pairwise(words)))})
    for prev_word, word in pairwise([None, *words]):
        shape = reference_word_shape(word) * 2 + (word == prev_word)
        shape_bigram = shape + (
            reference_word_shape(prev_word) * 8192 if prev_word else 0
        )
        hashes = splitmix64(
            np.array([shape + 2**32, shape_bigram + 2**33], np.uint64)
        ).tolist()
        hashes.append(xxhash.xxh3_64_intdigest(word.encode()))
        counts.update(max(feature_hash % 2**16, 2) for feature_hash in hashes)
    return {0: 1} | {
        index: count / (len(words) + 10) for index, count in counts.items()
    }


def reference_score(features, weights):
    return 1 / (
        1 + math.exp(-sum(weights[index] * value for index, value in features.items()))
    )


def reference_weights(examples, labels):
    """Fit weights with AdaGrad on the mean logistic loss, looping over documents and features."""
    weights, squared_grad_sums = Counter(), Counter()
    for _ in range(120):
        gradient = Counter()
        for features, label in zip(examples, labels, strict=True):
            error = (reference_score(features, weights) - label) / len(labels)
            gradient.update({index: error * value for index, value in features.items()})
        for index, grad in gradient.items():
            squared_grad_sums[index] += grad**2
            weights[index] -= 4 * grad / (math.sqrt(squared_grad_sums[index]) + 1e-4)
    return weights


def test_scores_match_reference_implementation(documents):
    texts = [prose(i, 10 + 3 * i) for i in range(30)] + [
        prose(i, 9) * i for i in range(1, 8)
    ]
    texts += [prose(i, 8 * i).upper().replace(" ", "!! ") for i in range(1, 8)]
    label_matrix = np.array(
        [labeller(Profile(pa.array(texts))) for labeller in LABELLERS.values()]
    ).T
    weights = reference_weights(
        list(map(plain_features, texts)), reference_posteriors(label_matrix.tolist())
    )
    eval_texts = [
        *texts,
        "so so so so",
        "«Émile» paid 12 for R2D2?!?! ... 東京",
        prose("new"),
    ]
    scores = sorted_rows(
        QualityModel.fit(documents(texts)).score(documents(eval_texts))
    )
    expected = [reference_score(plain_features(text), weights) for text in eval_texts]
    assert [score for _, score, _ in scores] == pytest.approx(expected, abs=1e-4)
    assert min(expected) < 0.1 and max(expected) > 0.9


def test_scorer_rejects_low_quality_text_too_short_for_labellers(documents):
    low_quality_texts = [prose(i).upper().replace(" ", "!! ") for i in range(20)]
    model = QualityModel.fit(documents([*map(prose, range(100)), *low_quality_texts]))
    unseen_df = documents([prose("a", 14), prose("b", 14).upper().replace(" ", "!! ")])
    assert sorted_rows(model.score(unseen_df).drop("score")) == [(0, True), (1, False)]


def test_keeps_all_documents_in_clean_corpus(documents):
    clean_df = documents(prose(i, 1 + i) for i in range(150))
    assert (
        QualityModel.fit(clean_df, max_training_documents=60).keep(clean_df).count()
        == 150
    )


def test_edge_case_rows(odd_documents):
    model = QualityModel.fit(odd_documents)
    scores = sorted_rows(model.score(odd_documents))
    assert [row[0] for row in scores if row[1] == 0] == [0, 1, 2, None]
    assert sorted_rows(model.keep(odd_documents)) == sorted_rows(
        odd_documents.filter("doc_id > 2")
    )


def test_model_fit_on_empty_table_returns_neutral_score(documents):
    model = QualityModel.fit(documents([]))
    assert sorted_rows(model.score(documents([]))) == []
    assert sorted_rows(model.score(documents(["word"]))) == [(0, 0.5, True)]
