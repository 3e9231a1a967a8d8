"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement alone (Dawid and Skene, 1979; Ratner et al., 2016). The resulting soft
labels train a linear classifier over hashed features, which also generalises to documents on which
every labeller abstains.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkweave.llm.batches import (
    to_list_array,
    to_struct_array,
    map_texts,
    splitmix64,
    sigmoid,
)
from inkweave.llm.corpus import sample_training_documents
from inkweave.llm.labellers import BAD, GOOD, LABELLERS, Labeller, Profile
from inkweave.plans.parallelism import repartition_small_scan

# Caps the number of distinct vote patterns at 3 ** MAX_LABELLERS, regardless of corpus size.
MAX_LABELLERS = 12
# Prior pseudo-counts of correct and incorrect votes for each vote type.
PRIOR_RIGHT, PRIOR_WRONG = 4, 1
N_FEATURES = 2**16
BIAS, REPEATED_PAIR, FIRST_HASHED = range(3)
# Added to the word count when normalising features, so very short texts do not get extreme scores.
PADDING_WORDS = 10
SHARD_DOCUMENTS = 2500
EPOCHS, LEARNING_RATE, DAMPING = 120, 4.0, 1e-4


def _apply_labellers(profile: Profile, labellers: Mapping[str, Labeller]) -> np.ndarray:
    return np.stack([labeller(profile) for labeller in labellers.values()], axis=1)


def _one_hot_encode_votes(votes: np.ndarray) -> np.ndarray:
    """Return one `GOOD` indicator column per labeller, followed by one `BAD` column per labeller."""
    return np.hstack([votes == GOOD, votes == BAD])


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, each labeller's accuracy, and each vote's log-odds weight.

    Vote rates are estimated per labeller and class, since a correct `GOOD` vote is easy when most
    documents are good. Abstentions carry no evidence, and weights are clipped so that a vote never
    supports the opposite class. This stops a clean corpus from being split into two classes.
    """

    good_share: float
    accuracies: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 200
    ) -> LabelModel:
        """Fit the model by EM from the distinct vote patterns and their document counts."""
        p_good = np.where((votes == BAD).sum(axis=1) > 1, 0.0, 1.0)
        for _ in range(max_steps):
            model = cls._most_likely(
                _one_hot_encode_votes(votes), counts * p_good, counts * (1 - p_good)
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    @classmethod
    def _most_likely(
        cls, one_hot_votes: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
    ) -> LabelModel:
        polarity = np.repeat([GOOD, BAD], one_hot_votes.shape[1] // 2)
        votes_on_good = n_good @ one_hot_votes + np.where(
            polarity == GOOD, PRIOR_RIGHT, PRIOR_WRONG
        )
        votes_on_bad = n_bad @ one_hot_votes + np.where(
            polarity == BAD, PRIOR_RIGHT, PRIOR_WRONG
        )
        good_total, bad_total = (
            n.sum() + PRIOR_RIGHT + PRIOR_WRONG for n in (n_good, n_bad)
        )
        log_odds = np.log(votes_on_good / good_total) - np.log(votes_on_bad / bad_total)
        n_correct = (
            np.where(polarity == GOOD, votes_on_good, votes_on_bad)
            .reshape(2, -1)
            .sum(axis=0)
        )
        accuracies = n_correct / (votes_on_good + votes_on_bad).reshape(2, -1).sum(
            axis=0
        )
        return cls(
            good_total / (good_total + bad_total),
            accuracies,
            polarity * (polarity * log_odds).clip(0),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of `votes`."""
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(prior_log_odds + _one_hot_encode_votes(votes) @ self.evidence)


def count_vote_patterns(
    documents: DataFrame, labellers: Mapping[str, Labeller] = LABELLERS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns across all documents and the count of each."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")
    place_values = 3 ** np.arange(len(labellers))
    pattern = map_texts(
        lambda t: pa.array(
            (_apply_labellers(Profile(t), labellers) + 1) @ place_values
        ),
        "bigint",
    )
    patterns = repartition_small_scan(documents.select("text")).select(
        pattern.alias("pattern")
    )
    pattern_counts = patterns.groupBy("pattern").count().toArrow().sort_by("pattern")
    return (
        pattern_counts["pattern"].to_numpy()[:, None] // place_values % 3 - 1,
        pattern_counts["count"].to_numpy(),
    )


def _extract_features(profile: Profile) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (row, feature) index arrays for repeated word bigrams, words, shapes and shape bigrams."""
    shape_bigrams = (
        np.roll(profile.shapes, 1) * profile.follows << 12 | profile.shapes
    ) << 1 | profile.doubled
    feature_hashes = (
        profile.words.hashes(),
        splitmix64((profile.shapes << 1 | profile.doubled | 1 << 32).astype(np.uint64)),
        splitmix64((shape_bigrams | 2 << 32).astype(np.uint64)),
    )
    feature_ids = [
        np.maximum(hashes & (N_FEATURES - 1), FIRST_HASHED).astype(np.intp)
        for hashes in feature_hashes
    ]
    repeat_rows = profile.repeated_pair_rows
    return [(repeat_rows, np.full(len(repeat_rows), REPEATED_PAIR))] + [
        (profile.words.rows, ids) for ids in feature_ids
    ]


def _build_training_examples(
    texts: pa.Array, labellers: Mapping[str, Labeller], label_model: LabelModel
) -> pa.StructArray:
    profile = Profile(texts)
    flat_indices = np.concatenate(
        [rows * N_FEATURES + ids for rows, ids in _extract_features(profile)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, feature_ids = np.divmod(flat_indices, N_FEATURES)
    values = counts / (profile.words.counts[rows] + PADDING_WORDS)
    features_per_row = profile.words.totals(rows)
    return to_struct_array(
        good=label_model.posterior(_apply_labellers(profile, labellers)),
        slots=to_list_array(feature_ids.astype(np.int32), features_per_row),
        shares=to_list_array(values.astype(np.float32), features_per_row),
    )


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Fit logistic regression on soft labels with AdaGrad and return weights scaled by shard size."""
    examples = examples.sort_by("doc_id")
    id_lists = examples["slots"].combine_chunks()
    labels = examples["good"].to_numpy()
    rows = id_lists.value_parent_indices().to_numpy()
    feature_ids = id_lists.flatten().to_numpy().astype(int)
    values = examples["shares"].combine_chunks().flatten().to_numpy()
    weights = np.zeros(N_FEATURES)
    squared_grad_sum = np.zeros(N_FEATURES)
    for _ in range(EPOCHS):
        log_odds = weights[BIAS] + np.bincount(
            rows, values * weights[feature_ids], len(labels)
        )
        errors = (sigmoid(log_odds) - labels) / len(labels)
        gradient = np.bincount(feature_ids, values * errors[rows], N_FEATURES)
        gradient[BIAS] = errors.sum()
        squared_grad_sum += gradient**2
        weights -= LEARNING_RATE * gradient / (np.sqrt(squared_grad_sum) + DAMPING)
    shard_sizes = np.full(N_FEATURES, len(labels))
    return pa.table(
        {
            "slot": np.arange(N_FEATURES),
            "total": weights * len(labels),
            "n": shard_sizes,
        }
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the linear classifier's `N_FEATURES` weights."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labellers: Mapping[str, Labeller] = LABELLERS,
        max_training_documents: int = 20_000,
    ) -> QualityModel:
        """Fit the model on `(doc_id, text)` rows.

        The label model is fitted on the votes for all rows. The classifier is trained on the soft
        labels of at most `max_training_documents`, in shards whose weights are averaged. If there is
        no training text, every text that contains words scores 0.5.
        """
        votes, counts = count_vote_patterns(documents, labellers)
        label_model = LabelModel.fit(votes, counts)
        dummy_labels = documents.select("doc_id", F.lit(True))
        sample = sample_training_documents(
            documents, dummy_labels, max_training_documents
        )
        n_shards = (
            1 + (min(counts.sum(), max_training_documents) - 1) // SHARD_DOCUMENTS
        )
        example_col = map_texts(
            lambda texts: _build_training_examples(texts, labellers, label_model),
            "good double, slots array<int>, shares array<float>",
        )
        averaged_weights = (
            sample.select("doc_id", example_col.alias("example"))
            .selectExpr(
                f"pmod(hash(doc_id), {max(1, n_shards)}) AS shard",
                "doc_id",
                "example.*",
            )
            .repartition(max(1, int(n_shards)), "shard")
            .groupBy("shard")
            .applyInArrow(_fit_shard, "slot bigint, total double, n bigint")
            .groupBy("slot")
            .agg(F.expr("sum(total) / sum(n) AS weight"))
            .toArrow()
        )
        weights = np.zeros(N_FEATURES)
        weights[averaged_weights["slot"].to_numpy()] = averaged_weights[
            "weight"
        ].to_numpy()
        return cls(label_model, weights.round(6))

    def probability(self, documents: DataFrame) -> Column:
        """Return a column with the probability that `text` is good, or 0 if it has no words."""
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def score_texts(texts: pa.Array) -> pa.Array:
            profile = Profile(texts)
            weights = broadcast_weights.value
            words = profile.words
            weight_sum = sum(
                words.totals(rows, weights[ids])
                for rows, ids in _extract_features(profile)
            )
            p_good = sigmoid(
                weights[BIAS] + weight_sum / (words.counts + PADDING_WORDS)
            )
            return pa.array(np.where(words.counts > 0, p_good, 0.0))

        return map_texts(score_texts, "double")

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `(doc_id, score, kept)` for every row, including duplicates.

        The `threshold` is inclusive. Null and blank texts score 0.
        """
        texts = repartition_small_scan(documents.select("doc_id", "text"))
        scored = texts.select("doc_id", self.probability(texts).alias("score"))
        return scored.withColumn("kept", F.col("score") >= threshold)

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `documents` to rows that score at least `threshold`, without a shuffle."""
        return documents.filter(self.probability(documents) >= threshold)
