"""Semi-supervised Naive Bayes using expectation-maximisation (Nigam et al., 2000)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkweave.operators.classify.bayes import (
    NaiveBayes,
    one_hot_sql,
    sum_term_weights,
    explode_term_weights,
)
from inkweave.operators.classify.messages import MessageSet
from inkweave.plans.staging import stage

# Softmax over two scores. exp may overflow to infinity, which still gives the correct limit.
POSTERIORS_SQL = (
    "array(1 / (1 + exp(scores[1] - scores[0])), 1 / (1 + exp(scores[0] - scores[1])))"
)


def score_with_self_training(messages: MessageSet, iterations: int = 5) -> DataFrame:
    """Return the final `(message_id, scores)` for the unlabelled messages that have terms.

    In the first iteration, unlabelled messages only extend the vocabulary. After that they
    contribute to both classes, weighted by their previous posteriors. Labelled term weights are
    aggregated once and reused. The result is empty unless both classes have labelled messages.
    """
    unlabelled = messages.unlabelled().filter("size(terms) > 0")
    labelled_weights = stage(
        sum_term_weights(explode_term_weights(messages.labelled(), one_hot_sql(2)), 2)
    )
    unlabelled_weights = explode_term_weights(unlabelled, "array(0D, 0D)")
    for _ in range(iterations):
        model = NaiveBayes.from_evidence(
            unlabelled_weights.union(labelled_weights),
            messages.categories,
            denominator="tokens",
        )
        scores = model.score(unlabelled)
        if len(model.trained_labels) < 2:
            return scores.limit(0)
        unlabelled_weights = explode_term_weights(
            unlabelled.join(scores, "message_id"), POSTERIORS_SQL
        )
    return scores
