"""Binary classifier evaluation. `predictions` has the columns `label`, `scores`, `prediction`."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal
from inkweave.functions.sampling import hash_bucket
from inkweave.operators.classify.bayes import NaiveBayes, best_label_sql
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import score_desc, top_k
from inkweave.sources.tables import create_literal_table

LABELS = (0, 1)


def accuracy_report(model: NaiveBayes, predictions: DataFrame) -> DataFrame:
    """Return a single row of `(n_train, n_test, n_terms, n_correct, accuracy)`."""
    return predictions.selectExpr(
        f"{sum(model.n_docs)}L AS n_train",
        "count(*) AS n_test",
        f"{model.n_terms}L AS n_terms",
        "count_if(prediction = label) AS n_correct",
        "try_divide(count_if(prediction = label), count(*)) AS accuracy",
    )


def compare_denominators(model: NaiveBayes, test_set: DataFrame) -> DataFrame:
    """Return `(denominator, n_test, n_correct, accuracy)` on `test_set` for both denominators."""

    def evaluate(denominator: str) -> DataFrame:
        variant = replace(model, denominator=denominator)
        return accuracy_report(variant, variant.predict(test_set)).selectExpr(
            f"'{denominator}' AS denominator", "n_test", "n_correct", "accuracy"
        )

    return evaluate("documents").union(evaluate("tokens"))


def class_report(predictions: DataFrame) -> DataFrame:
    """Return `(label, n_true, n_predicted, n_correct, precision, recall)` for both labels."""
    class_counts_sql = ", ".join(
        f"""struct({label} AS label,
            count_if(label = {label}) AS n_true,
            count_if(prediction = {label}) AS n_predicted,
            count_if(label = {label} AND prediction = {label}) AS n_correct)"""
        for label in LABELS
    )
    return predictions.selectExpr(f"inline(array({class_counts_sql}))").selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS precision",
        "try_divide(n_correct, n_true) AS recall",
    )


def threshold_curve(
    model: NaiveBayes, predictions: DataFrame, max_log_odds: int = 20
) -> DataFrame:
    """Return the confusion matrix `(threshold, tp, fn, fp, tn)` at each log-odds threshold.

    Thresholds are the integers from `-max_log_odds` to `max_log_odds`. Messages are pre-aggregated
    by the highest threshold they meet, so only those counts are replicated per threshold. The curve
    is empty unless both labels are trained.
    """
    margin_sql = "floor(round(get(scores, 1) - get(scores, 0), 6))"
    highest_threshold = F.expr(
        f"greatest({-max_log_odds - 1}, least({max_log_odds}, {margin_sql})) AS highest"
    )
    zero_count_row = create_literal_table(
        predictions.sparkSession, [(0, 0, 0)], "l int, h bigint, n bigint"
    )
    return (
        predictions.groupBy("label", highest_threshold)
        .count()
        .union(zero_count_row)
        .filter(F.lit(model.trained_labels == list(LABELS)))
        .selectExpr(
            "*", f"explode(sequence({-max_log_odds}, {max_log_odds})) AS threshold"
        )
        .groupBy("threshold")
        .agg(
            F.expr("sum(if(label = 1 AND highest >= threshold, count, 0)) AS tp"),
            F.expr("sum(if(label = 1 AND highest < threshold, count, 0)) AS fn"),
            F.expr("sum(if(label = 0 AND highest >= threshold, count, 0)) AS fp"),
            F.expr("sum(if(label = 0 AND highest < threshold, count, 0)) AS tn"),
        )
    )


def indicative_terms(model: NaiveBayes, k: int = 50) -> DataFrame:
    """Return `(label, rank, term, n, log_ratio)`: each label's top `k` terms by log ratio."""
    if model.trained_labels != list(LABELS):
        schema = "label int, rank bigint, term string, n bigint, log_ratio double"
        return create_literal_table(model.counts.sparkSession, [], schema)
    ratio_sql = f"ln({model.likelihood(0)} / {model.likelihood(1)})"
    log_ratios = model.counts.selectExpr(
        "term",
        f"stack(2, 0, n[0], {ratio_sql}, 1, n[1], -{ratio_sql}) AS (label, n_label, log_ratio)",
    )
    return top_k(
        log_ratios, ["label"], [score_desc("log_ratio"), "term"], k
    ).selectExpr("label", "rank", "term", "n_label AS n", "log_ratio")


def _fold_model_params(
    fold_counts: NaiveBayes, alphas: Sequence[float], folds: range
) -> DataFrame:
    """Return the term-independent model parameters for each fold and hyperparameter combination.

    Classes in `fold_counts` are encoded as `2 * fold + label`. `slot` is the index of `alpha` in
    `alphas`.
    """
    total_sql = " + ".join(f"n[{class_index}]" for class_index in fold_counts.labels)
    vocabulary_sizes = fold_counts.counts.selectExpr(
        *(
            f"count_if({total_sql} > n[{2 * fold}] + n[{2 * fold + 1}])"
            for fold in folds
        )
    ).first()
    rows = []
    for fold in folds:
        doc_counts, token_counts = (
            [sum(totals[label::2]) - totals[2 * fold + label] for label in LABELS]
            for totals in (fold_counts.n_docs, fold_counts.n_tokens)
        )
        log_priors = [math.log(n / sum(doc_counts)) if n else None for n in doc_counts]
        for denominator, totals in (
            ("documents", doc_counts),
            ("tokens", token_counts),
        ):
            for alpha_index, alpha in enumerate(alphas):
                divisors = [total + alpha * vocabulary_sizes[fold] for total in totals]
                rows.append(
                    (fold, denominator, alpha, alpha_index, log_priors, divisors)
                )
    return create_literal_table(
        fold_counts.counts.sparkSession,
        rows,
        "fold int, denominator string, alpha double, slot int, "
        "log_priors array<double>, divisors array<double>",
    )


def _fold_numerators(
    examples: DataFrame, fold_counts: NaiveBayes, alphas: Sequence[float], folds: range
) -> DataFrame:
    """Return `n_known` and `numerators` for each message.

    `n_known` counts the message's terms that occur in other folds. `numerators` holds the sum of
    `ln(out-of-fold count + alpha)` over those terms, for each alpha and label.
    """

    def out_of_fold_count_sql(label: int) -> str:
        total_sql = " + ".join(f"n[{2 * fold + label}]" for fold in folds)
        return f"{total_sql} - n[2 * fold + {label}] AS n_{label}"

    sums_sql = ", ".join(
        f"sum(if(n_0 + n_1 > 0, ln(n_{label} + {double_literal(alpha)}), 0))"
        for alpha, label in product(alphas, LABELS)
    )
    message_keys = ("message_id", "label", "fold")
    return (
        lookup(
            examples.selectExpr(*message_keys, "explode(terms) AS term"),
            fold_counts.counts,
            "term",
        )
        .selectExpr(*message_keys, *map(out_of_fold_count_sql, LABELS))
        .groupBy(*message_keys)
        .agg(
            F.expr("count_if(n_0 + n_1 > 0) AS n_known"),
            F.expr(f"array({sums_sql}) AS numerators"),
        )
    )


def cross_validate(
    examples: DataFrame,
    alphas: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
    n_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation on `(message_id, label, terms)` for each denominator and alpha.

    Returns `(denominator, alpha, fold, n_test, n_correct, accuracy)`.

    All models are evaluated in two passes. The first counts terms by fold and label, so a fold's
    training counts are the totals minus its own. The second scores each message under every
    hyperparameter combination.
    """
    folds = range(n_folds)
    examples = examples.withColumn("fold", F.expr(hash_bucket("message_id", n_folds)))
    fold_counts = NaiveBayes.fit(
        examples.selectExpr("2 * fold + label AS label", "terms"),
        [f"{fold}:{label}" for fold, label in product(folds, LABELS)],
    )
    scores_sql = ", ".join(
        f"log_priors[{label}] + numerators[2 * slot + {label}] - n_known * ln(divisors[{label}])"
        for label in LABELS
    )
    return (
        _fold_numerators(examples, fold_counts, alphas, folds)
        .join(F.broadcast(_fold_model_params(fold_counts, alphas, folds)), "fold")
        .withColumn("scores", F.expr(f"array({scores_sql})"))
        .groupBy("denominator", "alpha", "fold")
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr(
                f"count_if({best_label_sql('scores', 'last')} = label) AS n_correct"
            ),
        )
        .selectExpr("*", "n_correct / n_test AS accuracy")
    )
