"""Walk-forward backtesting of the spam filter, simulating retraining at the start of each period.

A random split leaks spam campaigns from the test set into the training set. Here each message is
scored using only messages from earlier periods, which shows how quickly the vocabulary drifts and
how often predictions fall back to the priors. No per-period model is trained: counts are additive,
so each term's running totals provide the parameters for every period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.classify.bayes import best_label_sql
from inkweave.operators.classify.messages import MessageSet
from inkweave.plans.joins import lookup
from inkweave.plans.ranking import offsets, add_prefix_sums
from inkweave.plans.staging import stage

SECONDS_PER_DAY = 86_400


def assign_periods(
    message_set: MessageSet, messages: DataFrame, days: int = 1
) -> DataFrame:
    """Return `(message_id, label, terms, period)` for labelled messages with a non-null `sent_at`.

    Periods are `days` UTC days long and aligned to the Unix epoch. Each is identified by its first
    day, expressed as days since the epoch.
    """
    if days < 1:
        raise ValueError("a period must last at least one day")
    period_sql = f"int(floor(unix_seconds(sent_at) / {days * SECONDS_PER_DAY}) * {days}) AS period"
    periods = (
        messages.filter("sent_at IS NOT NULL")
        .selectExpr("message_id", period_sql)
        .distinct()
    )
    return message_set.labelled().drop("category").join(periods, "message_id")


def _cumulative_term_counts(occurrences: DataFrame) -> DataFrame:
    """Return `(term, period, seen_0, seen_1)` for each period in which a term occurs.

    `seen_0` and `seen_1` are the term's counts per class over all earlier periods.
    """
    counts = occurrences.groupBy("term", "period").agg(
        F.expr("count_if(label = 0) AS n_0"), F.expr("count_if(label = 1) AS n_1")
    )
    running_totals = add_prefix_sums(
        stage(counts), "term", "period", seen_0="n_0", seen_1="n_1"
    )
    return stage(running_totals.drop("n_0", "n_1"))


def _model_sizes(cumulative_counts: DataFrame) -> DataFrame:
    """Return `(period, docs_0, docs_1, n_terms)`: class and vocabulary sizes at period start."""
    sizes = cumulative_counts.groupBy("period").agg(
        F.expr("max(seen_0) FILTER (WHERE term = '') AS docs_0"),
        F.expr("max(seen_1) FILTER (WHERE term = '') AS docs_1"),
        F.expr("count_if(term != '' AND seen_0 + seen_1 = 0) AS n_new"),
    )
    return offsets(sizes, ["period"], "n_new", "n_terms").drop("n_new")


def run_backtest(examples: DataFrame) -> DataFrame:
    """Classify each example from `assign_periods` using the counts from all earlier periods.

    Returns `(message_id, day, label, prediction, score_0, score_1, n_tokens, n_known, n_train,
    n_terms)`, where `day` is the period's start date. Scoring and tie-breaking match `NaiveBayes`
    with default smoothing. A class with no earlier messages has a null score, so predictions for
    the first period are null.
    """
    # Append an empty sentinel term to every message, so its running total is the message count.
    occurrences = stage(examples).selectExpr(
        "message_id", "label", "period", "explode(array_append(terms, '')) AS term"
    )
    cumulative_counts = _cumulative_term_counts(occurrences)
    message_stats = (
        lookup(occurrences.filter("term != ''"), cumulative_counts, ["term", "period"])
        .groupBy("message_id", "label", "period")
        .agg(
            F.expr("count(*) AS n_tokens"),
            F.expr("count_if(seen_0 + seen_1 > 0) AS n_known"),
            *(
                F.expr(f"sum(ln(seen_{label} + 1)) AS evidence_{label}")
                for label in (0, 1)
            ),
        )
    )
    score_exprs = (
        f"""ln(try_divide(docs_{label}, docs_0 + docs_1)) + evidence_{label}
            - n_known * ln(docs_{label} + n_terms) AS score_{label}"""
        for label in (0, 1)
    )
    return (
        lookup(message_stats, _model_sizes(cumulative_counts), "period")
        .selectExpr("*", *score_exprs)
        .selectExpr(
            "message_id",
            "date_from_unix_date(period) AS day",
            "label",
            f"{best_label_sql('array(score_0, score_1)', 'last')} AS prediction",
            "score_0",
            "score_1",
            "n_tokens",
            "n_known",
            "docs_0 + docs_1 AS n_train",
            "n_terms",
        )
    )


def period_report(predictions: DataFrame) -> DataFrame:
    """Aggregate `run_backtest` output into model size and performance metrics per period.

    `n_missed` counts false negatives (label 1 predicted as 0) and `n_blocked` false positives.
    `n_by_prior` counts predictions for messages with no known terms, and `unknown_share` is the
    fraction of the period's tokens that are out of vocabulary.
    """
    return predictions.groupBy("day", "n_train", "n_terms").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("count_if(prediction = label) AS n_correct"),
        F.expr("count_if(prediction < label) AS n_missed"),
        F.expr("count_if(prediction > label) AS n_blocked"),
        F.expr("count_if(n_known = 0 AND prediction IS NOT NULL) AS n_by_prior"),
        F.expr("1 - sum(n_known) / sum(n_tokens) AS unknown_share"),
    )
