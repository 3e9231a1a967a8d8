"""Detection of likely mislabelled messages using leave-one-out Naive Bayes.

No per-message model is trained. Leaving a message out only subtracts its counts from the totals,
so one model and one join give the exact leave-one-out prediction for every message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal, string_array_literal
from inkweave.operators.classify.messages import MessageSet
from inkweave.plans.joins import join_vocabulary
from inkweave.plans.ranking import score_desc, add_row_numbers


def compute_leave_one_out_margins(messages: MessageSet) -> DataFrame:
    """Return `(message_id, label, margin)` for messages with binary labels.

    `margin` is the log-odds of the opposite label when the message is excluded from training. A
    message is skipped if excluding it leaves either class empty.
    """
    model = messages.fit()
    class_sizes = [double_literal(n) for n in [*model.n_docs, 0, 0][:2]]
    counts = model.counts.selectExpr(
        "term", "get(n, 0) AS n_0", "coalesce(get(n, 1), 0) AS n_1"
    )
    term_frequencies = (
        messages.labelled()
        .selectExpr("message_id", "label", "explode(terms) AS term")
        .groupBy("message_id", "label", "term")
        .agg(F.expr("count(*) AS tf"))
    )
    token_share_sql = f"(n_0 + n_1) / {double_literal(sum(model.n_tokens))}"
    return (
        join_vocabulary(term_frequencies, counts, token_share_sql, model.n_terms)
        .selectExpr(
            "*",
            "if(label = 0, n_0, n_1) - tf AS own",
            "if(label = 0, n_1, n_0) AS other",
        )
        .groupBy("message_id", "label")
        .agg(
            F.expr("sum(tf * ln((other + 1) / (own + 1))) AS evidence"),
            F.expr("sum(if(own + other > 0, tf, 0)) AS n_known"),
            F.expr(f"{model.n_terms} - count_if(own + other = 0) AS n_terms"),
        )
        .selectExpr(
            "*",
            f"if(label = 0, {class_sizes[0]}, {class_sizes[1]}) - 1 AS n_own",
            f"if(label = 0, {class_sizes[1]}, {class_sizes[0]}) AS n_other",
        )
        .filter("n_own > 0 AND n_other > 0")
        .selectExpr(
            "message_id",
            "label",
            """ln(n_other) - ln(n_own) + evidence
               + n_known * (ln(n_own + n_terms) - ln(n_other + n_terms)) AS margin""",
        )
    )


def build_review_queue(messages: MessageSet) -> DataFrame:
    """Rank likely mislabelled messages by descending margin.

    Returns `(message_id, category, suggested_category, margin, rank)`.
    """
    categories_sql = string_array_literal(messages.categories)
    suspected_errors = (
        compute_leave_one_out_margins(messages)
        .filter("round(margin, 6) > 0")
        .selectExpr(
            "message_id",
            f"get({categories_sql}, label) AS category",
            f"get({categories_sql}, 1 - label) AS suggested_category",
            "margin",
        )
    )
    return add_row_numbers(
        suspected_errors, [score_desc("margin"), "message_id"], "rank", start=1
    )
