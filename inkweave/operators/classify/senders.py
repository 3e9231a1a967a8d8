"""Spam statistics per sender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sender_report(
    messages: DataFrame,
    predictions: DataFrame,
    edges: DataFrame,
    spam_category: str = "spam",
) -> DataFrame:
    """Return `(sender_id, n_messages, n_spam, spam_share, n_recipients, n_to_strangers)`.

    Unlabelled messages fall back to their `predicted_category` in `predictions`. `n_to_strangers`
    counts messages whose recipient has no edge to the sender. `edges` must be deduplicated.
    """
    is_spam = F.coalesce("category", "predicted_category") == spam_category
    known_senders = edges.selectExpr(
        "friend_id AS sender_id", "user_id AS recipient_id", "true AS known"
    )
    return (
        messages.filter("sender_id IS NOT NULL")
        .select("message_id", "category", "sender_id", "recipient_id")
        .distinct()
        .join(
            predictions.select("message_id", "predicted_category"), "message_id", "left"
        )
        .groupBy("sender_id", "recipient_id")
        .agg(F.expr("count(*) AS n"), F.count_if(is_spam).alias("spam"))
        .join(known_senders, ["sender_id", "recipient_id"], "left")
        .groupBy("sender_id")
        .agg(
            F.expr("sum(n) AS n_messages"),
            F.expr("sum(spam) AS n_spam"),
            F.expr("sum(spam) / sum(n) AS spam_share"),
            F.expr("count(recipient_id) AS n_recipients"),
            F.expr(
                "sum(if(recipient_id IS NOT NULL AND known IS NULL, n, 0)) AS n_to_strangers"
            ),
        )
    )
