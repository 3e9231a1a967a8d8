"""Evaluate and predict whether users add the friends recommended to them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.operators.classify import logistic
from inkweave.operators.graph.links import (
    degrees_from_pairs,
    directed_links,
    pairs_to_links,
    neighbour_pairs,
)
from inkweave.operators.graph.stored import LINK_KEY, filter_add_events
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage
from inkweave.sources.tables import create_literal_table

PAIR_KEY = ["user_id", "candidate_id"]
LINK_FEATURES = {
    "log_mutual": "ln(mutual)",
    "single_mutual": "double(mutual = 1)",
    "log_rank": "ln(rank)",
    "log_friends": "ln(n_friends)",
    "log_followers": "ln(n_listed_by)",
    "lists_user": "double(lists_user IS TRUE)",
}


def evaluate_hit_rate(
    recommendations: DataFrame,
    friend_lists: DataFrame,
    events: DataFrame,
    max_k: int = 10,
) -> DataFrame:
    """Return `(k, n_recommended, n_hits, n_new, precision, recall)` for each `k` up to `max_k`.

    A hit is a top-`k` recommendation that a later event adds as a new link.
    """
    new_links = (
        filter_add_events(events)
        .join(directed_links(friend_lists), LINK_KEY, "anti")
        .selectExpr("user_id", "friend_id AS candidate_id", "true AS is_new")
        .distinct()
    )
    counts_by_rank = (
        recommendations.join(new_links, PAIR_KEY, "full")
        .groupBy("rank", "is_new")
        .count()
    )
    placeholder_row = create_literal_table(
        events.sparkSession, [(None, None, 0)], "r bigint, new boolean, n bigint"
    )
    return (
        counts_by_rank.union(placeholder_row)
        .selectExpr("*", f"explode(sequence(1L, {max_k})) AS k")
        .groupBy("k")
        .agg(
            F.expr("sum(if(rank <= k, count, 0)) AS n_recommended"),
            F.expr("sum(if(rank <= k AND is_new, count, 0)) AS n_hits"),
            F.expr("sum(if(is_new, count, 0)) AS n_new"),
        )
        .selectExpr(
            "*",
            "try_divide(n_hits, n_recommended) AS precision",
            "try_divide(n_hits, n_new) AS recall",
        )
    )


def build_link_examples(
    recommendations: DataFrame, friend_lists: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one example per recommendation, with `LINK_FEATURES` and `label` 1 if it was added.

    Users never list their own candidates, so any link from a candidate to the user must be one-way.
    """
    pairs = stage(neighbour_pairs(friend_lists))
    degrees = stage(degrees_from_pairs(pairs))
    reverse_links = pairs_to_links(pairs.filter("a_lists_b != b_lists_a")).selectExpr(
        "friend_id AS user_id", "user_id AS candidate_id", "true AS lists_user"
    )
    positive_labels = (
        events.filter("changed_at IS NOT NULL AND change_kind = 'add'")
        .selectExpr("user_id", "friend_id AS candidate_id", "1 AS label")
        .distinct()
    )
    examples = recommendations.join(reverse_links, PAIR_KEY, "left").join(
        positive_labels, PAIR_KEY, "left"
    )
    examples = examples.join(degrees.select("user_id", "n_friends"), "user_id")
    follower_counts = degrees.selectExpr("user_id AS candidate_id", "n_listed_by")
    return lookup(examples, follower_counts, "candidate_id").selectExpr(
        *PAIR_KEY,
        "mutual",
        "coalesce(label, 0) AS label",
        *(f"{expr} AS {name}" for name, expr in LINK_FEATURES.items()),
    )


def fit_link_model(examples: DataFrame, model_path: str) -> PipelineModel:
    """Fit a logistic regression for link prediction and save it to `model_path`.

    `examples` is the output of `build_link_examples`.
    """
    assembler = VectorAssembler(inputCols=list(LINK_FEATURES), outputCol="features")
    return logistic.fit(examples, [assembler], model_path, regParam=1e-4, maxIter=12)
