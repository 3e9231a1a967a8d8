"""Multinomial Naive Bayes for a small, fixed set of classes and a distributed vocabulary table.

Given `n` occurrences of a term in a class and a vocabulary of size `V`, the likelihood is

    p = (n + alpha) / (total + alpha * V)

where `total` is the class's document or token count, depending on `denominator`. Priors are
unsmoothed. Scores are computed in log space to avoid underflow on long texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal, string_array_literal
from inkweave.plans.joins import select_frequent_terms, lookup, join_vocabulary
from inkweave.plans.staging import stage_with_totals
from inkweave.sources.store import TableChanges, TableStore
from inkweave.sources.tables import create_literal_table

Denominator = Literal["documents", "tokens"]


def _array_sql(elements: Sequence[str], element_type: str = "double") -> str:
    if not elements:
        return f"CAST(array() AS array<{element_type}>)"
    return f"array({', '.join(elements)})"


def explode_term_weights(examples: DataFrame, weights_sql: str) -> DataFrame:
    """Explode `terms` into one `(term, n)` row per occurrence.

    `n` is the value of `weights_sql`, a SQL array with one weight per class. Each example also
    emits a sentinel row with a null term, which is used to count the examples.
    """
    return examples.selectExpr(f"{weights_sql} AS n", "terms").selectExpr(
        "explode(array_append(terms, NULL)) AS term", "n"
    )


def one_hot_sql(n_classes: int) -> str:
    """Return SQL that one-hot encodes `label` as an array of class weights."""
    return _array_sql(
        [f"bigint(label = {label})" for label in range(n_classes)], "bigint"
    )


def sum_term_weights(term_weights: DataFrame, n_classes: int) -> DataFrame:
    """Sum the output of `explode_term_weights` to one row per term."""
    sums_sql = _array_sql([f"sum(n[{label}])" for label in range(n_classes)], "bigint")
    return term_weights.groupBy("term").agg(F.expr(f"{sums_sql} AS n"))


def best_label_sql(scores: str, ties: Literal["first", "last"]) -> str:
    """Return SQL for the argmax of `scores`, compared at six decimals, or null if all are null."""
    rounded = f"transform({scores}, score -> round(score, 6))"
    if ties == "first":
        return f"int(array_position({rounded}, array_max({rounded})) - 1)"
    return f"int(size({scores}) - array_position(reverse({rounded}), array_max({rounded})))"


def _sum_logs_by_lookup(
    texts: DataFrame, log_probs: DataFrame, n_terms: int, width: int
) -> DataFrame:
    """Replace each text's `terms`, of length `width`, with sums of `log_probs (term, share, ...)`.

    Each array position is broadcast-joined to the frequent terms, so texts are not exploded. Only
    texts with unmatched terms are shuffled, and they carry only those terms.
    """
    keys = [column for column in texts.columns if column != "terms"]
    log_cols = log_probs.columns[2:]
    frequent_terms, frequent_stats = stage_with_totals(
        select_frequent_terms(log_probs, "share", n_terms).drop("share"), n="count(*)"
    )
    positions = range(width)
    joined = texts.selectExpr(
        *keys, *(f"terms[{pos}] AS _term_{pos}" for pos in positions)
    )
    for pos in positions:
        lookup_table = frequent_terms.toDF(
            f"_found_{pos}", *(f"_{col}_{pos}" for col in log_cols)
        )
        joined = joined.join(
            F.broadcast(lookup_table), F.expr(f"_term_{pos} = _found_{pos}"), "left"
        )
    sum_exprs = [
        " + ".join(f"nvl(_{col}_{pos}, 0)" for pos in positions) + f" AS {col}"
        for col in log_cols
    ]
    if frequent_stats["n"] == n_terms:
        return joined.selectExpr(*keys, *sum_exprs)
    all_matched = " AND ".join(f"_found_{pos} IS NOT NULL" for pos in positions)
    unmatched_sql = ", ".join(
        f"if(_found_{pos} IS NULL, _term_{pos}, NULL)" for pos in positions
    )
    unmatched_terms = joined.filter(f"NOT ({all_matched})").selectExpr(
        *keys,
        *sum_exprs,
        f"explode_outer(array_compact(array({unmatched_sql}))) AS term",
    )
    full_vocabulary = log_probs.drop("share").toDF(
        "term", *(f"_{col}" for col in log_cols)
    )
    fallback_sums = (
        lookup(unmatched_terms, full_vocabulary, "term", "left")
        .groupBy(*keys)
        .agg(
            *(F.expr(f"min({col}) + nvl(sum(_{col}), 0) AS {col}") for col in log_cols)
        )
    )
    return joined.filter(all_matched).selectExpr(*keys, *sum_exprs).union(fallback_sums)


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: class totals and `counts (term, n)`, where `n` has one entry per class.

    A class's label is its index in `categories`. A class with no documents is untrained.
    """

    categories: list[str]
    counts: DataFrame
    n_docs: list[float]
    n_tokens: list[float]
    n_terms: int
    alpha: float = 1.0
    denominator: Denominator = "documents"

    def __post_init__(self) -> None:
        if self.alpha <= 0 or self.denominator not in ("documents", "tokens"):
            raise ValueError(
                "alpha must be positive and denominator 'documents' or 'tokens'"
            )

    @classmethod
    def fit(
        cls, examples: DataFrame, categories: Sequence[str], **smoothing
    ) -> NaiveBayes:
        """Train on `(label, terms)` rows in one pass and one shuffle."""
        term_weights = explode_term_weights(examples, one_hot_sql(len(categories)))
        return cls.from_evidence(term_weights, categories, **smoothing)

    @classmethod
    def from_evidence(
        cls, term_weights: DataFrame, categories: Sequence[str], **smoothing
    ) -> NaiveBayes:
        """Train on the output of `explode_term_weights`. Weights may be fractional."""
        labels = range(len(categories))

        def class_totals_sql(condition: str) -> str:
            return _array_sql(
                [
                    f"coalesce(sum(if({condition}, n[{label}], 0)), 0)"
                    for label in labels
                ]
            )

        counts, totals = stage_with_totals(
            sum_term_weights(term_weights, len(categories)),
            n_docs=class_totals_sql("term IS NULL"),
            n_tokens=class_totals_sql("term IS NOT NULL"),
            n_terms="count(term)",
        )
        return cls(
            list(categories), counts.filter("term IS NOT NULL"), **totals, **smoothing
        )

    @classmethod
    def load(cls, store: TableStore) -> NaiveBayes:
        """Load a model written to `store` by `save`."""
        classes = sorted(store.read("classes").collect())
        return cls(
            [row.category for row in classes],
            store.read("likelihoods").select("term", "n"),
            [row.n_docs for row in classes],
            [row.n_tokens for row in classes],
            **store.properties["smoothing"],
        )

    def save(
        self,
        store: TableStore,
        extra_tables: TableChanges | None = None,
        **properties: Any,
    ) -> None:
        """Commit `classes` with their priors, `likelihoods (term, n, p)` and any `extra_tables`."""
        likelihoods_sql = _array_sql([self.likelihood(label) for label in self.labels])
        likelihoods = self.counts.selectExpr("*", f"{likelihoods_sql} AS p")
        store.commit(
            {
                "classes": self.classes(),
                "likelihoods": likelihoods,
                **(extra_tables or {}),
            },
            smoothing={
                "n_terms": self.n_terms,
                "alpha": self.alpha,
                "denominator": self.denominator,
            },
            **properties,
        )

    @property
    def labels(self) -> range:
        """The labels of all classes."""
        return range(len(self.categories))

    @property
    def trained_labels(self) -> list[int]:
        """The labels of the classes that have training documents."""
        return [label for label in self.labels if self.n_docs[label] > 0]

    def prior(self, label: int) -> float:
        """Return the fraction of training documents in the given class."""
        return self.n_docs[label] / sum(self.n_docs) if self.n_docs[label] else 0.0

    def likelihood(self, label: int) -> str:
        """Return SQL for a class's smoothed likelihood `p`, over the columns of `counts`."""
        total = (self.n_docs if self.denominator == "documents" else self.n_tokens)[
            label
        ]
        divisor = double_literal(total + self.alpha * self.n_terms)
        return f"((n[{label}] + {double_literal(self.alpha)}) / {divisor})"

    def classes(self) -> DataFrame:
        """Return `(label, category, n_docs, n_tokens, prior)` for each class."""
        count_type = self.counts.schema["n"].dataType.elementType.simpleString()
        return create_literal_table(
            self.counts.sparkSession,
            [
                (
                    label,
                    category,
                    self.n_docs[label],
                    self.n_tokens[label],
                    self.prior(label),
                )
                for label, category in enumerate(self.categories)
            ],
            f"label int, category string, n_docs {count_type}, n_tokens {count_type}, prior double",
        )

    def likelihoods(self) -> DataFrame:
        """Return `(label, term, category, n, p, prior)` for each trained class and term."""
        likelihoods_sql = _array_sql([self.likelihood(label) for label in self.labels])
        priors_sql = _array_sql(
            [double_literal(self.prior(label)) for label in self.labels]
        )
        return (
            self.counts.selectExpr("*", f"posexplode({likelihoods_sql}) AS (label, p)")
            .selectExpr(
                "label",
                "term",
                f"{string_array_literal(self.categories)}[label] AS category",
                "n[label] AS n",
                "p",
                f"{priors_sql}[label] AS prior",
            )
            .filter("prior > 0")
        )

    def score(self, texts: DataFrame, width: int | None = None) -> DataFrame:
        """Replace the `terms` array with `scores`, one per class and null for untrained classes.

        The other columns must form a unique key. Out-of-vocabulary terms are ignored, so a text
        with no known terms gets the log priors as its scores. If all texts have the same small
        number of terms, pass it as `width` to avoid shuffling most rows.
        """
        keys = [column for column in texts.columns if column != "terms"]
        log_probs = self.counts.selectExpr(
            "term",
            f"aggregate(n, 0D, (total, count) -> total + count) / {sum(self.n_tokens)}D AS share",
            *(
                f"ln({self.likelihood(label)}) AS log_{label}"
                for label in self.trained_labels
            ),
        )
        use_positional_lookup = bool(width and self.trained_labels and self.n_terms)
        sum_template = "log_{}" if use_positional_lookup else "coalesce(sum(log_{}), 0)"
        score_exprs = [
            (
                f"{double_literal(math.log(self.prior(label)))} + {sum_template.format(label)}"
                if self.n_docs[label] > 0
                else double_literal(None)
            )
            for label in self.labels
        ]
        if use_positional_lookup:
            log_sums = _sum_logs_by_lookup(texts, log_probs, self.n_terms, width)
            return log_sums.selectExpr(*keys, f"{_array_sql(score_exprs)} AS scores")
        occurrences = texts.selectExpr(*keys, "explode_outer(terms) AS term")
        return (
            join_vocabulary(occurrences, log_probs, "share", self.n_terms, "left")
            .groupBy(*keys)
            .agg(F.expr(f"{_array_sql(score_exprs)} AS scores"))
        )

    def predict(
        self,
        texts: DataFrame,
        ties: Literal["first", "last"] = "last",
        width: int | None = None,
    ) -> DataFrame:
        """Run `score`, adding the top label (`prediction`) and its name (`predicted_category`)."""
        category_sql = f"get({string_array_literal(self.categories)}, prediction)"
        return (
            self.score(texts, width)
            .selectExpr("*", f"{best_label_sql('scores', ties)} AS prediction")
            .selectExpr("*", f"{category_sql} AS predicted_category")
        )
