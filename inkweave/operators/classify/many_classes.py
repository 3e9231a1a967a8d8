"""Multinomial Naive Bayes for an unbounded number of classes derived from the data.

Classes and counts are both DataFrames, and only non-zero counts are stored. A text's score for a
class is a baseline that treats all its in-vocabulary terms as unseen in that class, plus a gain for
each term that was seen. Likelihoods are `(n + alpha) / (class token count + alpha * vocab size)`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal
from inkweave.plans.joins import lookup
from inkweave.plans.staging import stage, stage_with_totals
from inkweave.sources.store import TableStore


def _class_sort_key(category_sql: str, score_sql: str) -> str:
    """Return a SQL struct that sorts by descending score (six decimals), then by class name."""
    return f"named_struct('loss', -round({score_sql}, 6), 'category', {category_sql}, 'score', {score_sql})"


@dataclass(frozen=True)
class MulticlassNaiveBayes:
    """A model stored as `classes (category, log_prior, log_unseen)` and `gains (term, category, gain)`.

    Every vocabulary term also has a row with a null category and a gain of 0.
    """

    classes: DataFrame
    gains: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, category_col: str, alpha: float = 1.0
    ) -> MulticlassNaiveBayes:
        """Train on the `terms` array, with the non-null string column `category_col` as the class."""
        alpha_sql = double_literal(alpha)
        # Append a null sentinel term so the same aggregation also counts the examples.
        terms_sql = "explode(array_append(terms, NULL)) AS term"
        counts, totals = stage_with_totals(
            examples.selectExpr(f"{category_col} AS category", terms_sql)
            .groupBy("term", "category")
            .agg(F.expr("count(*) AS n")),
            n_examples="coalesce(sum(if(term IS NULL, n, 0)), 1)",
        )
        term_counts = counts.filter("term IS NOT NULL")
        gains, vocab_totals = stage_with_totals(
            term_counts.selectExpr(
                "term", "category", f"log1p(n / {alpha_sql}) AS gain"
            ).union(
                term_counts.select("term").distinct().selectExpr("term", "NULL", "0D")
            ),
            n_terms="greatest(count_if(category IS NULL), 1)",
        )
        denominator = (
            f"sum(if(term IS NULL, 0, n)) + {alpha_sql} * {vocab_totals['n_terms']}"
        )
        classes = counts.groupBy("category").agg(
            F.expr(
                f"ln(sum(if(term IS NULL, n, 0)) / {totals['n_examples']}) AS log_prior"
            ),
            F.expr(f"ln({alpha_sql} / ({denominator})) AS log_unseen"),
        )
        return cls(stage(classes), gains)

    @classmethod
    def load(cls, store: TableStore) -> MulticlassNaiveBayes:
        """Load a saved model from `store`."""
        return cls(store.read("classes"), store.read("gains"))

    def save(self, store: TableStore) -> None:
        """Commit both tables to `store`, overwriting any existing model."""
        store.commit({"classes": self.classes, "gains": self.gains})

    def _strangers(self) -> Column:
        """Return an array of the classes that can score highest without matching any term.

        Among classes with the same example count, only the one with the fewest tokens can, or the
        first by name if the text has no in-vocabulary term. With `N` examples, this leaves fewer
        than `sqrt(8 * N)` candidates.
        """
        class_struct = "struct(-log_unseen AS cost, category, log_prior)"
        candidates = (
            self.classes.groupBy("log_prior")
            .agg(
                F.expr(
                    f"array_distinct(array(min({class_struct}), min_by({class_struct}, category))) AS two"
                )
            )
            .selectExpr("flatten(collect_list(two))")
        )
        return candidates.scalar()

    def predict(self, texts: DataFrame) -> DataFrame:
        """Replace `terms` with `predicted` and its `score`; both are null if there are no classes.

        The other columns must form a unique key. Out-of-vocabulary terms are ignored, and ties at
        six decimals are broken by class name. Each term's gains are shuffled as a single row and
        only exploded by class after repartitioning by text.
        """
        key_cols = [column for column in texts.columns if column != "terms"]
        occurrences = texts.selectExpr(*key_cols, "explode_outer(terms) AS term")
        gains_by_term = (
            lookup(self.gains, self.classes, "category", "left")
            .groupBy("term")
            .agg(
                F.expr(
                    "collect_list(struct(category, log_prior, log_unseen, gain)) AS _gains"
                )
            )
        )
        gains = (
            lookup(occurrences, gains_by_term, "term", "left")
            .repartition(*key_cols)
            .selectExpr(*key_cols, "inline_outer(_gains)")
            .groupBy(*key_cols, "category", "log_prior", "log_unseen")
            .agg(F.expr("sum(gain) AS gain"), F.expr("count(gain) AS n"))
        )
        matched_key = _class_sort_key(
            "category", "log_prior + n_known * log_unseen + gain"
        )
        unmatched_key = _class_sort_key(
            "other.category", "other.log_prior - n_known * other.cost"
        )
        best_unmatched_key = (
            f"array_min(transform(strangers, other -> {unmatched_key}))"
        )
        return (
            gains.withColumn(
                "n_known", F.expr(f"max(n) OVER (PARTITION BY {', '.join(key_cols)})")
            )
            .withColumn("strangers", self._strangers())
            .groupBy(*key_cols)
            .agg(
                F.expr(
                    f"min(if(category IS NULL, {best_unmatched_key}, {matched_key})) AS best"
                )
            )
            .selectExpr(*key_cols, "best.category AS predicted", "best.score")
        )
