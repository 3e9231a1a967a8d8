"""Preprocessing of `(message_id, category, message)` rows for classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import string_array_literal
from inkweave.functions.sampling import (
    DEFAULT_SEED,
    TRAIN_PERCENT,
    hash_bucket,
    is_train_split,
)
from inkweave.functions.text import StopWords, tokenise_message, remove_stop_words
from inkweave.operators.classify.bayes import NaiveBayes
from inkweave.plans.parallelism import repartition_for_grouping, run_concurrently
from inkweave.plans.ranking import add_row_numbers
from inkweave.plans.staging import stage
from inkweave.sources.store import TableStore

IS_LABELLED = "category IS NOT NULL AND message IS NOT NULL"
SCORE_COLUMNS = ("get(scores, 0) AS score_0", "get(scores, 1) AS score_1")


def message_terms_sql(stop_words: StopWords) -> str:
    """Return SQL for the terms of the `message` column, preserving order and duplicates."""
    return remove_stop_words(tokenise_message("message"), stop_words)


def _category_counts(messages: DataFrame) -> DataFrame:
    message_count = F.expr("count(DISTINCT message_id) AS n_messages")
    return messages.filter(IS_LABELLED).groupBy("category").agg(message_count)


def index_labels(messages: DataFrame) -> DataFrame:
    """Return `(category, n_messages, label)` for all categories, indexed from 0 by descending count."""
    return add_row_numbers(
        _category_counts(messages), [F.desc("n_messages"), "category"], "label"
    )


def most_frequent_categories(messages: DataFrame, n: int) -> list[str]:
    """Return the `n` most frequent categories, in `index_labels` order."""
    ranked = _category_counts(messages).orderBy(F.desc("n_messages"), "category")
    return [row.category for row in ranked.limit(n).collect()]


@dataclass(frozen=True)
class MessageSet:
    """Deduplicated `(message_id, category, terms)` rows and the top categories in label order."""

    analysed: DataFrame
    categories: list[str]

    @classmethod
    def prepare(
        cls, messages: DataFrame, stop_words: StopWords, n_classes: int = 2
    ) -> MessageSet:
        """Tokenise each message once. Category ranking includes messages that have no terms."""
        selected = repartition_for_grouping(messages, "message_id").select(
            "message_id", "category", "message"
        )
        terms_sql = f"{message_terms_sql(stop_words)} AS terms"
        analysed, categories = run_concurrently(
            messages.sparkSession,
            lambda: stage(
                selected.distinct().selectExpr("message_id", "category", terms_sql)
            ),
            lambda: most_frequent_categories(messages, n_classes),
        )
        return cls(analysed, categories)

    def labelled(self) -> DataFrame:
        """Return `(message_id, category, label, terms)` for messages in `categories` that have terms."""
        label_sql = f"int(array_position({string_array_literal(self.categories)}, category) - 1) AS label"
        return self.analysed.selectExpr(
            "message_id", "category", label_sql, "terms"
        ).filter("label >= 0 AND size(terms) > 0")

    def unlabelled(self) -> DataFrame:
        """Return `(message_id, terms)` for all messages without a category."""
        return self.analysed.filter("category IS NULL").select("message_id", "terms")

    def split(
        self, train_percent: int = TRAIN_PERCENT, seed: int = DEFAULT_SEED
    ) -> tuple[DataFrame, DataFrame]:
        """Split the labelled messages into training and test sets of `(message_id, label, terms)`."""
        examples = self.labelled().drop("category")
        is_train = is_train_split("message_id", train_percent, seed)
        return examples.filter(is_train), examples.filter(f"NOT {is_train}")

    def fit(self, **smoothing) -> NaiveBayes:
        """Fit a Naive Bayes model on all labelled messages."""
        return NaiveBayes.fit(self.labelled(), self.categories, **smoothing)

    def hold_out(self, **smoothing) -> tuple[NaiveBayes, DataFrame]:
        """Fit on the training set and return the model with its test set predictions."""
        train, test = self.split()
        model = NaiveBayes.fit(train, self.categories, **smoothing)
        return model, model.predict(test)


@dataclass(frozen=True)
class SpamFilter:
    """A trained model and the stop words used to preprocess its input messages."""

    model: NaiveBayes
    stop_words: StopWords

    @classmethod
    def load(cls, store: TableStore) -> SpamFilter:
        """Load a saved filter from `store`."""
        return cls(NaiveBayes.load(store), store.properties["stop_words"])

    def save(self, store: TableStore) -> None:
        """Commit the filter to `store`, overwriting any existing one."""
        self.model.save(store, stop_words=sorted(self.stop_words))

    def classify(self, messages: DataFrame) -> DataFrame:
        """Return `(message_id, score_0, score_1, predicted_category)`. Message ids must be unique."""
        texts = messages.selectExpr(
            "message_id", f"{message_terms_sql(self.stop_words)} AS terms"
        )
        predictions = self.model.predict(texts)
        return predictions.selectExpr(
            "message_id", *SCORE_COLUMNS, "predicted_category"
        )


def assign_split(
    messages: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deduplicate messages and add a hash `bucket` (0 to 99) and a `split` (`train` or `test`)."""
    return (
        messages.distinct()
        .withColumn("bucket", F.expr(hash_bucket("message_id", 100, seed)))
        .withColumn(
            "split", F.expr(f"if(bucket < {int(train_percent)}, 'train', 'test')")
        )
    )


def assign_row_ids_by_time(messages: DataFrame) -> DataFrame:
    """Return `(message_id, row_id)`, numbered from 0 by `sent_at` (nulls last), then by id."""
    order_by = [F.asc_nulls_last("sent_at"), "message_id"]
    numbered = add_row_numbers(
        messages.select("message_id", "sent_at").distinct(), order_by, "row_id"
    )
    return numbered.drop("sent_at")
