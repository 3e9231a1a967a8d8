"""Jobs that train, evaluate and apply the spam filter. Messages come from a table or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkweave.functions.sampling import DEFAULT_SEED, TRAIN_PERCENT
from inkweave.operators.classify import backtest, logistic
from inkweave.operators.classify.evaluation import accuracy_report
from inkweave.operators.classify.label_audit import build_review_queue
from inkweave.operators.classify.messages import MessageSet, SpamFilter, assign_split
from inkweave.plans.staging import stage, temporary_stages
from inkweave.sources import inputs
from inkweave.sources.store import TableStore
from inkweave.sources.tables import read_parquet


def evaluate_filter(
    spark: SparkSession,
    messages: str,
    output: str,
    stop_words: str | None = None,
    alpha: float = 1.0,
    denominator: str = "documents",
) -> DataFrame:
    """Train the spam filter on 70% of the labelled messages and evaluate it on the rest.

    Writes the `accuracy` and `classes` tables.
    """
    with temporary_stages(spark):
        parsed = inputs.read_messages(spark, messages)
        message_set = MessageSet.prepare(
            parsed.accepted, inputs.read_stop_words(spark, stop_words)
        )
        model, predictions = message_set.hold_out(alpha=alpha, denominator=denominator)
        tables = {
            "accuracy": accuracy_report(model, predictions),
            "classes": model.classes(),
            **inputs.build_quarantine_tables(messages=parsed),
        }
        return TableStore(spark, output).commit(tables).read("accuracy")


def evaluate_logistic_filter(
    spark: SparkSession, messages: str, output: str, stop_words: str | None = None
) -> DataFrame:
    """Train and save a logistic regression on 70% of the labelled messages, and score the rest.

    The output's `model` property holds the path of the saved MLlib pipeline.
    """
    store = TableStore(spark, output)
    with temporary_stages(spark):
        parsed = inputs.read_messages(spark, messages)
        message_set = MessageSet.prepare(
            parsed.accepted, inputs.read_stop_words(spark, stop_words)
        )
        train, test = message_set.split()
        model_path = store.new_attachment("model")
        held_out = logistic.predict(
            logistic.fit_text_classifier(train, model_path), test
        ).drop("terms")
        tables = {
            "held_out": held_out,
            **inputs.build_quarantine_tables(messages=parsed),
        }
        return store.commit(tables, model=model_path).read("held_out")


def train_filter(
    spark: SparkSession,
    messages: str,
    output: str,
    stop_words: str | None = None,
    alpha: float = 1.0,
    denominator: str = "documents",
) -> DataFrame:
    """Train the spam filter on all labelled messages and save it."""
    store = TableStore(spark, output)
    with temporary_stages(spark):
        stop_list = inputs.read_stop_words(spark, stop_words)
        parsed = inputs.read_messages(spark, messages)
        message_set = MessageSet.prepare(parsed.accepted, stop_list)
        SpamFilter(
            message_set.fit(alpha=alpha, denominator=denominator), stop_list
        ).save(store)
        inputs.commit_quarantine(store, messages=parsed)
    return SpamFilter.load(store).model.likelihoods()


def score_messages(
    spark: SparkSession, messages: str, model: str, output: str
) -> DataFrame:
    """Classify all unlabelled messages with a saved spam filter."""
    spam_filter = SpamFilter.load(TableStore(spark, model))
    with temporary_stages(spark):
        parsed = inputs.read_messages(spark, messages)
        unlabelled = parsed.accepted.filter("category IS NULL").select(
            "message_id", "message"
        )
        predictions = spam_filter.classify(unlabelled.distinct())
        tables = {
            "predictions": predictions,
            **inputs.build_quarantine_tables(messages=parsed),
        }
        return TableStore(spark, output).commit(tables).read("predictions")


def queue_doubtful_labels(
    spark: SparkSession, messages: str, output: str, stop_words: str | None = None
) -> DataFrame:
    """Build a review queue of messages whose label is inconsistent with the other messages."""
    with temporary_stages(spark):
        parsed = inputs.read_messages(spark, messages)
        message_set = MessageSet.prepare(
            parsed.accepted, inputs.read_stop_words(spark, stop_words)
        )
        tables = {
            "queue": build_review_queue(message_set),
            **inputs.build_quarantine_tables(messages=parsed),
        }
        return TableStore(spark, output).commit(tables).read("queue").orderBy("rank")


def replay_filter(
    spark: SparkSession,
    messages: str,
    output: str,
    stop_words: str | None = None,
    days: int = 1,
) -> DataFrame:
    """Backtest the spam filter on labelled messages, retraining each period on all earlier ones.

    Each period is `days` days long. `messages` must be a table, because the CSV files have no
    timestamps. Writes the `verdicts` and `periods` tables.
    """
    store = TableStore(spark, output)
    messages_df = read_parquet(spark, messages, "text_messages")
    with temporary_stages(spark):
        message_set = MessageSet.prepare(
            messages_df, inputs.read_stop_words(spark, stop_words)
        )
        examples = backtest.assign_periods(message_set, messages_df, days)
        predictions = store.draft("verdicts", backtest.run_backtest(examples))
        store.commit(
            {
                "verdicts": predictions,
                "periods": backtest.period_report(predictions.rows),
            }
        )
    return store.read("periods").orderBy("day")


def split_messages(
    spark: SparkSession,
    messages: str,
    output: str,
    percent: int = TRAIN_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deduplicate messages and split them into `train` and `test` tables by a hash of their id."""
    store = TableStore(spark, output)
    with temporary_stages(spark):
        parsed = inputs.read_messages(spark, messages)
        with_split = stage(assign_split(parsed.accepted, percent, seed))
        splits = {
            split: with_split.filter(f"split = '{split}'")
            for split in ("train", "test")
        }
        store.commit(splits | inputs.build_quarantine_tables(messages=parsed))
    return store.read("train").union(store.read("test"))
