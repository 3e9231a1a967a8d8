"""Queries for the spam filter, from tokenisation to prediction, and other text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkweave.functions.text import tokenise_message
from inkweave.jobs import spam as jobs
from inkweave.operators.classify import evaluation, genres, messages, senders
from inkweave.operators.classify.bayes import NaiveBayes
from inkweave.operators.classify.messages import SCORE_COLUMNS, MessageSet
from inkweave.operators.classify.self_training import score_with_self_training
from inkweave.operators.graph.links import directed_links
from inkweave.operators.search import catalog
from inkweave.plans.joins import lookup
from inkweave.plans.staging import new_shared_path
from inkweave.sources.tables import load_stop_words, load_table, table_path


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = load_table(spark, data_dir, "text_messages")
    return messages_df.selectExpr(
        "message_id", "coalesce(message, '') AS message"
    ).distinct()


def _prepare_message_set(spark: SparkSession, data_dir: str) -> MessageSet:
    messages_df = load_table(spark, data_dir, "text_messages")
    return MessageSet.prepare(messages_df, load_stop_words(spark, data_dir))


def _fit_training_model(spark: SparkSession, data_dir: str) -> NaiveBayes:
    message_set = _prepare_message_set(spark, data_dir)
    return NaiveBayes.fit(message_set.split()[0], message_set.categories)


def _predict_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare_message_set(spark, data_dir).hold_out()[1]


def _build_postings(examples: DataFrame) -> DataFrame:
    occurrences = examples.selectExpr("message_id", "explode(terms) AS term")
    return occurrences.groupBy("term", "message_id").agg(F.expr("count(*) AS tf"))


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam filter on 70% of the labelled messages and report accuracy on the rest."""
    return jobs.evaluate_filter(
        spark,
        messages=table_path(data_dir, "text_messages"),
        output=new_shared_path(spark, "accuracy"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def train_spam_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam filter on all labelled messages and return its saved likelihoods and priors."""
    return jobs.train_filter(
        spark,
        messages=table_path(data_dir, "text_messages"),
        output=new_shared_path(spark, "spam-filter"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def score_unlabelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a spam filter, then use it to score and classify unlabelled messages."""
    messages_path = table_path(data_dir, "text_messages")
    model_path = new_shared_path(spark, "spam-filter")
    jobs.train_filter(
        spark, messages_path, model_path, table_path(data_dir, "stop_words")
    )
    return jobs.score_messages(
        spark, messages_path, model_path, new_shared_path(spark, "predictions")
    )


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely mislabelled messages by leave-one-out score margin, largest first."""
    return jobs.queue_doubtful_labels(
        spark,
        messages=table_path(data_dir, "text_messages"),
        output=new_shared_path(spark, "doubtful-labels"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def backtest_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining and report each day's errors and out-of-vocabulary rate."""
    return jobs.replay_filter(
        spark,
        messages=table_path(data_dir, "text_messages"),
        output=new_shared_path(spark, "backtest"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 70/30 train/test split and read back each message's assignment."""
    messages_path = table_path(data_dir, "text_messages")
    output_path = new_shared_path(spark, "split")
    return jobs.split_messages(spark, messages_path, output_path).select(
        "message_id", "bucket", "split"
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs to all messages, ordered by send time."""
    return messages.assign_row_ids_by_time(load_table(spark, data_dir, "text_messages"))


def regex_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into lower-case tokens."""
    tokens_sql = tokenise_message("message")
    return _texts(spark, data_dir).selectExpr("message_id", f"{tokens_sql} AS tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's terms, i.e. its tokens with stop words removed."""
    terms_sql = messages.message_terms_sql(load_stop_words(spark, data_dir))
    return _texts(spark, data_dir).selectExpr("message_id", f"{terms_sql} AS terms")


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's terms, dropping messages that have none."""
    return remove_stop_words(spark, data_dir).filter("size(terms) > 0")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per category and assign label indices by descending frequency."""
    return messages.index_labels(load_table(spark, data_dir, "text_messages"))


def keep_top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the labelled messages to the two most frequent categories."""
    messages_df = load_table(spark, data_dir, "text_messages")
    return (
        messages_df.filter(messages.IS_LABELLED)
        .filter(
            F.col("category").isin(messages.most_frequent_categories(messages_df, 2))
        )
        .select("message_id", "category", "message")
        .distinct()
    )


def prepare_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the labelled messages to label indices and term arrays."""
    return _prepare_message_set(spark, data_dir).labelled()


def explode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the labelled messages into one row per term occurrence."""
    examples = prepare_messages(spark, data_dir)
    return examples.selectExpr(
        "message_id", "label", "posexplode(terms) AS (pos, term)"
    )


def message_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the labelled messages, with term frequencies."""
    return _build_postings(prepare_messages(spark, data_dir))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, token count and prior of each class in the training set."""
    return _fit_training_model(spark, data_dir).classes().filter("n_docs > 0")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct training terms, with the vocabulary size on each row."""
    model = _fit_training_model(spark, data_dir)
    return model.counts.selectExpr("term", f"{model.n_terms}L AS n_terms")


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per class in the training set."""
    likelihoods = _fit_training_model(spark, data_dir).likelihoods()
    return likelihoods.filter("n > 0").select("label", "term", "n")


def smoothed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply add-one (Laplace) smoothing to the per-class training term counts to avoid zeros."""
    likelihoods = _fit_training_model(spark, data_dir).likelihoods()
    return likelihoods.selectExpr("label", "term", "n + 1 AS smoothed")


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likelihood of each training term in each class."""
    return (
        _fit_training_model(spark, data_dir).likelihoods().select("label", "term", "p")
    )


def token_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain held-out predictions with the per-class likelihood of each in-vocabulary term."""
    message_set = _prepare_message_set(spark, data_dir)
    train_df, test_df = message_set.split()
    likelihoods = NaiveBayes.fit(train_df, message_set.categories).likelihoods()
    test_likelihoods = lookup(_build_postings(test_df), likelihoods, "term")
    return test_likelihoods.select("message_id", "term", "label", "tf", "p")


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out message's log score for each class in the training set."""
    predictions = _predict_held_out(spark, data_dir)
    return predictions.selectExpr(
        "message_id", "posexplode(scores) AS (label, score)"
    ).dropna()


def prior_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out messages with no in-vocabulary terms, which fall back to the priors."""
    message_set = _prepare_message_set(spark, data_dir)
    train_df, test_df = message_set.split()
    model = NaiveBayes.fit(train_df, message_set.categories)
    in_vocab_postings = lookup(_build_postings(test_df), model.counts, "term", "semi")
    fallback_predictions = model.predict(
        test_df.join(in_vocab_postings, "message_id", "anti")
    )
    return fallback_predictions.selectExpr(
        "message_id", "label", *SCORE_COLUMNS, "prediction"
    )


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both class scores and the prediction for each held-out message."""
    predictions = _predict_held_out(spark, data_dir)
    return predictions.selectExpr("message_id", "label", *SCORE_COLUMNS, "prediction")


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and predicted labels of each held-out message."""
    return _predict_held_out(spark, data_dir).select(
        "message_id", "label", "prediction"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out accuracy for the two likelihood denominators, reusing the same counts."""
    message_set = _prepare_message_set(spark, data_dir)
    train_df, test_df = message_set.split()
    return evaluation.compare_denominators(
        NaiveBayes.fit(train_df, message_set.categories), test_df
    )


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class confusion counts, precision and recall on the held-out messages."""
    return evaluation.class_report(_predict_held_out(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spam filter's confusion matrix at each decision threshold."""
    return evaluation.threshold_curve(*_prepare_message_set(spark, data_dir).hold_out())


def cross_validate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on four smoothing values and both likelihood denominators."""
    return evaluation.cross_validate(prepare_messages(spark, data_dir))


def indicative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 terms per class by log-likelihood ratio."""
    return evaluation.indicative_terms(_prepare_message_set(spark, data_dir).fit())


def self_trained_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled messages with a spam filter that was also self-trained on them."""
    return score_with_self_training(_prepare_message_set(spark, data_dir)).selectExpr(
        "message_id", *SCORE_COLUMNS
    )


def learn_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out spam probabilities with a saved logistic regression model.

    Provides a point of comparison for the Naive Bayes filter.
    """
    return jobs.evaluate_logistic_filter(
        spark,
        messages=table_path(data_dir, "text_messages"),
        output=new_shared_path(spark, "logistic-filter"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def spam_sender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's spam, and their messages to users who do not list them as a friend."""
    message_set = _prepare_message_set(spark, data_dir)
    return senders.sender_report(
        load_table(spark, data_dir, "text_messages"),
        message_set.fit().predict(message_set.unlabelled()),
        directed_links(load_table(spark, data_dir, "friend_lists")),
    )


def classify_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genres of held-out movies from their plots with multiclass Naive Bayes."""
    return genres.predict_held_out_genres(
        catalog.build_plot_documents(load_table(spark, data_dir, "plot_summaries")),
        catalog.deduplicate_metadata(
            load_table(spark, data_dir, "movie_metadata"), "genre"
        ),
        load_stop_words(spark, data_dir),
    ).withColumnRenamed("doc_id", "movie_id")
