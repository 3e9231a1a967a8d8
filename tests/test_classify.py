"""Tests for Naive Bayes and other classifiers on worked examples. Uses synthetic messages."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes as MllibNaiveBayes
from pyspark.ml.feature import CountVectorizer

from inkweave.jobs import spam as jobs
from inkweave.operators.classify import logistic
from inkweave.operators.classify.bayes import NaiveBayes
from inkweave.operators.classify.label_audit import compute_leave_one_out_margins
from inkweave.operators.classify.many_classes import MulticlassNaiveBayes
from inkweave.operators.classify.messages import MessageSet, SpamFilter
from inkweave.plans import joins
from inkweave.queries import messages as queries
from inkweave.queries import messages_sql
from inkweave.sources.store import TableStore
from tests.awkward import write_table
from tests.comparison import assert_matches_sql, sorted_rows

STOP_WORDS = ["you", "at", "now"]
TRAINING_MESSAGES = [
    (1, "ham", "See you at lunch"),
    (2, "ham", "Lunch meeting today"),
    (3, "ham", "Call mom today"),
    (4, "spam", "WIN cash, cash now 100!"),
    (5, "spam", "Call2win prize"),
    (6, "other", "cash"),
    (7, "ham", "you 123"),
]
UNSEEN_MESSAGES = [
    "cash prize",
    "lunch today zebra",
    "zebra",
    "call call call call",
    "lunch " * 600,
]
EXPECTED_PREDICTIONS = {
    "documents": [
        (-5.480639, -3.920322, "spam"),
        (-3.283414, -5.712081, "ham"),
        (-0.510826, -0.916291, "ham"),
        (-7.677864, -7.735283, "ham"),
        (-832.287442, -1439.653454, "ham"),
    ],
    "tokens": [
        (-6.177252, -4.540632, "spam"),
        (-3.980028, -6.332391, "ham"),
        (-0.510826, -0.916291, "ham"),
        (-9.071090, -8.975903, "spam"),
        (-1041.271459, -1625.746411, "ham"),
    ],
}


@pytest.fixture
def training(table):
    schema = "message_id bigint, category string, message string"
    return MessageSet.prepare(table(schema, *TRAINING_MESSAGES), STOP_WORDS)


@pytest.mark.parametrize("denominator", EXPECTED_PREDICTIONS)
def test_reloaded_filter_returns_expected_scores(
    spark, table, training, tmp_path, denominator
):
    SpamFilter(training.fit(denominator=denominator), STOP_WORDS).save(
        TableStore(spark, tmp_path)
    )
    unseen = table("message_id bigint, message string", *enumerate(UNSEEN_MESSAGES))
    scored = sorted_rows(SpamFilter.load(TableStore(spark, tmp_path)).classify(unseen))
    assert [
        (round(a, 6), round(b, 6), prediction) for _, a, b, prediction in scored
    ] == (EXPECTED_PREDICTIONS[denominator])


def test_token_likelihoods_match_mllib(training):
    examples = training.labelled()
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(examples)
    theta = MllibNaiveBayes().fit(vectorizer.transform(examples)).theta.toArray()
    for row in training.fit(denominator="tokens").likelihoods().collect():
        assert row.p == pytest.approx(
            np.exp(theta[row.label, vectorizer.vocabulary.index(row.term)])
        )


def test_scores_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 200)
    scores = queries.score_matrix(spark, data_dirs["awkward"])
    assert_matches_sql(scores, messages_sql.SCORE_MATRIX, data_dirs["awkward"])


def test_leave_one_out_margins_match_retraining(table):
    rng = Random(2)
    class_terms = {
        "ham": ["lunch", "soon", "call", "home"],
        "spam": ["cash", "prize", "call"],
    }
    categories = rng.choices(list(class_terms), [3, 1], k=30)
    texts = [
        [*rng.choices(class_terms[c], k=i % 4), "z" * (1 + i % 25)]
        for i, c in enumerate(categories)
    ]
    rows = [(i, c, " ".join(texts[i])) for i, c in enumerate(categories)]

    def score(held_out_id, category):
        train_docs = [
            (label, text.split()) for i, label, text in rows if i != held_out_id
        ]
        vocab = {term for _, terms in train_docs for term in terms}
        class_docs = [terms for label, terms in train_docs if label == category]
        counts = [
            sum(terms.count(t) for terms in class_docs)
            for t in texts[held_out_id]
            if t in vocab
        ]
        return np.log(
            [
                len(class_docs),
                *((n + 1) / (len(class_docs) + len(vocab)) for n in counts),
            ]
        ).sum()

    messages = table("message_id int, category string, message string", *rows)
    prepared = MessageSet.prepare(messages, [])
    margins = [row[2] for row in sorted_rows(compute_leave_one_out_margins(prepared))]
    signs = [1 if category == "ham" else -1 for category in categories]
    expected = [
        sign * (score(i, "spam") - score(i, "ham")) for i, sign in enumerate(signs)
    ]
    assert margins == pytest.approx(expected)


def test_tie_break_selects_first_or_last_class(table):
    model = NaiveBayes.fit(
        table("label int, terms array<string>", (0, ["a"]), (1, ["b"])), "xy"
    )
    unknown = table("id int, terms array<string>", (1, ["z"]))
    assert model.predict(unknown, ties="first").first().predicted_category == "x"
    assert model.predict(unknown, ties="last").first().predicted_category == "y"


def test_rejects_zero_smoothing_alpha(training):
    with pytest.raises(ValueError, match="alpha"):
        training.fit(alpha=0)


@pytest.mark.parametrize(
    "name",
    ["score_matrix", "threshold_curve", "indicative_terms", "cross_validate_smoothing"],
)
def test_handles_label_without_training_messages(spark, tmp_path, name):
    texts = [("ham", f"lunch {'x' * n}") for n in range(12)] + [
        ("spam", "100"),
        (None, "lunch"),
    ]
    rows = [(n, *text, None, None, None) for n, text in enumerate(texts)]
    write_table(tmp_path / "text_messages.parquet", "text_messages", rows)
    write_table(tmp_path / "stop_words.parquet", "stop_words", [])
    result = getattr(queries, name)(spark, str(tmp_path))
    assert_matches_sql(result, getattr(messages_sql, name.upper()), tmp_path)


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_regression_on_a_single_class(table, tmp_path, label):
    examples = table("label int, terms array<string>", (label, ["a"]), (label, ["b"]))
    model = logistic.fit_text_classifier(examples, str(tmp_path / "model"))
    assert {row.prediction for row in logistic.predict(model, examples).collect()} == {
        label
    }


def test_csv_evaluation_reports_classes_and_rejected_rows(spark, tmp_path):
    records = (
        ["ham,lunch today"] * 30 + ['spam,"win, win cash"'] * 10 + ["spam,too,many"]
    )
    (tmp_path / "messages.csv").write_text("\n".join(["Category,Message", *records]))
    output = str(tmp_path / "out")
    report = jobs.evaluate_filter(spark, str(tmp_path / "messages.csv"), output).first()
    assert (report.n_train + report.n_test, report.n_terms, report.accuracy) == (
        40,
        4,
        1.0,
    )
    store = TableStore(spark, output)
    classes = sorted(store.read("classes").collect())
    assert [row.category for row in classes] == ["ham", "spam"]
    assert [row.prior for row in classes] == [
        row.n_docs / report.n_train for row in classes
    ]
    assert store.read("rejected_messages").first().line_no == 41


def test_multiclass_model_handles_1500_classes(spark):
    movies = spark.range(3000).selectExpr(
        "id",
        "string(id % 1500) AS genre",
        "array('film', 'word' || id % 1500, 'new') AS terms",
    )
    model = MulticlassNaiveBayes.fit(
        movies.selectExpr("genre", "slice(terms, 1, 2) AS terms"), "genre"
    )
    predictions = sorted_rows(model.predict(movies.filter("id % 29 = 0")))
    assert len(predictions) == 104 and all(row[1] == row[2] for row in predictions)
    assert predictions[0][3] == pytest.approx(
        np.log(1 / 1500) + 2 * np.log(3 / (4 + 1501))
    )


def test_class_with_no_matching_terms_can_be_predicted(table):
    rows = ("long", ["a"] + ["b"] * 99), ("short", ["c"])
    examples = table("genre string, terms array<string>", *rows)
    texts = table(
        "id int, terms array<string>", (1, ["a"]), (2, ["b"]), (3, ["new"]), (4, [])
    )
    predictions = (
        MulticlassNaiveBayes.fit(examples, "genre")
        .predict(texts)
        .select("id", "predicted")
    )
    assert sorted_rows(predictions) == [
        (1, "short"),
        (2, "long"),
        (3, "long"),
        (4, "long"),
    ]
