"""Scaling tests for multiclass prediction. Uses synthetic texts."""

from inkweave.operators.classify.many_classes import MulticlassNaiveBayes
from tests.comparison import sorted_rows
from tests.scaling.helpers import generate_texts, shuffling_at_most


def test_predict_does_not_shuffle_a_row_per_text_class_pair(
    spark, table, as_on_a_cluster
):
    texts = enumerate(generate_texts(4000, 3, 10))
    rows = [(n, f"c{n % 40}", [f"mark{n % 40}", *text.split()]) for n, text in texts]
    examples = table("id int, kind string, terms array<string>", *rows)
    model = MulticlassNaiveBayes.fit(examples, "kind")
    with shuffling_at_most(spark, 2500):
        predicted = sorted_rows(model.predict(examples.drop("kind")).drop("score"))
    assert predicted == [row[:2] for row in rows]
