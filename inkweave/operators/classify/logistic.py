"""Binary logistic regression on rows with a `label` of 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

NUM_HASHED_FEATURES = 2**16


def fit(
    examples: DataFrame,
    feature_stages: Sequence[Transformer],
    folder: str,
    **lr_params: float | bool,
) -> PipelineModel:
    """Fit on the `features` column produced by `feature_stages` and save the model to a new folder.

    `lr_params` are passed to Spark's `LogisticRegression`. With no examples, the model predicts a
    probability of 0.5. The model is reloaded from `folder` because a freshly fitted one references
    the session through its training summary, and a session with observed metrics cannot be
    serialised to tasks.
    """
    if examples.isEmpty():
        stages = [
            SQLTransformer(statement="SELECT *, 0.5D AS probability FROM __THIS__")
        ]
    else:
        regression = LogisticRegression(
            family="binomial",
            probabilityCol="class_probabilities",
            predictionCol="likelier_class",
            **lr_params,
        )
        stages = [*feature_stages, regression]
    Pipeline(stages=stages).fit(examples).save(folder)
    return PipelineModel.load(folder)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the `probability` of label 1 and a binary `prediction` (1 if it is at least 0.5)."""
    scored = model.transform(df)
    if "probability" not in scored.columns:
        scored = scored.withColumn(
            "probability", vector_to_array("class_probabilities")[1]
        )
    return scored.selectExpr(
        *df.columns, "probability", "int(probability >= 0.5) AS prediction"
    )


def fit_text_classifier(examples: DataFrame, folder: str) -> PipelineModel:
    """Fit a text classifier on fixed-size, binary hashed features of each example's `terms`."""
    feature_stages = [
        HashingTF(
            inputCol="terms",
            outputCol="present",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
    ]
    return fit(
        examples,
        feature_stages,
        folder,
        regParam=1e-4,
        maxIter=30,
        standardization=False,
    )
