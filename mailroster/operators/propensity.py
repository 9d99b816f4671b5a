"""Train and apply propensity models for binary outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from mailroster.session import materialize


def fit_propensity_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from non-null numeric ``feature_cols``.

    One all-zero example is added per class, as in Laplace smoothing, so a model can still be fitted
    for a new shop with no training data or only one observed class.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *("0" for _ in feature_cols), "id"
    )
    labelled = materialize(
        train_df.selectExpr(*feature_cols, f"double({label_col}) AS label").union(prior)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4)]
    ).fit(labelled)


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the probability of the positive class. ``df`` must contain the model's feature columns."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
