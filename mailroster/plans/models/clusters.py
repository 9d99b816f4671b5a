"""Buyer segmentation with k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mailroster.config import DEMO, SyncConfig
from mailroster.operators.rfm import purchase_metrics
from mailroster.session import materialize, run_concurrently
from mailroster.sources.models import save_model
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder

_LOG_FEATURES = {
    "log_recency": "log1p(recency_days)",
    "log_frequency": "log1p(frequency)",
    "log_spend": "log1p(greatest(spend, 0))",
}
_KMEANS_RESTARTS = 4


def fit_segment_model(metrics: DataFrame, num_segments: int) -> PipelineModel:
    """Fit a scaling and k-means pipeline that assigns a ``segment`` to each row of ``purchase_metrics``.

    K-means is trained on the distinct feature vectors, each weighted by its number of buyers.
    """
    log_exprs = ", ".join(f"{expr} AS {name}" for name, expr in _LOG_FEATURES.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(inputCols=list(_LOG_FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="point", withMean=True),
    ]
    preprocessor = Pipeline(stages=stages).fit(metrics)
    weighted_metrics = metrics.groupBy("recency_days", "frequency", "spend").agg(
        F.expr("count(*) AS buyers")
    )
    points = materialize(
        preprocessor.transform(weighted_metrics).select("point", "buyers")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # Only the row solver supports fewer points than clusters.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=1e-4,
            weightCol="buyers",
            solver="row",
        )
        return kmeans.setFeaturesCol("point").setPredictionCol("segment").fit(points)

    best_model = min(
        run_concurrently(metrics.sparkSession, fit_kmeans, range(_KMEANS_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return PipelineModel([*preprocessor.stages, best_model])


def cluster_buyers(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend to produce candidate mailing groups.

    The fitted scaling and k-means pipeline is saved as ``segment_model``.
    """
    shop = read_shop(spark, data_dir)
    metrics = materialize(
        purchase_metrics(
            shop.orders, shop.lines, config.canceled_status, config.run_date
        )
    )
    if metrics.isEmpty():
        return metrics.withColumn("segment", lit(0))
    model = fit_segment_model(metrics, segments)
    save_model(OutputFolder(spark, out_dir), "segment_model", model)
    return model.transform(metrics).select(*metrics.columns, "segment")
