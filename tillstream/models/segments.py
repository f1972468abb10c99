"""Shopper segmentation: k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models.holdout import latest_model_path, save_model
from tillstream.operators.shoppers import compute_shopper_rfm
from tillstream.sources.tables import read_table
from tillstream.workspace import resolve_output_dir

NUM_SEGMENTS = 5
FEATURES = ("recency_days", "visit_days", "revenue")

_SEED = 1


def _with_feature_vector(shoppers: DataFrame) -> DataFrame:
    # Log-transform so that a few high-spending outliers do not form their own clusters.
    log_features = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in FEATURES]
    return shoppers.withColumn("point", array_to_vector(F.array(*log_features)))


def fit_segment_model(shoppers: DataFrame) -> PipelineModel:
    """Fit the scaler and k-means on the output of `compute_shopper_rfm`."""
    scaler = StandardScaler(inputCol="point", outputCol="scaled", withMean=True)
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="segment",
        k=NUM_SEGMENTS,
        tol=0.01,
        seed=_SEED,
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(shoppers))


def load_segment_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest saved segment model."""
    return PipelineModel.load(latest_model_path(spark, model_dir))


def assign_segments(model: PipelineModel, shoppers: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centroid, including for shoppers unseen in training."""
    return model.transform(_with_feature_vector(shoppers)).select(
        *shoppers.columns, "segment"
    )


def shopper_segments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save a five-segment model, then assign every shopper to a segment."""
    shoppers = compute_shopper_rfm(read_table(spark, tables, "shopping_history"))
    if shoppers.isEmpty():
        return shoppers.withColumn("segment", F.lit(0))
    model = fit_segment_model(shoppers)
    save_model(spark, f"{resolve_output_dir(spark, output)}/model", model.save)
    return assign_segments(model, shoppers)
