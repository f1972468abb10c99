"""Repeat purchase prediction over 90 days: logistic regression on order recency and frequency."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.models.holdout import (
    last_training_day,
    latest_model_path,
    report_quality,
    save_model,
)
from tillstream.operators.columns import filter_not_null
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed, resolve_output_dir

RETURN_WINDOW_DAYS = 90

_ROC_STEPS = 10_000


def order_days(orders: DataFrame) -> DataFrame:
    """Return the distinct order dates of each customer."""
    valid_orders = filter_not_null(orders, "customer_id", "created_at")
    return valid_orders.select(
        "customer_id", F.col("created_at").cast("date").alias("day")
    ).distinct()


def _build_features(days_ago: Column) -> list[Column]:
    """Build recency, tenure, frequency and missed-order features from past order dates' ages."""
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    frequency = F.count(days_ago)
    missed_orders = recency * frequency / (tenure - recency + RETURN_WINDOW_DAYS)
    recent_counts = [
        F.count_if(days_ago < lookback)
        for lookback in (RETURN_WINDOW_DAYS, 2 * RETURN_WINDOW_DAYS)
    ]
    return [
        F.log1p(value)
        for value in (recency, tenure, frequency, missed_orders, *recent_counts)
    ]


def build_customer_features(order_dates: DataFrame, as_of_date: date) -> DataFrame:
    """Build point-in-time `features` and the `returned` label for customers seen by a date."""
    days_ago = F.datediff(F.lit(as_of_date), "day")
    past_order_age = F.when(days_ago >= 0, days_ago)
    customers = order_dates.groupBy("customer_id").agg(
        F.count(past_order_age).alias("order_days"),
        F.bool_or(days_ago.between(-RETURN_WINDOW_DAYS, -1)).alias("returned"),
        F.array(*_build_features(past_order_age)).alias("features"),
    )
    return customers.filter(F.col("order_days") > 0)


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    return customers.withColumn("features", array_to_vector("features"))


def fit_return_model(
    order_dates: DataFrame, cutoff_date: date
) -> LogisticRegressionModel:
    """Fit on labels from the 90 days up to `cutoff_date` and features from before that window."""
    samples = build_customer_features(
        order_dates, cutoff_date - timedelta(days=RETURN_WINDOW_DAYS)
    )
    samples = samples.select(
        "features", F.col("returned").cast("bigint").alias("label")
    )
    # Add a weak prior for both classes, so a history too short to train on predicts 0.5.
    zero_features = F.lit([0.0] * len(_build_features(F.lit(0))))
    prior = order_dates.sparkSession.range(2, numPartitions=1).select(
        zero_features, "id", F.lit(0.01)
    )
    train_df = checkpointed(samples.withColumn("weight", F.lit(1.0)).union(prior))
    regression = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
    return regression.fit(_with_feature_vector(train_df))


def load_return_model(spark: SparkSession, model_dir: str) -> LogisticRegressionModel:
    """Load the latest saved return model."""
    return LogisticRegressionModel.load(latest_model_path(spark, model_dir))


def predict_return(model: LogisticRegressionModel, customers: DataFrame) -> DataFrame:
    """Predict `return_probability` for the output of `build_customer_features`."""
    probability = vector_to_array("probability")[1].alias("return_probability")
    scored = model.transform(_with_feature_vector(customers))
    return scored.select("customer_id", "order_days", "returned", probability)


def _evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC over fixed bins, and Brier scores for the model and a constant baseline."""
    probability = F.col("return_probability")
    bins = scored.groupBy(F.floor(probability * _ROC_STEPS).alias("step")).agg(
        F.count_if("returned").alias("back"),
        F.count_if(~F.col("returned")).cast("double").alias("gone"),
        F.sum((probability - F.col("returned").cast("int")) ** 2).alias("error"),
    )
    negatives_below = F.sum("gone").over(Window.orderBy("step")) - F.col("gone") / 2
    positives = F.sum("back")
    negatives = F.sum("gone")
    return bins.withColumn("beaten", negatives_below).agg(
        F.try_divide(
            F.sum(F.col("back") * F.col("beaten")), positives * negatives
        ).alias("area_under_roc"),
        (F.sum("error") / (positives + negatives)).alias("model_squared_error"),
        (positives * negatives / (positives + negatives) ** 2).alias(
            "constant_squared_error"
        ),
    )


def customer_return_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict from earlier orders who returns in the last 90 days, alongside the actual outcome."""
    output = resolve_output_dir(spark, output)
    order_dates = checkpointed(order_days(read_table(spark, tables, "order_history")))
    cutoff_date = last_training_day(order_dates, "day", RETURN_WINDOW_DAYS)
    model = fit_return_model(order_dates, cutoff_date)
    save_model(spark, f"{output}/model", model.save)
    scored = checkpointed(
        predict_return(model, build_customer_features(order_dates, cutoff_date))
    )
    report_quality("Return model", _evaluate_predictions(scored), output)
    return scored
