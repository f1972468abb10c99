"""Payment method prediction: multinomial logistic regression on shopper and purchase features."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import finite_or_null
from tillstream.models.holdout import (
    last_training_day,
    latest_model_path,
    report_quality,
    save_model,
)
from tillstream.operators.sales import MAX_AGE, line_total
from tillstream.schemas import PAYMENT_METHODS
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed, resolve_output_dir

HELD_OUT_DAYS = 90
METHODS = list(PAYMENT_METHODS.values())
PROBABILITY_COLUMNS = [f"p_{name}" for name in PAYMENT_METHODS]

_CATEGORICAL_FEATURES = ["gender", "category", "shopping_mall"]
_NUMERIC_FEATURES = ["age_level", "amount_level"]
_NUM_HASHED_FEATURES = 2**12


def _with_binned_features(lines: DataFrame) -> DataFrame:
    """Bin age and amount, centring each on a typical value that is also imputed when missing."""
    age_bin = F.when(F.col("age").between(0, MAX_AGE), F.rint((F.col("age") - 40) / 5))
    amount_bin = F.rint(2 * F.log(F.abs(finite_or_null(line_total())) / 250))
    return lines.withColumns(
        {"age_level": F.zeroifnull(age_bin), "amount_level": F.zeroifnull(amount_bin)}
    )


def aggregate_weighted_samples(labelled: DataFrame, *keys: Column) -> DataFrame:
    """Group invoice lines by features, `label` and keys, with the row count as `weight`.

    Every line must be paid with one of `METHODS`. Training and evaluation run on these weighted
    samples, so their cost does not grow with the number of sales.
    """
    label = (F.array_position(F.lit(METHODS), F.col("payment_method")) - 1).cast("int")
    grouped = _with_binned_features(labelled).groupBy(
        *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES, label.alias("label"), *keys
    )
    return grouped.agg(F.count("*").alias("weight"))


def fit_payment_model(samples: DataFrame) -> PipelineModel:
    """Fit the payment model on the output of `aggregate_weighted_samples`."""
    # Add-one smoothing: a method missing from the training data keeps a non-zero probability.
    prior = samples.sparkSession.range(len(METHODS), numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.01, tol=1e-4
    )
    train_df = samples.unionByName(prior, allowMissingColumns=True)
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def load_payment_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest saved payment model."""
    return PipelineModel.load(latest_model_path(spark, model_dir))


def predict_payment(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add the probability of each method, and the most likely one as `predicted_method`."""
    scored = model.transform(_with_binned_features(lines)).withColumn(
        "p", vector_to_array("probability")
    )
    predicted_index = F.array_position("p", F.array_max("p")) - 1
    return scored.select(
        *lines.columns,
        *(
            F.col("p")[index].alias(name)
            for index, name in enumerate(PROBABILITY_COLUMNS)
        ),
        F.lit(METHODS)[predicted_index].alias("predicted_method"),
    )


def _compute_log_losses(
    model: PipelineModel, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    class_counts = np.ones(len(METHODS))
    for label, count in train_df.groupBy("label").sum("weight").collect():
        class_counts[label] += count

    def weighted_log_loss(probabilities: Column) -> Column:
        return F.sum(-F.log(F.get(probabilities, "label")) * F.col("weight")) / F.sum(
            "weight"
        )

    return model.transform(holdout_df).agg(
        F.sum("weight").alias("held_out_rows"),
        weighted_log_loss(vector_to_array("probability")).alias("model_log_loss"),
        weighted_log_loss(F.lit(class_counts / class_counts.sum())).alias(
            "baseline_log_loss"
        ),
    )


def payment_method_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the payment method for the last 90 days of sales and for lines where it is null."""
    output = resolve_output_dir(spark, output)
    lines = read_table(spark, tables, "shopping_history")
    is_labelled = (
        F.col("payment_method").isin(METHODS) & F.col("invoice_date").isNotNull()
    )
    labelled = lines.filter(is_labelled)
    cutoff_date = last_training_day(labelled, "invoice_date", HELD_OUT_DAYS)
    is_held_out = is_labelled & (F.col("invoice_date") > cutoff_date)

    samples = checkpointed(
        aggregate_weighted_samples(labelled, is_held_out.alias("is_held_out"))
    )
    train_df = samples.filter(~F.col("is_held_out"))
    holdout_df = samples.filter("is_held_out")
    model = fit_payment_model(train_df)
    save_model(spark, f"{output}/model", model.save)
    report_quality(
        "Payment model", _compute_log_losses(model, train_df, holdout_df), output
    )
    return predict_payment(
        model, lines.filter(is_held_out | F.col("payment_method").isNull())
    )
