"""Shared model utilities for time-based holdout splits, model versioning and metric reporting."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.reporting import preview
from tillstream.sinks.tables import publish
from tillstream.sinks.versions import Batch, VersionLog


def last_training_day(df: DataFrame, date_col: str, holdout_days: int) -> date:
    """Return the day before the holdout period, which ends on the latest date in `date_col`."""
    max_date = df.agg(F.max(date_col).cast("date")).first()[0] or date.today()
    return max_date - timedelta(days=holdout_days)


def save_model(
    spark: SparkSession, model_dir: str, save_fn: Callable[[str], object]
) -> None:
    """Save a new model version in `model_dir`. Earlier versions are retained for rollback."""
    VersionLog(spark, model_dir).add(Batch(), save_fn, since=0)


def latest_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest version that `save_model` wrote to `model_dir`."""
    versions = VersionLog(spark, model_dir).live()
    if not versions:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return versions[-1].path


def report_quality(title: str, metrics: DataFrame, output_dir: str) -> None:
    """Publish a model's holdout metrics as the `quality` table under `output_dir` and log them."""
    preview(title, publish(metrics, f"{output_dir}/quality"))
