"""Reconstruct sales metrics from a legacy deployment's log of running totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import parse_iso_date
from tillstream.operators.accounts import SOURCE_STATE_KEYS
from tillstream.operators.columns import filter_not_null
from tillstream.operators.totals_log import (
    get_closing_totals,
    get_latest_versions,
    deduplicate_totals_with_runs,
)
from tillstream.sinks.tables import publish
from tillstream.sources.tables import read_table
from tillstream.workspace import resolve_output_dir


def totals_log_current(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the latest total for each source and state as a compacted table."""
    latest_totals = get_latest_versions(
        read_table(spark, tables, "totals_log"), "total_sum_amount"
    )
    return publish(latest_totals, f"{resolve_output_dir(spark, output)}/current_totals")


def totals_log_restart_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Compute all-time totals from running totals that reset to zero on each writer restart."""
    run_totals = get_closing_totals(
        deduplicate_totals_with_runs(read_table(spark, tables, "totals_log"))
    )
    return run_totals.groupBy(*SOURCE_STATE_KEYS).agg(
        F.count("*").alias("run_count"),
        F.max_by("closing_total", "run").alias("latest_total"),
        F.sum("closing_total").alias("all_time_total"),
    )


def totals_log_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Derive daily sales from running totals, accounting for restarts and retried batches."""
    totals = deduplicate_totals_with_runs(read_table(spark, tables, "totals_log"))
    dated_totals = totals.withColumn(
        "log_date", parse_iso_date(F.substring("processed_at", 1, 10))
    )
    daily_totals = get_closing_totals(
        filter_not_null(dated_totals, "log_date"), "log_date"
    )
    run_window = Window.partitionBy(*SOURCE_STATE_KEYS, "run").orderBy("log_date")
    delta = F.col("closing_total") - F.lag("closing_total", default=0.0).over(
        run_window
    )
    return (
        daily_totals.withColumn("increase", delta)
        .groupBy(*SOURCE_STATE_KEYS, "log_date")
        .agg(F.round(F.sum("increase"), 2).alias("sales_amount"))
    )
