"""Persisted mall and shopper aggregates that handle out-of-order and arbitrarily late sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import finite_or_null, sum_or_zero
from tillstream.operators.columns import filter_not_null
from tillstream.operators.messages import decode_shopping
from tillstream.operators.sales import line_total, sales
from tillstream.sinks.tables import KeyedTable, open_summing_table
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table, stream_table
from tillstream.sources.topics import open_shopping_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    SHOPPING_INTERVAL,
    start_foreach_batch,
)
from tillstream.workspace import resolve_output_dir

MALL_DAY_KEYS = ("shopping_mall", "invoice_date")
DAILY_MALL_SUMMARY_SCHEMA = (
    "shopping_mall string, invoice_date date, sale_count bigint, live_count bigint, "
    "units bigint, revenue double"
)

# Gender and age are stored with their invoice date so that older rows cannot overwrite them.
PROFILES_SCHEMA = (
    "customer_id string, gender struct<given_on: date, value: string>, "
    "age struct<given_on: date, value: int>, first_date date, last_date date, line_count bigint, "
    "revenue double"
)


def get_daily_mall_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily mall summary table. `live_count` counts sales from the message stream."""
    return open_summing_table(spark, path, DAILY_MALL_SUMMARY_SCHEMA, MALL_DAY_KEYS)


def _to_mall_summary_rows(lines_df: DataFrame, is_live: bool) -> DataFrame:
    return sales(lines_df, *MALL_DAY_KEYS).select(
        *MALL_DAY_KEYS,
        F.lit(1).alias("sale_count"),
        F.lit(int(is_live)).alias("live_count"),
        F.col("quantity").alias("units"),
        F.col("total").alias("revenue"),
    )


def start_daily_mall_summary(
    history_df: DataFrame,
    messages_df: DataFrame,
    summary_table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = SHOPPING_INTERVAL,
) -> StreamingQuery:
    """Backfill a new summary table from history, then merge each micro-batch by mall and date."""
    if not summary_table.log.live():
        summary_table.merge(
            _to_mall_summary_rows(history_df, is_live=False), Batch("history")
        )
    fields = (*MALL_DAY_KEYS, "quantity", "price")
    lines_df = decode_shopping(messages_df, *fields, strings_only=["shopping_mall"])
    updates_df = _to_mall_summary_rows(lines_df, is_live=True)
    return start_foreach_batch(
        updates_df, summary_table.merge, checkpoint_dir, trigger_interval
    )


def mall_daily_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge historical and live sales, and return daily mall totals with their merge action."""
    output_dir = resolve_output_dir(spark, output_dir)
    summary_table = get_daily_mall_summary_table(spark, f"{output_dir}/mall_days")
    history_df = read_table(spark, tables_dir, "shopping_history")
    messages_df = open_shopping_archive(spark, tables_dir).stream()
    start_daily_mall_summary(
        history_df,
        messages_df,
        summary_table,
        f"{output_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    merge_action = (
        F.when(F.col("live_count") == 0, "kept")
        .when(F.col("live_count") == F.col("sale_count"), "inserted")
        .otherwise("updated")
    )
    return (
        summary_table.read().withColumn("merge_action", merge_action).drop("live_count")
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("customer_id").agg(
        F.max("gender").alias("gender"),
        F.max("age").alias("age"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("line_count").alias("line_count"),
        sum_or_zero("revenue").alias("revenue"),
    )


def get_profiles_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current shopper profiles, keyed by `customer_id`."""
    return KeyedTable(spark, path, PROFILES_SCHEMA, ["customer_id"], _merge_profiles)


def _value_with_date(col_name: str) -> Column:
    dated_value = F.struct(
        F.col("invoice_date").alias("given_on"), F.col(col_name).alias("value")
    )
    return F.when(F.col(col_name).isNotNull(), dated_value).alias(col_name)


def start_profile_upserts(
    lines_df: DataFrame,
    profiles: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = SHOPPING_INTERVAL,
) -> StreamingQuery:
    """Upsert shopper profiles from a stream of invoice lines."""
    updates_df = filter_not_null(lines_df, "customer_id", "invoice_date").select(
        "customer_id",
        _value_with_date("gender"),
        _value_with_date("age"),
        F.col("invoice_date").alias("first_date"),
        F.col("invoice_date").alias("last_date"),
        F.lit(1).alias("line_count"),
        finite_or_null(line_total()).alias("revenue"),
    )
    return start_foreach_batch(
        updates_df, profiles.merge, checkpoint_dir, trigger_interval
    )


def shopper_profile_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one profile per shopper: latest gender and age, first and last visit, and revenue."""
    output_dir = resolve_output_dir(spark, output_dir)
    profiles = get_profiles_table(spark, f"{output_dir}/shopper_profiles")
    lines_df = stream_table(spark, tables_dir, "shopping_history")
    start_profile_upserts(
        lines_df, profiles, f"{output_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return profiles.read().withColumns(
        {"gender": F.col("gender.value"), "age": F.col("age.value")}
    )
