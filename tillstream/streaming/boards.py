"""Hourly streaming aggregates for live dashboards.

The aggregations deliberately have no watermark, so late messages still count toward their hour.
State is one small row per hour and mall, so it grows with time rather than with message volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import HOUR, floor_time
from tillstream.operators.columns import filter_not_null
from tillstream.operators.messages import decode_shopping, decode_typed_orders
from tillstream.operators.sales import get_live_sales, summarize_sales
from tillstream.sinks.tables import KeyedTable
from tillstream.sources.topics import open_orders_archive, open_shopping_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    SHOPPING_INTERVAL,
    start_aggregate_updates,
)
from tillstream.workspace import resolve_output_dir

HOURLY_SCHEMA = (
    "shopping_mall string, hour_start timestamp_ntz, sale_count bigint, units bigint, "
    "revenue double"
)
CHANNELS_SCHEMA = (
    "hour_start timestamp_ntz, mall_sales bigint, mall_revenue double, online_orders bigint, "
    "online_revenue double"
)


def _send_hour() -> Column:
    return floor_time(F.col("msg_ts"), HOUR).alias("hour_start")


def open_hourly_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of sales per mall and hour."""
    return KeyedTable(spark, path, HOURLY_SCHEMA, ["shopping_mall", "hour_start"])


def open_channel_comparison_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table comparing mall sales and online orders per hour."""
    return KeyedTable(spark, path, CHANNELS_SCHEMA, ["hour_start"])


def start_hourly_revenue(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = SHOPPING_INTERVAL,
) -> StreamingQuery:
    """Upsert the hourly totals updated by each batch of shopping messages into the table."""
    sales = get_live_sales(
        decode_shopping(messages, "shopping_mall", "quantity", "price")
    )
    hourly_totals = summarize_sales(sales, "shopping_mall", _send_hour())
    return start_aggregate_updates(hourly_totals, table.merge, checkpoint, interval)


def start_channel_comparison(
    shopping_messages: DataFrame,
    order_messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = SHOPPING_INTERVAL,
) -> StreamingQuery:
    """Upsert hourly totals for both channels into one table.

    Using a union avoids join state, and neither stream has to wait for the other.
    """
    sales = get_live_sales(decode_shopping(shopping_messages, "quantity", "price"))
    orders = filter_not_null(decode_typed_orders(order_messages, "total"), "total")
    amounts = sales.select(_send_hour(), F.col("total").alias("mall")).unionByName(
        orders.select(_send_hour(), F.col("total").alias("online")),
        allowMissingColumns=True,
    )
    hourly_totals = amounts.groupBy("hour_start").agg(
        F.count("mall").alias("mall_sales"),
        sum_or_zero("mall").alias("mall_revenue"),
        F.count("online").alias("online_orders"),
        sum_or_zero("online").alias("online_revenue"),
    )
    return start_aggregate_updates(hourly_totals, table.merge, checkpoint, interval)


def shopping_stream_hourly_revenue(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the hourly revenue stream and return sales per mall and hour of send time."""
    output = resolve_output_dir(spark, output)
    table = open_hourly_revenue_table(spark, f"{output}/hourly_revenue")
    messages = open_shopping_archive(spark, tables).stream()
    start_hourly_revenue(
        messages, table, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read()


def channel_stream_comparison(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream both topics and return an hourly comparison of mall sales and online orders."""
    output = resolve_output_dir(spark, output)
    table = open_channel_comparison_table(spark, f"{output}/channels")
    shopping_messages = open_shopping_archive(spark, tables).stream()
    order_messages = open_orders_archive(spark, tables).stream()
    start_channel_comparison(
        shopping_messages, order_messages, table, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read()
