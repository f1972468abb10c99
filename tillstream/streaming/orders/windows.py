"""Windowed order aggregations: sliding-window sales, 15-second running totals and sessions.

Late orders must never be dropped, so none of these jobs uses a watermark. Each merges its batches
into a table of fixed time slots, which allows unbounded lateness and needs no executor state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import HOUR, MINUTE, floor_time, seconds
from tillstream.operators.accounts import SOURCE_STATE_KEYS, AccountLookup
from tillstream.operators.columns import filter_not_null
from tillstream.operators.messages import decode_typed_orders
from tillstream.operators.ordering import BLOCK_COLUMN, with_running_sums
from tillstream.schemas import POSITION_DDL, SEND_ORDER_COLUMNS
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.tables import KeyedTable, publish, open_summing_table
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.sources.topics import open_orders_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    start_foreach_batch,
)
from tillstream.workspace import cached, resolve_output_dir

WINDOW_SECONDS = 24 * HOUR
SLIDE_SECONDS = 6 * HOUR
MAX_DELAY_SECONDS = 24 * HOUR
LOG_INTERVAL_SECONDS = 15
SESSION_GAP_SECONDS = 30 * MINUTE

SLIDING_SCHEMA = (
    "source string, window_start timestamp_ntz, order_count bigint, sales_amount double"
)
LATE_ORDERS_SCHEMA = (
    f"{POSITION_DDL}, msg_ts timestamp_ntz, created_at timestamp_ntz, msg_value binary"
)
INTERVALS_SCHEMA = (
    "source string, state string, interval_end timestamp_ntz, order_count bigint, "
    "sales_amount double"
)
SESSION_SLOTS_SCHEMA = (
    "customer_id bigint, slot timestamp_ntz, first_order_at timestamp_ntz, "
    "last_order_at timestamp_ntz, order_count bigint, sales_amount double"
)


def open_sliding_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of sales per source and 24-hour sliding window."""
    return open_summing_table(spark, path, SLIDING_SCHEMA, ["source", "window_start"])


def start_sliding_sales(
    messages: DataFrame,
    accounts: AccountLookup,
    windows_table: KeyedTable,
    late_store: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Merge each micro-batch into event-time windows, routing very late orders to `late_store`.

    Lateness is based on each order's own send time, so results do not depend on batch boundaries.
    """
    is_late = F.col("msg_ts") - F.col("created_at") > seconds(MAX_DELAY_SECONDS)
    fields = ("customer_id", "created_at", "total")
    orders = filter_not_null(
        decode_typed_orders(messages, *fields), "created_at"
    ).select(
        *SEND_ORDER_COLUMNS,
        *fields,
        F.when(is_late, F.col("msg_value")).alias("msg_value"),
    )
    slot = floor_time(F.col("created_at"), SLIDE_SECONDS)
    window = F.window("slot", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            late_store.append(batch_df.filter(is_late), batch)
            on_time_df = batch_df.filter(~is_late).withColumn("slot", slot)
            slot_totals = accounts.add_up(
                on_time_df, "slot", sales_amount=F.col("total")
            )
            windows_table.merge(
                slot_totals.withColumn("window_start", window["start"]), batch
            )

    return start_foreach_batch(orders, merge_batch, checkpoint, interval)


def orders_stream_sliding_sales(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute sales per customer source in 24-hour event-time windows sliding every six hours."""
    output = resolve_output_dir(spark, output)
    windows_table = open_sliding_sales_table(spark, f"{output}/sliding_sales")
    late_store = FolderStore(spark, output, "late_orders", LATE_ORDERS_SCHEMA)
    messages = open_orders_archive(spark, tables).stream()
    with AccountLookup(
        read_table(spark, tables, "customer_accounts"), ["source"]
    ) as accounts:
        query = start_sliding_sales(
            messages,
            accounts,
            windows_table,
            late_store,
            f"{output}/checkpoint",
            AVAILABLE_NOW,
        )
        query.awaitTermination()
    return windows_table.read()


def open_interval_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of sales per source, state and 15 seconds of send time."""
    return open_summing_table(
        spark, path, INTERVALS_SCHEMA, [*SOURCE_STATE_KEYS, "interval_end"]
    )


def start_interval_sales(
    messages: DataFrame,
    accounts: AccountLookup,
    intervals_table: KeyedTable,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Aggregate each micro-batch of orders by send-time interval and merge it into the table."""
    interval_end = floor_time(F.col("msg_ts"), LOG_INTERVAL_SECONDS) + seconds(
        LOG_INTERVAL_SECONDS
    )
    orders = decode_typed_orders(messages, "customer_id", "total")
    orders = orders.select("customer_id", "total", interval_end.alias("interval_end"))

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        intervals_table.merge(
            accounts.add_up(batch_df, "interval_end", sales_amount=F.col("total")),
            batch,
        )

    return start_foreach_batch(orders, merge_batch, checkpoint, interval)


def compute_interval_running_totals(intervals: DataFrame) -> DataFrame:
    """Compute the running total per source and state at the end of each interval with orders."""
    daily_blocks = intervals.withColumn(
        BLOCK_COLUMN, F.col("interval_end").cast("date")
    )
    running_totals = with_running_sums(
        daily_blocks,
        SOURCE_STATE_KEYS,
        ["interval_end"],
        total_sum_amount=F.col("sales_amount"),
    )
    new_orders = F.col("order_count").alias("new_orders")
    return running_totals.select(
        *SOURCE_STATE_KEYS, "interval_end", new_orders, "total_sum_amount"
    )


def orders_totals_update_log(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rebuild the log of running totals as it would have been written every 15 seconds."""
    output = resolve_output_dir(spark, output)
    intervals_table = open_interval_sales_table(spark, f"{output}/interval_sales")
    messages = open_orders_archive(spark, tables).stream()
    with AccountLookup(read_table(spark, tables, "customer_accounts")) as accounts:
        query = start_interval_sales(
            messages, accounts, intervals_table, f"{output}/checkpoint", AVAILABLE_NOW
        )
        query.awaitTermination()
    return publish(
        compute_interval_running_totals(intervals_table.read()),
        f"{output}/totals_versions",
    )


def _combine_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.sum("order_count").alias("order_count"),
        F.sum("sales_amount").alias("sales_amount"),
    )


def open_session_slots_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of order aggregates per customer and time slot.

    Slots are as long as the session gap, so a customer's orders in one slot share a session.
    """
    keys = ("customer_id", "slot")
    return KeyedTable(
        spark,
        path,
        SESSION_SLOTS_SCHEMA,
        keys,
        lambda spans: _combine_spans(spans, *keys),
    )


def start_session_slots(
    messages: DataFrame,
    slots_table: KeyedTable,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Merge each micro-batch of orders into per-customer event-time slots."""
    orders = decode_typed_orders(messages, "customer_id", "created_at", "total")
    spans = filter_not_null(orders, "customer_id", "created_at").select(
        "customer_id",
        floor_time(F.col("created_at"), SESSION_GAP_SECONDS).alias("slot"),
        F.col("created_at").alias("first_order_at"),
        F.col("created_at").alias("last_order_at"),
        F.lit(1).alias("order_count"),
        F.col("total").alias("sales_amount"),
    )
    return start_foreach_batch(spans, slots_table.merge, checkpoint, interval)


def sessionize(slots: DataFrame) -> DataFrame:
    """Group time slots into sessions. A late order that bridges two sessions merges them.

    A customer has at most 48 slots a day, so even the guest account's window partition is small.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap = F.col("first_order_at") - F.lag("last_order_at").over(customer_window)
    flagged_df = slots.withColumn("opens", gap > seconds(SESSION_GAP_SECONDS))
    sessionized_df = flagged_df.withColumn(
        "session", F.count_if("opens").over(customer_window)
    )
    return _combine_spans(sessionized_df, "customer_id", "session").drop("session")


def orders_stream_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute each customer's purchase sessions using a 30-minute inactivity gap."""
    output = resolve_output_dir(spark, output)
    slots_table = open_session_slots_table(spark, f"{output}/session_slots")
    messages = open_orders_archive(spark, tables).stream()
    start_session_slots(
        messages, slots_table, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return sessionize(slots_table.read())
