"""The orders application: store every raw order and log running totals by source and state."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.times import utc_clock
from tillstream.operators.accounts import (
    SOURCE_STATE_KEYS,
    TOTALS_SCHEMA,
    AccountLookup,
)
from tillstream.operators.messages import decode_orders, decode_typed_orders
from tillstream.operators.totals_log import get_latest_versions
from tillstream.reporting import require_equal_counts, show_all
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.tables import KeyedTable
from tillstream.sinks.versions import Batch
from tillstream.sources.csv_files import read_csv
from tillstream.sources.tables import read_table
from tillstream.sources.topics import EARLIEST, Topic, open_orders_archive
from tillstream.streaming.drills import copy_topic_in_batches, simulate_restarts
from tillstream.streaming.feeds import ORDERS_FEED, UNLIMITED, deliver_order_files
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    await_all,
    start_foreach_batch,
    start_aggregate_updates,
)
from tillstream.workspace import resolve_output_dir

RAW_ORDERS_SCHEMA = (
    f"{schemas.POSITION_DDL}, {schemas.to_ddl(schemas.TEXT_ORDERS_SCHEMA)}"
)
TOTALS_LOG_SCHEMA = f"{TOTALS_SCHEMA}, processed_at string, batch_id int"


def compute_running_totals(messages: DataFrame, accounts: AccountLookup) -> DataFrame:
    """Count and sum a stream of orders by source and state. Resent orders are not deduplicated.

    The aggregation state is one row per (source, state) pair, so no watermark is needed.
    """
    orders = decode_typed_orders(messages, "customer_id", "total")
    return accounts.add_up(orders, total_sum_amount=F.col("total"))


def start_raw_store(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Append each message's partition, offset and nine string fields to the store."""
    orders = decode_orders(messages).select(store.schema.names)
    return start_foreach_batch(orders, store.append, checkpoint, interval)


def start_totals_log(
    messages: DataFrame,
    accounts: AccountLookup,
    totals_log: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Append the totals updated by each batch to the log, and show them for debugging."""
    # In a streaming query this is the checkpointed batch timestamp, so retries write the same rows.
    batch_time = utc_clock(F.current_timestamp()).cast("string")
    totals = compute_running_totals(messages, accounts)
    totals = totals.withColumn("processed_at", F.substring_index(batch_time, ".", 1))

    def write_batch(updated_totals: DataFrame, batch: Batch) -> None:
        totals_log.append(
            updated_totals.withColumn("batch_id", F.lit(batch.number)), batch
        )
        show_all(f"Totals touched by batch {batch.number}", updated_totals)

    return start_aggregate_updates(totals, write_batch, checkpoint, interval)


def run_orders_application(
    topic: Topic,
    customers: DataFrame,
    raw_store: Store,
    totals_log: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
    start: str = EARLIEST,
) -> None:
    """Run all streaming queries until they terminate. If one fails, stop the others and raise."""
    messages = topic.stream(start, checkpoint)

    def start_queries(accounts: AccountLookup) -> Iterator[StreamingQuery]:
        yield start_raw_store(messages, raw_store, f"{checkpoint}/raw", interval)
        yield start_totals_log(
            messages, accounts, totals_log, f"{checkpoint}/totals", interval
        )

    with AccountLookup(customers) as accounts:
        await_all(start_queries(accounts))


def open_folder_stores(spark: SparkSession, location: str) -> tuple[Store, Store]:
    """Open the Parquet-backed raw orders store and totals log under `location`."""
    return (
        FolderStore(spark, location, schemas.RAW_ORDERS_TABLE, RAW_ORDERS_SCHEMA),
        FolderStore(spark, location, schemas.TOTALS_LOG_TABLE, TOTALS_LOG_SCHEMA),
    )


def current_totals(totals_log: Store) -> DataFrame:
    """Return the latest totals per source and state from the totals log."""
    value_columns = ("order_count", "total_sum_amount")
    return get_latest_versions(totals_log.read(), *value_columns).select(
        *SOURCE_STATE_KEYS, *value_columns
    )


def ingest_order_files(
    landing_dir: str,
    customers: DataFrame,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new order files from `landing_dir` through the topic into the stores under `output`.

    Call this whenever files arrive; previously ingested files are skipped. By default, each batch
    reads one file per core. Returns the current totals, and raises if the counts of file rows,
    messages and stored orders differ.
    """
    spark = customers.sparkSession
    checkpoint = f"{output}/checkpoint"
    topic = ORDERS_FEED.topic_below(spark, output)
    files_per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    file_rows = read_csv(spark, landing_dir, schemas.TEXT_ORDERS_SCHEMA)
    ORDERS_FEED.send_files(
        landing_dir, topic, f"{checkpoint}/feed", UNLIMITED, files_per_batch
    )

    raw_store, totals_log = open_folder_stores(spark, output)
    run_orders_application(
        topic, customers, raw_store, totals_log, checkpoint, AVAILABLE_NOW
    )
    require_equal_counts(
        file_rows=file_rows.count(),
        messages=topic.read().count(),
        stored_orders=raw_store.read().count(),
    )
    return current_totals(totals_log)


def orders_stream_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store each order message as nine raw string fields and return the stored rows."""
    output = resolve_output_dir(spark, output)
    store, _ = open_folder_stores(spark, output)
    messages = open_orders_archive(spark, tables).stream()
    start_raw_store(
        messages, store, f"{output}/checkpoint/raw", AVAILABLE_NOW
    ).awaitTermination()
    return store.read()


def orders_stream_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the orders application on the topic and return the latest totals from its log."""
    output = resolve_output_dir(spark, output)
    raw_store, totals_log = open_folder_stores(spark, output)
    topic = open_orders_archive(spark, tables)
    customers = read_table(spark, tables, "customer_accounts")
    run_orders_application(
        topic, customers, raw_store, totals_log, f"{output}/checkpoint", AVAILABLE_NOW
    )
    return current_totals(totals_log).drop("order_count")


def orders_end_to_end(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the orders as CSV files, ingest them through the topic and return the totals."""
    output = resolve_output_dir(spark, output)
    landing_dir = deliver_order_files(spark, tables, output)
    return ingest_order_files(
        landing_dir, read_table(spark, tables, "customer_accounts"), output
    )


def orders_totals_restart_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert totals by source and state into a serving table across a failure and restart."""
    output = resolve_output_dir(spark, output)
    topic = copy_topic_in_batches(open_orders_archive(spark, tables), f"{output}/topic")
    serving_table = KeyedTable(
        spark, f"{output}/current_totals", TOTALS_SCHEMA, SOURCE_STATE_KEYS
    )
    with AccountLookup(read_table(spark, tables, "customer_accounts")) as accounts:
        totals = compute_running_totals(topic.stream(), accounts)
        simulate_restarts(
            lambda write_batch: start_aggregate_updates(
                totals, write_batch, f"{output}/checkpoint", AVAILABLE_NOW
            ),
            serving_table.merge,
        )
    return serving_table.read()
