"""Ingest the shopping topic into the sales table that backs the dashboards."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.numbers import is_finite, sum_or_zero
from tillstream.operators.messages import decode_shopping
from tillstream.operators.sales import SALES_SCHEMA, enrich_sales
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.versions import Batch
from tillstream.sources.topics import EARLIEST, Topic, open_shopping_archive
from tillstream.streaming.drills import copy_topic_in_batches, simulate_restarts
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    SHOPPING_INTERVAL,
    BatchHandler,
    start_foreach_batch,
)
from tillstream.workspace import resolve_output_dir

DEFAULT_START_TIME = "2025-01-18 15:00:00"


def _parse_and_enrich(messages: DataFrame, day_first: bool) -> DataFrame:
    parsed_df = decode_shopping(messages, day_first=day_first)
    return enrich_sales(
        parsed_df.select(*schemas.POSITION_COLUMNS, *schemas.SHOPPING_SCHEMA.names)
    )


def _add_batch_metadata(df: DataFrame, batch: Batch, load_path: str) -> DataFrame:
    batch_id = F.lit(batch.number).cast("int")
    return df.withColumns({"batch_id": batch_id, "load_path": F.lit(load_path)})


def start_ingest(
    topic: Topic,
    append: BatchHandler,
    checkpoint: str,
    interval: str | None = SHOPPING_INTERVAL,
    start: str | DataFrame = EARLIEST,
    day_first: bool = False,
) -> StreamingQuery:
    """Parse each message into one enriched row and pass each micro-batch to a store's `append`.

    An invalid message becomes a row of nulls and never fails the query; a failed write does.
    Parsing is stateless and needs no shuffle. Set `day_first` if the producer sends raw exports.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        append(_add_batch_metadata(batch_df, batch, "live"), batch)

    enriched_df = _parse_and_enrich(topic.stream(start, checkpoint), day_first)
    return start_foreach_batch(enriched_df, write_batch, checkpoint, interval)


def backfill(
    topic: Topic, offsets: DataFrame, sales_table: Store, day_first: bool = False
) -> None:
    """Load the messages that precede the live ingest's starting offsets.

    The batch label is derived from those offsets, which makes the backfill idempotent.
    """
    sorted_offsets = sorted(map(tuple, offsets.collect()))
    batch = Batch(
        f"backfill-{hashlib.sha256(repr((topic.name, sorted_offsets)).encode()).hexdigest()[:32]}"
    )
    enriched_df = _parse_and_enrich(topic.read(before=offsets), day_first)
    sales_table.append(_add_batch_metadata(enriched_df, batch, "backfill"), batch)


def get_sales_store(spark: SparkSession, location: str) -> FolderStore:
    """Return the Parquet-backed sales table under `location`."""
    return FolderStore(spark, location, schemas.SALES_TABLE, SALES_SCHEMA)


def _sale_total() -> Column:
    return F.when(is_finite(F.col("price")), F.col("total"))


def _offset_range_aggs() -> list[Column]:
    return [
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]


def shopping_stream_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the shopping topic and return the sales table, one row per message."""
    output = resolve_output_dir(spark, output)
    topic = open_shopping_archive(spark, tables)
    table = get_sales_store(spark, output)
    start_ingest(
        topic, table.append, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read().drop("load_path")


def shopping_ingest_restart(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Simulate ingest restarts and return per-partition stats to check for loss or duplicates."""
    output = resolve_output_dir(spark, output)
    topic = copy_topic_in_batches(
        open_shopping_archive(spark, tables), f"{output}/topic"
    )
    table = get_sales_store(spark, output)
    simulate_restarts(
        lambda append: start_ingest(
            topic, append, f"{output}/checkpoint", AVAILABLE_NOW
        ),
        table.append,
    )
    by_partition = table.read().groupBy("partition_id")
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        *_offset_range_aggs(),
        F.count(_sale_total()).alias("sale_count"),
        sum_or_zero(_sale_total()).alias("revenue"),
    )


def shopping_topic_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    start_time: str = DEFAULT_START_TIME,
) -> DataFrame:
    """Stream from `start_time` (UTC), backfill earlier messages and summarize each load path."""
    output = resolve_output_dir(spark, output)
    checkpoint = f"{output}/checkpoint"
    topic = open_shopping_archive(spark, tables)
    table = get_sales_store(spark, output)
    offsets = topic.pinned_offsets(start_time, checkpoint)
    start_ingest(
        topic, table.append, checkpoint, AVAILABLE_NOW, start=offsets
    ).awaitTermination()
    backfill(topic, offsets, table)
    by_load_path = table.read().groupBy("partition_id", "load_path")
    return by_load_path.agg(
        F.count("*").alias("row_count"),
        *_offset_range_aggs(),
        sum_or_zero(_sale_total()).alias("revenue"),
    )
