"""Producers that replay sales and order files to their topics, one message per row."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream import files, schemas
from tillstream.operators import messages
from tillstream.operators.ordering import checkpoint_row_order, with_row_index
from tillstream.reporting import require_equal_counts
from tillstream.sinks.versions import Batch
from tillstream.sources.csv_files import (
    MAX_ROWS_PER_FILE,
    with_row_index_across_files,
    read_csv,
    stream_csv,
    write_csv,
)
from tillstream.sources.tables import (
    ALL_FILES,
    read_table,
    repartition_small_input,
    stream_table,
    get_table_path,
)
from tillstream.sources.topics import Topic, open_topic
from tillstream.streaming.runner import AVAILABLE_NOW, start_foreach_batch
from tillstream.workspace import resolve_output_dir

DEFAULT_RATE = 1.0
UNLIMITED = None

_MIN_DELIVERED_FILES = 4
_ORIGIN_COLUMN = "origin"


class _RateLimitedSender:
    """Publishes a batch in chunks of one second's worth of messages.

    Chunks are persisted to an outbox in the checkpoint directory, where a marker's name tracks
    the next chunk, so a restart partway through a large file resumes where it stopped.
    Rows with an `origin` column are published file by file, in file name order.
    """

    def __init__(self, topic: Topic, rate: float, checkpoint: str):
        if rate <= 0:
            raise ValueError("messages_per_second must be positive")
        self.topic = topic
        self.rate = rate
        self.checkpoint = checkpoint
        self._next_due = time.monotonic()
        self._last_outbox: files.WrittenFolder | None = None

    def __call__(self, payloads: DataFrame, batch: Batch) -> None:
        spark = self.topic.spark
        if self._last_outbox:
            self._last_outbox.remove()
        outbox_dir = f"{self.checkpoint}/outbox/{batch.number}"
        self._last_outbox = files.write_once(
            spark, outbox_dir, lambda target_dir: self._fill(payloads, target_dir)
        )

        queue = spark.read.parquet(f"{outbox_dir}/queue")
        message_count, chunk_size = queue.agg(
            F.count("*"), F.count_if(F.col("portion") == 0)
        ).first()
        (marker,) = files.list_folder(spark, f"{outbox_dir}/next")
        for chunk_id in range(
            int(marker), math.ceil(message_count / max(chunk_size, 1))
        ):
            time.sleep(max(0.0, self._next_due - time.monotonic()))
            self._next_due = time.monotonic() + chunk_size / self.rate
            chunk = queue.filter(F.col("portion") == chunk_id).select("msg_value")
            may_be_retry = chunk_id == int(marker)
            self.topic.publish(
                chunk, Batch(f"{batch.label}-{chunk_id}", may_be_retry=may_be_retry)
            )
            files.rename(
                spark,
                f"{outbox_dir}/next/{chunk_id}",
                f"{outbox_dir}/next/{chunk_id + 1}",
            )

    def _fill(self, payloads: DataFrame, outbox_dir: str) -> None:
        if _ORIGIN_COLUMN in payloads.columns:
            indexed_payloads = with_row_index_across_files(
                payloads, _ORIGIN_COLUMN, "position"
            )
        else:
            indexed_payloads = with_row_index(
                checkpoint_row_order(payloads), "position"
            )
        chunk_id = F.floor(F.col("position") / max(1, math.floor(self.rate))).alias(
            "portion"
        )
        indexed_payloads.orderBy("position").select(
            "msg_value", chunk_id
        ).write.parquet(f"{outbox_dir}/queue")
        files.make_folder(self.topic.spark, f"{outbox_dir}/next/0")


def start_feed(
    payloads: DataFrame,
    topic: Topic,
    checkpoint: str,
    messages_per_second: float | None = DEFAULT_RATE,
    interval: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish a stream of encoded rows. By default, stop once all available input is processed."""
    publish_batch = topic.publish
    if messages_per_second is not UNLIMITED:
        publish_batch = _RateLimitedSender(topic, messages_per_second, checkpoint)
    return start_foreach_batch(payloads, publish_batch, checkpoint, interval)


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its schema, message encoder and default topic."""

    schema: StructType
    encode: Callable[..., DataFrame]
    topic_name: str

    def send_files(
        self,
        folder: str,
        topic: Topic,
        checkpoint: str,
        messages_per_second: float | None = DEFAULT_RATE,
        files_per_batch: int | None = None,
    ) -> None:
        """Publish the files in a directory that previous runs have not processed, then stop.

        By default, a rate-limited replay reads all new files in one batch and publishes their rows
        ordered by file name and number, ignoring timestamps. An unlimited replay publishes as
        many files in parallel as the cluster has capacity for.
        """
        origin_columns = []
        if messages_per_second is not UNLIMITED:
            origin_columns = [F.col("_metadata.file_path").alias(_ORIGIN_COLUMN)]
            files_per_batch = files_per_batch or ALL_FILES
        csv_rows = stream_csv(topic.spark, folder, self.schema, files_per_batch)
        payloads = self.encode(csv_rows, *origin_columns)
        start_feed(payloads, topic, checkpoint, messages_per_second).awaitTermination()

    def topic_below(self, spark: SparkSession, folder: str) -> Topic:
        """Open the feed's topic as a subdirectory, for jobs that run without a broker."""
        return open_topic(spark, self.topic_name, f"{folder}/{self.topic_name}")


SHOPPING_FEED = Feed(
    schemas.SHOPPING_SCHEMA, messages.encode_shopping, schemas.SHOPPING_TOPIC
)
ORDERS_FEED = Feed(
    schemas.TEXT_ORDERS_SCHEMA, messages.encode_orders, schemas.ORDERS_TOPIC
)


def deliver_order_files(spark: SparkSession, data_folder: str, output: str) -> str:
    """Export a data folder's new raw orders as CSV files and return the landing directory.

    Raises if the row counts of the landing directory and the source table differ afterwards.
    """
    landing_dir = f"{output}/order_files"

    def write_batch(orders: DataFrame, batch: Batch) -> None:
        rows_per_file = min(
            MAX_ROWS_PER_FILE, orders.count() // _MIN_DELIVERED_FILES + 1
        )
        batch_dir = f"{landing_dir}/delivery-{batch.label}"
        files.write_once(
            spark,
            batch_dir,
            lambda target_dir: write_csv(orders, target_dir, rows_per_file),
        )

    files.make_folder(spark, landing_dir)
    orders = stream_table(spark, data_folder, "order_csv_rows")
    start_foreach_batch(
        orders, write_batch, f"{output}/checkpoint/delivery", AVAILABLE_NOW
    ).awaitTermination()
    require_equal_counts(
        table_rows=read_table(spark, data_folder, "order_csv_rows").count(),
        file_rows=read_csv(spark, landing_dir, schemas.TEXT_ORDERS_SCHEMA).count(),
    )
    return landing_dir


def _select_published_columns(
    decoded_messages: DataFrame, fields: list[str]
) -> DataFrame:
    has_key = F.col("msg_key").isNotNull().alias("has_key")
    return decoded_messages.select(
        "topic", has_key, messages.payload_text().alias("message"), *fields
    )


def shopping_feed_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay the invoice lines to the shopping topic and read back the published messages."""
    output = resolve_output_dir(spark, output)
    topic = SHOPPING_FEED.topic_below(spark, output)
    invoice_lines = stream_table(spark, tables, "shopping_history")
    payloads = messages.encode_shopping(
        repartition_small_input(
            invoice_lines, get_table_path(tables, "shopping_history")
        )
    )
    start_feed(payloads, topic, f"{output}/checkpoint", UNLIMITED).awaitTermination()
    return _select_published_columns(
        messages.decode_shopping(topic.read()), schemas.SHOPPING_SCHEMA.names
    )


def orders_feed_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay the orders file to the orders topic and read back the published messages."""
    output = resolve_output_dir(spark, output)
    topic = ORDERS_FEED.topic_below(spark, output)
    landing_dir = deliver_order_files(spark, tables, output)
    ORDERS_FEED.send_files(landing_dir, topic, f"{output}/checkpoint/feed", UNLIMITED)
    return _select_published_columns(
        messages.decode_orders(topic.read()), schemas.TEXT_ORDERS_SCHEMA.names
    )
