"""Display a topic's full message payloads to inspect what producers send."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.messages import payload_text
from tillstream.reporting import show_all
from tillstream.schemas import POSITION_COLUMNS, POSITION_DDL
from tillstream.sinks.stores import FolderStore
from tillstream.sinks.versions import Batch
from tillstream.sources.topics import EARLIEST, Topic, open_shopping_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    SHOPPING_INTERVAL,
    BatchHandler,
    start_foreach_batch,
)
from tillstream.workspace import resolve_output_dir

DECODED_MESSAGES_SCHEMA = f"topic string, {POSITION_DDL}, msg_ts timestamp_ntz, is_text boolean, message string"


def decode_payloads(messages_df: DataFrame) -> DataFrame:
    """Decode each payload as UTF-8, falling back to hex, without parsing or truncating it."""
    is_text = F.is_valid_utf8(F.col("msg_value").cast("string")).alias("is_text")
    message = F.coalesce(payload_text(), F.hex("msg_value")).alias("message")
    return messages_df.select("topic", *POSITION_COLUMNS, "msg_ts", is_text, message)


def on_console(rows: DataFrame, batch: Batch) -> None:
    """Print all rows of a batch."""
    show_all(f"Batch {batch.number}", rows)


def start_watch(
    topic: Topic,
    checkpoint_dir: str,
    starting_offsets: str = EARLIEST,
    trigger_interval: str | None = SHOPPING_INTERVAL,
    batch_handler: BatchHandler = on_console,
) -> StreamingQuery:
    """Display a topic's messages, starting from the `earliest` or `latest` offsets.

    If the volume is too high for the console, pass a store's `append` as `batch_handler`.
    """
    return start_foreach_batch(
        decode_payloads(topic.stream(starting_offsets, checkpoint_dir)),
        batch_handler,
        checkpoint_dir,
        trigger_interval,
    )


def topic_watch(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every shopping topic message to a table, untruncated, and return the stored rows."""
    output_dir = resolve_output_dir(spark, output_dir)
    message_store = FolderStore(
        spark, output_dir, "shown_messages", DECODED_MESSAGES_SCHEMA
    )
    topic = open_shopping_archive(spark, tables_dir)
    start_watch(
        topic, f"{output_dir}/checkpoint", EARLIEST, AVAILABLE_NOW, message_store.append
    ).awaitTermination()
    return message_store.read()
