"""Deduplicate messages by payload, regardless of how often or how late they are resent."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.messages import payload_bytes
from tillstream.schemas import POSITION_COLUMNS, POSITION_DDL, SEND_ORDER_COLUMNS
from tillstream.sources.topics import open_shopping_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    SHOPPING_INTERVAL,
    start_parquet_sink,
)
from tillstream.workspace import resolve_output_dir

UNIQUE_MESSAGES_SCHEMA = (
    f"digest binary, msg_ts timestamp_ntz, {POSITION_DDL}, msg_value binary"
)


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return one message per distinct non-empty payload, with the payload's SHA-256 `digest`.

    When streaming, the state holds one digest per payload. It never expires because a replay can
    arrive at any time. Each micro-batch looks up only its own digests.
    """

    # Streaming `dropDuplicates` has no map-side combine. Deduplicate each Arrow batch first so that
    # a stuck producer resending one payload does not shuffle every copy to a single task.
    def deduplicate_arrow_batches(batches):
        for batch in batches:
            digests = batch.column("digest")
            yield batch.take(pc.index_in(pc.unique(digests), digests))

    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    hashed_df = messages.filter(payload_bytes() > 0).select(
        digest, *SEND_ORDER_COLUMNS, "msg_value"
    )
    return hashed_df.mapInArrow(
        deduplicate_arrow_batches, hashed_df.schema
    ).dropDuplicates(["digest"])


def start_dedup(
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    interval: str | None = SHOPPING_INTERVAL,
) -> StreamingQuery:
    """Append messages to `output_path`, deduplicated by payload across batches and restarts."""
    return start_parquet_sink(
        deduplicate_payloads(messages), output_path, checkpoint, interval
    )


def shopping_stream_dedup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate byte-identical payloads in the shopping topic and list the unique messages."""
    output = resolve_output_dir(spark, output)
    output_path = f"{output}/unique_messages"
    messages = open_shopping_archive(spark, tables).stream()
    start_dedup(
        messages, output_path, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    deduplicated_df = spark.read.schema(UNIQUE_MESSAGES_SCHEMA).parquet(output_path)
    return deduplicated_df.select(
        F.lower(F.hex("digest")).alias("payload_sha256"),
        payload_bytes().alias("payload_bytes"),
        *POSITION_COLUMNS,
    )
