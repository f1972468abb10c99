"""Message topics backed by a Kafka cluster or a directory of Parquet files.

Both implementations return messages with the `schemas.MESSAGES_SCHEMA` envelope. Topic offsets
are passed as a DataFrame with `OFFSETS_SCHEMA`, one row per partition.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import files, schemas
from tillstream.functions.times import utc_clock
from tillstream.sinks.versions import Batch, VersionLog
from tillstream.sources.tables import (
    build_file_stream_reader,
    repartition_small_input,
    get_table_path,
)

EARLIEST = "earliest"
LATEST = "latest"
KAFKA_SCHEME = "kafka://"
OFFSETS_SCHEMA = "partition_id int, start_offset bigint"


class Topic(ABC):
    """A named, partitioned log of messages."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def read(self, before: DataFrame | None = None) -> DataFrame:
        """Batch-read all available messages, or only those before the given offsets."""

    @abstractmethod
    def stream(
        self, start: str | DataFrame = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages starting from `earliest`, `latest` or the given offsets.

        `latest` means the end of the topic when the query with that checkpoint first started,
        so a restart does not skip messages.
        """

    @abstractmethod
    def publish(self, payloads: DataFrame, batch: Batch) -> None:
        """Publish each `msg_value` as a message without a key."""

    def offsets_at(self, timestamp: str | None) -> DataFrame:
        """Return each partition's first offset at or after a UTC timestamp, else its end offset."""
        is_at_or_after = F.col("msg_ts") >= F.lit(timestamp).cast("timestamp_ntz")
        start_offset = F.coalesce(
            F.min(F.when(is_at_or_after, F.col("msg_offset"))), F.max("msg_offset") + 1
        )
        return (
            self.read().groupBy("partition_id").agg(start_offset.alias("start_offset"))
        )

    def pinned_offsets(self, timestamp: str | None, checkpoint: str) -> DataFrame:
        """Resolve `offsets_at` once and persist the result in the checkpoint for later runs."""
        path = f"{checkpoint}/start_offsets"
        files.write_once(
            self.spark,
            path,
            lambda target_dir: self.offsets_at(timestamp).write.parquet(target_dir),
        )
        return self.spark.read.schema(OFFSETS_SCHEMA).parquet(path)


class FolderTopic(Topic):
    """A Parquet-backed topic, used as an archive or as a single-producer broker substitute.

    Publishing is idempotent: republishing a batch does not create duplicates.
    """

    # Row IDs within a task fit in 33 bits; each published batch gets the next range of that size.
    _OFFSETS_PER_SEGMENT = 2**33

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, name)
        self.path = path
        self.files_per_batch = files_per_batch
        self._segments = VersionLog(spark, path)

    def read(self, before: DataFrame | None = None) -> DataFrame:
        reader = self.spark.read.schema(schemas.MESSAGES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        messages = reader.parquet(self.path)
        return (
            messages if before is None else self._split(messages, before, "left_semi")
        )

    def stream(
        self, start: str | DataFrame = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        reader = build_file_stream_reader(
            self.spark, schemas.MESSAGES_SCHEMA, self.files_per_batch
        )
        messages = repartition_small_input(reader.parquet(self.path), self.path)
        if isinstance(start, DataFrame):
            return self._split(messages, start, "left_anti")
        if start == EARLIEST:
            return messages
        if start != LATEST or checkpoint is None:
            raise ValueError(
                f"start must be {EARLIEST}, offsets, or {LATEST} with a checkpoint"
            )
        return self._split(messages, self.pinned_offsets(None, checkpoint), "left_anti")

    def publish(self, payloads: DataFrame, batch: Batch) -> None:
        if self._segments.holds(batch):
            return
        segment_size = self._OFFSETS_PER_SEGMENT
        base_offset = self._segments.next_number * segment_size
        envelope = {
            "msg_offset": F.monotonically_increasing_id() % segment_size + base_offset,
            "partition_id": F.spark_partition_id(),
            "topic": F.lit(self.name),
            "msg_ts": utc_clock(F.current_timestamp()),
            "ts_type": F.lit(0),
            "msg_key": F.lit(None).cast("binary"),
        }
        messages = payloads.withColumns(envelope).select(schemas.MESSAGES_SCHEMA.names)
        self._segments.add(batch, messages.write.parquet)

    @staticmethod
    def _split(messages: DataFrame, offsets: DataFrame, how: str) -> DataFrame:
        # Safe to broadcast: one row per topic partition, regardless of message volume.
        start_offsets = F.broadcast(
            offsets.withColumnRenamed("partition_id", "start_partition")
        )
        is_same_partition = F.col("partition_id") == F.col("start_partition")
        is_before_start = F.col("msg_offset") < F.col("start_offset")
        return messages.join(start_offsets, is_same_partition & is_before_start, how)


class KafkaTopic(Topic):
    """A topic on a Kafka cluster. Requires the spark-sql-kafka package in the session.

    `options` are passed to the connector, e.g. for authentication. Republishing a batch creates
    duplicates, which `streaming.shopping.dedup` removes.
    """

    # Cap the micro-batch size and split large partitions across tasks.
    READ_DEFAULTS = {
        "maxOffsetsPerTrigger": "100000000",
        "maxRecordsPerPartition": "1000000",
    }

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, name)
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self, before: DataFrame | None = None) -> DataFrame:
        options = self.read_options(EARLIEST, LATEST if before is None else before)
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(
        self, start: str | DataFrame = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        options = self.read_options(start)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, payloads: DataFrame, batch: Batch) -> None:
        records = payloads.select(F.col("msg_value").alias("value"))
        records.write.format("kafka").options(**self.options, topic=self.name).mode(
            "append"
        ).save()

    def read_options(
        self, start: str | DataFrame, end: str | DataFrame | None = None
    ) -> dict[str, str]:
        """Build the connector options for reading this topic from `start` to `end`."""
        offset_options = {"startingOffsets": self._position(start)}
        if end is not None:
            offset_options["endingOffsets"] = self._position(end)
        return {
            **self.READ_DEFAULTS,
            **self.options,
            "subscribe": self.name,
            **offset_options,
        }

    def _position(self, position: str | DataFrame) -> str:
        if isinstance(position, str):
            return position
        offsets = {row.partition_id: row.start_offset for row in position.collect()}
        return json.dumps({self.name: offsets})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the message envelope schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("partition_id"),
        "topic",
        utc_clock(F.col("timestamp")).alias("msg_ts"),
        F.col("timestampType").alias("ts_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def open_topic(
    spark: SparkSession,
    name: str,
    location: str,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]` or in a directory, created if missing."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, name, location.removeprefix(KAFKA_SCHEME), options)
    if not files.exists(spark, location):
        files.make_folder(spark, location)
    return FolderTopic(spark, name, location)


def open_shopping_archive(spark: SparkSession, tables: str) -> FolderTopic:
    """Open the archived shopping topic in a data folder."""
    return FolderTopic(
        spark, schemas.SHOPPING_TOPIC, get_table_path(tables, "shopping_messages")
    )


def open_orders_archive(spark: SparkSession, tables: str) -> FolderTopic:
    """Open the archived orders topic in a data folder."""
    return FolderTopic(
        spark, schemas.ORDERS_TOPIC, get_table_path(tables, "order_messages")
    )
