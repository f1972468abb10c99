"""Helpers for starting streaming queries and awaiting their termination.

Every `start_*` function in this package takes a `checkpoint` directory to resume from on restart,
and a trigger `interval` such as "5 seconds". With `AVAILABLE_NOW` as the interval, the query
processes all data available at startup and then stops.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.reporting import log, print_schema
from tillstream.sinks.versions import Batch
from tillstream.workspace import cached

AVAILABLE_NOW = None
SHOPPING_INTERVAL = "5 seconds"
ORDERS_INTERVAL = "15 seconds"

STATE_PARTITIONS_SETTING = "spark.sql.streaming.internal.stateStore.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_MIN_STATE_PARTITIONS = 4
_CORES_PER_STATE_PARTITION = 32
_POLL_SECONDS = 0.2

_query_start_lock = threading.RLock()

BatchHandler = Callable[[DataFrame, Batch], None]


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    print_schema(f"Starting the stream of {checkpoint}", stream_df)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session config. A query started in this block keeps its own copy of it.

    Spark has no per-query config. This is only used for streaming state settings, which batch jobs
    never read, and a lock stops other queries in this package from starting until the block exits.
    """
    with _query_start_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `handler`. If it raises, the query fails with the batch uncommitted.

    A batch's label combines the checkpoint's query id with the batch id. A retry reuses the label.
    A query with a new checkpoint restarts at batch 0 under new labels, so its rows are not skipped.
    """
    query_id: Future[str] = Future()
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        handler(
            batch_df,
            Batch(
                f"{query_id.result()}-{batch_id}", batch_id, may_be_retry=is_first_batch
            ),
        )
        is_first_batch = False
        log.info("Finished batch %d of %s", batch_id, checkpoint)

    writer = (
        _build_stream_writer(stream_df, checkpoint, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    with _query_start_lock:
        query = writer.start()
    query_id.set_result(query.id)
    return query


def start_aggregate_updates(
    aggregate_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Pass each non-empty batch of updates from a small streaming aggregation to `handler`.

    Each state partition writes one file per batch. With only a few thousand keys, the state uses
    far fewer partitions than the session's shuffles, which are sized for the message volume.
    """

    def commit_state_first(batch_df: DataFrame, batch: Batch) -> None:
        # State is committed as rows are computed, so force evaluation even if the sink skips a retry.
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch)

    spark = aggregate_df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION
    num_partitions = max(num_partitions, _MIN_STATE_PARTITIONS)
    with _temporary_conf(spark, STATE_PARTITIONS_SETTING, str(num_partitions)):
        return start_foreach_batch(
            aggregate_df, commit_state_first, checkpoint, interval, output_mode
        )


def start_parquet_sink(
    stream_df: DataFrame, path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stream with large state to a Parquet directory, with exactly-once semantics.

    State is kept off-heap in RocksDB unless the session configures a state store provider.
    """
    spark = stream_df.sparkSession
    with _temporary_conf(
        spark,
        STATE_STORE_SETTING,
        spark.conf.get(STATE_STORE_SETTING, ROCKSDB_PROVIDER),
    ):
        return (
            _build_stream_writer(stream_df, checkpoint, interval)
            .format("parquet")
            .start(path)
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries. If one fails, or fails to start, stop the others and raise."""
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
