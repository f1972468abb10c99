"""A recovery drill: interrupt a streaming job at its worst moment and let it recover."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream import files
from tillstream.reporting import ControlError, log
from tillstream.sinks.versions import Batch, VersionLog
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.runner import AVAILABLE_NOW, BatchHandler, start_foreach_batch

# One batch is committed, one is interrupted and one is still unread at the stop.
_NUM_BATCHES = 3


class PlannedStop(Exception):
    """Ends a query after a batch was written but before its progress was saved."""


def copy_topic_in_batches(topic: FolderTopic, folder: str) -> FolderTopic:
    """A copy of the topic, for whose new messages a stream needs several batches.

    A batch takes whole files. Each call therefore copies the files that have arrived since the
    last one into more of them, and a checkpoint has that copy as its source for life.
    """
    spark, path = topic.spark, f"{folder}/messages"
    copies = VersionLog(spark, path)

    def copy(messages: DataFrame, batch: Batch) -> None:
        if not copies.holds(batch):
            per_file = max(1, messages.count() // _NUM_BATCHES)
            writer = messages.write.option("maxRecordsPerFile", per_file)
            copies.add(batch, writer.parquet)

    files.make_folder(spark, path)
    start_foreach_batch(
        topic.stream(), copy, f"{folder}/progress", AVAILABLE_NOW
    ).awaitTermination()
    new_files = sum(
        len(files.list_folder(spark, newest.path)) for newest in copies.versions()[-1:]
    )
    return FolderTopic(spark, topic.name, path, max(1, new_files // _NUM_BATCHES))


def simulate_restarts(
    start: Callable[[BatchHandler], StreamingQuery], write: BatchHandler
) -> list[list[int]]:
    """Run a draining job three times and return the numbers of the batches that each run wrote.

    The first run stops right after writing its second batch. The next retries that batch and
    finishes the input. The third finds nothing new and must not write.
    """
    runs: list[list[int]] = []

    def write_and_stop_once(rows: DataFrame, batch: Batch) -> None:
        write(rows, batch)
        runs[-1].append(batch.number)
        if len(runs) == 1 and len(runs[0]) == _NUM_BATCHES - 1:
            raise PlannedStop(f"the drill stops the query after batch {batch.number}")

    for _ in range(3):
        runs.append([])
        try:
            start(write_and_stop_once).awaitTermination()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
    log.info("Batches written by the runs of the drill: %s", runs)
    if runs[-1]:
        raise ControlError(
            f"a restart without new messages wrote the batches {runs[-1]}"
        )
    return runs
