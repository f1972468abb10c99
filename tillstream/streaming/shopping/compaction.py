"""Compact the sales table's many small files into a few files sorted by date.

An ingest that writes every five seconds creates 17,280 directories a day, and late-arriving sales
spread each date across many of them. This job can run on any schedule and processes only the
batches it has not seen yet. It never modifies the sales table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import null_safe_join
from tillstream.reporting import require_equal_counts
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import ALL_FILES
from tillstream.streaming.runner import AVAILABLE_NOW, start_foreach_batch
from tillstream.streaming.shopping.end_to_end import compute_daily_control_totals

ROWS_PER_FILE = 5_000_000

_LAYOUT_COLUMNS = ("invoice_date", "shopping_mall")


def compact_sales(
    sales_table: FolderStore,
    compacted_table: Store,
    checkpoint: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Append new rows to the compacted table, clustered by date to enable data skipping."""

    def compact_batch(batch_df: DataFrame, batch: Batch) -> None:
        # End the range key with the input partition id so a high-volume day can span several files.
        partitioned_df = batch_df.withColumn("origin", F.spark_partition_id())
        partitioned_df = partitioned_df.repartitionByRange(
            batch_df.count() // rows_per_file + 1, *_LAYOUT_COLUMNS, "origin"
        )
        compacted_table.append(
            partitioned_df.sortWithinPartitions(*_LAYOUT_COLUMNS), batch
        )

    start_foreach_batch(
        sales_table.stream(ALL_FILES), compact_batch, checkpoint, AVAILABLE_NOW
    ).awaitTermination()


def build_compaction_report(
    sales_table: FolderStore, compacted_table: FolderStore
) -> DataFrame:
    """Return the compacted table's daily control totals, with file counts before and after.

    Raises if the row counts of the two tables differ.
    """
    require_equal_counts(
        table_rows=sales_table.read().count(), compacted=compacted_table.read().count()
    )
    report = compute_daily_control_totals(compacted_table.read())
    for name, table in {
        "files_before": sales_table,
        "files_after": compacted_table,
    }.items():
        by_date = table.read().groupBy("invoice_date")
        file_counts = by_date.agg(F.count_distinct("_metadata.file_path").alias(name))
        report = null_safe_join(report, file_counts, ["invoice_date"])
    return report
