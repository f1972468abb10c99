"""Export historical and live sales as date-sorted CSV, overwriting the previous export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import files, schemas
from tillstream.functions.numbers import finite_or_null
from tillstream.operators.cuts import RANGE_PARTITION_COLUMN, RangePartitioner
from tillstream.operators.messages import decode_shopping
from tillstream.reporting import print_table
from tillstream.sources.csv_files import (
    read_first_csv_rows,
    with_row_index_across_files,
    read_csv,
    write_csv,
)
from tillstream.sources.tables import read_table, read_text_table
from tillstream.workspace import materialize_to_parquet

PREVIEW_ROWS = 5

# Exclusive upper bound for epoch days and partition ids.
_INT_LIMIT = 2**31


def union_history_and_live_sales(spark: SparkSession, data_folder: str) -> DataFrame:
    """Union historical invoice lines with one line per message that contains a JSON object.

    Decoded messages are materialized because a sort reads its input twice and would reparse them.
    """
    live = decode_shopping(read_text_table(spark, data_folder, "shopping_messages"))
    history = read_table(spark, data_folder, "shopping_history")
    return history.union(
        materialize_to_parquet(
            live.filter("is_object").select(schemas.SHOPPING_SCHEMA.names)
        )
    )


def _export_sort_key() -> Column:
    """Build a sort key from the date (nulls last) and input partition id, which splits skewed days.

    Both are packed into one number, which Spark sorts much faster than two columns with many ties.
    """
    epoch_day = F.coalesce(
        F.unix_date("invoice_date").cast("bigint"), F.lit(_INT_LIMIT)
    )
    return epoch_day * _INT_LIMIT + F.spark_partition_id()


def _sort_for_export(lines: DataFrame) -> DataFrame:
    """Normalize and sort lines for export. Only dates are read eagerly, to find file boundaries."""
    lines = lines.select(schemas.SHOPPING_SCHEMA.names).withColumn(
        "price", finite_or_null(F.col("price"))
    )
    keyed = lines.replace("", None).withColumn("place", _export_sort_key())
    partitioned = (
        RangePartitioner.measured(keyed, "place")
        .deal(keyed)
        .drop(RANGE_PARTITION_COLUMN)
    )
    return partitioned.sortWithinPartitions("place").drop("place")


class SalesExport:
    """Numbered CSV files with a header and ISO dates, stored in `<destination>/sales`."""

    def __init__(self, spark: SparkSession, destination: str):
        self._spark = spark
        self.folder = files.ReplaceableFolder(spark, f"{destination}/sales")
        self._unfinished: tuple[DataFrame, DataFrame] | None = None

    def replace(self, lines: DataFrame) -> None:
        """Export invoice lines sorted by date (nulls last) and print a preview.

        Empty strings and non-finite prices are written as null. On failure, the previous export
        is left intact and the call is safe to retry. A retry with the same DataFrame reuses the
        computed partition boundaries.
        """
        if self._unfinished is None or self._unfinished[0] is not lines:
            self._unfinished = lines, _sort_for_export(lines)
        _, sorted_lines = self._unfinished
        self.folder.replace(lambda path: self.write_files(sorted_lines, path))
        self._unfinished = None
        preview_rows = read_first_csv_rows(
            self._spark, self.folder.path, schemas.SHOPPING_SCHEMA, PREVIEW_ROWS
        )
        print_table(
            f"Exported to {self.folder.path}",
            schemas.SHOPPING_SCHEMA.names,
            preview_rows,
        )

    def write_files(self, sorted_lines: DataFrame, path: str) -> None:
        """Write sorted lines to a staging folder that is not yet visible to readers."""
        write_csv(sorted_lines, path)

    def read(self) -> DataFrame:
        """Read the exported lines, adding a global zero-based `row_index` in file order."""
        lines = read_csv(self._spark, self.folder.path, schemas.SHOPPING_SCHEMA)
        indexed = with_row_index_across_files(lines, "_metadata.file_name", "row_index")
        return indexed.select("row_index", *schemas.SHOPPING_SCHEMA.names)
