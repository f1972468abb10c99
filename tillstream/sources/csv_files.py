"""Read and write CSV files with a header: raw exports, prepared rows, orders and customers."""

import re
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import files, schemas
from tillstream.functions.numbers import parse_whole
from tillstream.operators.ordering import (
    BLOCK_COLUMN,
    checkpoint_row_order,
    with_row_index,
)
from tillstream.sources.tables import build_file_stream_reader

# Quotes are escaped by doubling. Leading and trailing whitespace and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so their size is capped.
MAX_ROWS_PER_FILE = 1_000_000

CUSTOMER_COLUMNS = ("id", "source", "state")


def write_csv(
    df: DataFrame, directory: str, rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write `df` as CSV to a new directory. The part files are numbered in row order."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(directory)


def _file_sort_key(path: str) -> Column:
    """Zero-pad the numbers in a path column so that `part-100000` sorts after `part-99999`."""
    padded = F.regexp_replace(path, r"\d+", "0" * 19 + "$0")
    return F.regexp_replace(padded, r"0*(\d{20,})", "$1")


def with_row_index_across_files(
    df: DataFrame, file_column: str, index_column: str
) -> DataFrame:
    """Add a zero-based row index across files, in natural sort order of the file names.

    `file_column` identifies each row's file. A file's rows must still be contiguous, in read order.
    """
    return with_row_index(
        checkpoint_row_order(df, F.col(file_column)),
        index_column,
        block_order=_file_sort_key(BLOCK_COLUMN),
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files, applying `schema` by column position or inferring it if omitted."""
    reader = spark.read.options(**_CSV_OPTIONS, recursiveFileLookup=True)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_first_csv_rows(
    spark: SparkSession, directory: str, schema: StructType, limit: int
) -> list[Row]:
    """Return the first `limit` rows written by `write_csv`, opening only the files needed."""
    file_names = files.list_folder(spark, directory)
    file_names.sort(
        key=lambda name: [int(number) for number in re.findall(r"\d+", name)]
    )
    file_heads = (
        read_csv(spark, f"{directory}/{name}", schema).take(limit)
        for name in file_names
    )
    return list(islice(chain.from_iterable(file_heads), limit))


def stream_csv(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files from a directory, applying `schema` by position regardless of the header."""
    return (
        build_file_stream_reader(spark, schema, files_per_batch)
        .options(**_CSV_OPTIONS)
        .csv(directory)
    )


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read the customers file, which must have `id`, `source` and `state` (case-insensitive).

    Only the id is cast. Inferring the other types would cost a second pass and could turn
    a state code such as `007` into a number.
    """
    customers = spark.read.options(**_CSV_OPTIONS).csv(path)
    customers = customers.toDF(*(name.lower() for name in customers.columns))
    missing = [name for name in CUSTOMER_COLUMNS if name not in customers.columns]
    if missing:
        raise ValueError(
            f"the customers file {path} lacks the columns {', '.join(missing)}"
        )
    return customers.withColumn("id", parse_whole(F.col("id")))


def read_numbered_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's text lines, numbered from 1 per file. Large files are read in parallel."""
    lines = spark.read.text(directory).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )
    checkpointed_lines = checkpoint_row_order(lines, F.col("file_block_start"))
    indexed_lines = with_row_index(checkpointed_lines, "line_index", ["file_name"])
    return indexed_lines.withColumn("line_no", F.col("line_index") + 1).select(
        schemas.TEXT_LINES_SCHEMA.names
    )
