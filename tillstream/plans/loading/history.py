"""Load and clean historical invoice lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.numbers import finite_or_null, is_finite
from tillstream.operators.cuts import RANGE_PARTITION_COLUMN, RangePartitioner
from tillstream.operators.sales import (
    MAX_AGE,
    SALES_SCHEMA,
    enrich_sales,
    invoice_month,
    is_incomplete,
)
from tillstream.reporting import require_equal_counts
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.tables import publish
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.workspace import resolve_output_dir

# Duplicates just below the hot-key threshold can double a range, and both the sort and the window
# buffer them. Even then, a task holds no more rows than one shuffle partition would.
_RANGES_PER_PARTITION = 4


def load_history(
    lines: DataFrame, sales_table: Store, load_name: str = "history"
) -> DataFrame:
    """Append invoice lines to the sales table in the live ingest format and return them.

    Non-finite prices and totals become null for database compatibility. The load is idempotent
    per `load_name`. Raises if the input and loaded row counts differ.
    """
    batch = Batch(load_name)
    enriched = enrich_sales(lines.withColumn("price", finite_or_null(F.col("price"))))
    sales_df = enriched.withColumns(
        {
            "total": finite_or_null(F.col("total")),
            "partition_id": F.lit(None).cast("int"),
            "msg_offset": F.lit(None).cast("bigint"),
            "batch_id": F.lit(None).cast("int"),
            "load_path": F.lit("history"),
        }
    )
    sales_table.append(sales_df, batch)
    loaded = sales_table.read(batch)
    require_equal_counts(input_rows=lines.count(), loaded_rows=loaded.count())
    return loaded.select(enriched.columns)


def shopping_history_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Bulk-load historical invoice lines into the sales table, adding line total and weekday."""
    table = FolderStore(
        spark, resolve_output_dir(spark, output), schemas.SALES_TABLE, SALES_SCHEMA
    )
    return load_history(read_table(spark, tables, "shopping_history"), table)


def _validation_status() -> Column:
    return (
        F.when(is_incomplete(), "missing_required")
        .when(F.col("price") <= 0, "bad_price")
        .when(F.col("quantity") == 0, "bad_quantity")
        .when(~F.col("age").between(0, MAX_AGE), "bad_age")
        .otherwise("ok")
    )


def _deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    """Deduplicate rows and count their `copies`, using one sort on all columns and no hash table."""
    window = Window.partitionBy(lines.columns).orderBy(F.lit(0))
    window_exprs = {
        "copies": F.count("*").over(window),
        "copy": F.row_number().over(window),
    }
    return lines.withColumns(window_exprs).filter(F.col("copy") == 1).drop("copy")


def validate(lines: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate invoice lines, adding their number of `copies` and validation `status`.

    If the input is already partitioned by extra columns that all duplicates share, pass them as
    `partition_cols` to avoid another shuffle. The output keeps those columns and is sorted by them
    within partitions, so a writer need not sort again.
    """
    keys = [*partition_cols, *schemas.SHOPPING_SCHEMA.names]
    lines = lines.withColumn("price", finite_or_null(F.col("price")))
    if partition_cols:
        deduplicated = _deduplicate_with_counts(lines.select(keys))
    else:
        deduplicated = lines.groupBy(keys).agg(F.count("*").alias("copies"))
    return deduplicated.withColumn("status", _validation_status())


def _partition_valid_lines_by_month(lines: DataFrame) -> DataFrame:
    """Return distinct valid lines with their month, partitioned into date ranges or partial days."""
    # A single shuffle both co-locates duplicates and limits the number of months per task.
    epoch_day = F.unix_date("invoice_date").cast("bigint")
    range_key = epoch_day * 2**32 + F.hash(*schemas.SHOPPING_SCHEMA.names)
    keyed = lines.filter(
        is_finite(F.col("price")) & (_validation_status() == "ok")
    ).withColumn("place", range_key)
    partitioner = RangePartitioner.measured(keyed, "place", _RANGES_PER_PARTITION)
    partitioned = partitioner.deal(keyed.filter(~partitioner.is_hot())).select(
        "*", invoice_month()
    )
    # Hot keys have too many duplicates for one task, so pre-aggregate them before the shuffle.
    hot_key_lines = validate(keyed.filter(partitioner.is_hot())).select(
        "*", invoice_month()
    )
    return (
        validate(partitioned, "month_start", RANGE_PARTITION_COLUMN)
        .drop(RANGE_PARTITION_COLUMN)
        .unionByName(hot_key_lines)
    )


def shopping_validate_clean(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate invoice lines and split them into clean and quarantine tables."""
    output = resolve_output_dir(spark, output)
    lines = read_table(spark, tables, "shopping_history")
    valid_lines = _partition_valid_lines_by_month(lines)
    clean = publish(
        valid_lines, f"{output}/clean_lines", divided_by="month_start", rebalance=False
    )
    # The status filter is pushed down to the scan, so each line is shuffled for only one table.
    invalid_lines = validate(lines).filter(F.col("status") != "ok")
    quarantine = publish(invalid_lines, f"{output}/quarantined_lines")
    return clean.drop("month_start").unionByName(quarantine)
