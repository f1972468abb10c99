"""Basic profiling of the sales data: duplicates, nulls, types, statistics and a preview."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators import profile
from tillstream.sources.tables import read_table

EARLIEST_ROWS = 10


def shopping_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines that are exact duplicates of another line."""
    return profile.duplicate_count(read_table(spark, data_dir, "shopping_history"))


def shopping_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in each column of the sales data."""
    counts = profile.with_null_counts(shopping_table_info(spark, data_dir))
    return counts.select("column_name", "null_count", "null_share")


def shopping_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the sales data with their position, type and non-null count."""
    return profile.get_table_info(read_table(spark, data_dir, "shopping_history"))


def shopping_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for age, quantity, price and invoice date."""
    return profile.describe(read_table(spark, data_dir, "shopping_history"))


def shopping_earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest invoice lines, using the other columns as tiebreakers."""
    lines = read_table(spark, data_dir, "shopping_history")
    sort_keys = [
        F.asc_nulls_last(name)
        for name in dict.fromkeys(["invoice_date", *lines.columns])
    ]
    # Runs as a top-N per task, which avoids a full sort and leaves only ten rows for the window.
    earliest = lines.orderBy(sort_keys).limit(EARLIEST_ROWS)
    row_index = (F.row_number().over(Window.orderBy(sort_keys)) - 1).cast("bigint")
    return earliest.select(row_index.alias("row_index"), "*")
