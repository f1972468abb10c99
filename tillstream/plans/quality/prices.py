"""Unit price distributions per category, and outliers that may be data entry errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite
from tillstream.operators.joins import LookupTable
from tillstream.operators.quantiles import compute_exact_quantiles, value_counts
from tillstream.operators.sales import price_band
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed

# Tukey's outer fences: this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3


def _read_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopping_history").filter(
        is_finite(F.col("price"))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines whose unit price is outside their category's outer fences."""
    lines = _read_priced_lines(spark, data_dir).select(
        "invoice_no", "invoice_date", "shopping_mall", "category", "price"
    )
    price_counts = value_counts(lines, ["category"], F.col("price"))
    fence_margin = IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    fences = compute_exact_quantiles(
        price_counts, ["category"], q25=0.25, q75=0.75
    ).select(
        "category",
        (F.col("q25") - fence_margin).alias("lower_fence"),
        (F.col("q75") + fence_margin).alias("upper_fence"),
    )
    lines_with_fences = LookupTable(checkpointed(fences), "category").join(lines)
    return lines_with_fences.filter(
        ~F.col("price").between(F.col("lower_fence"), F.col("upper_fence"))
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of unit prices per category, with bands that double in width."""
    band_counts = (
        _read_priced_lines(spark, data_dir)
        .groupBy("category", price_band().alias("band_start"))
        .agg(F.count("*").alias("row_count"))
    )
    category_window = Window.partitionBy("category")
    category_total = F.sum("row_count").over(category_window)
    return band_counts.withColumns(
        {
            "share": F.col("row_count") / category_total,
            "cumulative_share": F.sum("row_count").over(
                category_window.orderBy("band_start")
            )
            / category_total,
        }
    )
