"""Derive sales from invoice lines: line totals, weekdays and common aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.numbers import finite_or_null, is_finite
from tillstream.functions.times import month_start, weekday_name
from tillstream.operators.columns import filter_not_null

# Sales table schema. `load_path` records how a row was ingested: "live", "backfill" or "history".
SALES_SCHEMA = (
    f"{schemas.POSITION_DDL}, {schemas.to_ddl(schemas.SHOPPING_SCHEMA)}, "
    "batch_id int, total float, day_of_week string, load_path string"
)

# Negative ages and ages above this limit are placeholders.
MAX_AGE = 120


def line_total() -> Column:
    """Return price times quantity as a 32-bit float, regardless of ANSI mode."""
    return F.col("price") * F.col("quantity").cast("float")


def invoice_month() -> Column:
    """Return the first day of the invoice month as `month_start`."""
    return month_start(F.col("invoice_date")).alias("month_start")


def age_band() -> Column:
    """Round the shopper's age down to a multiple of 10. Placeholder ages become null."""
    age = F.col("age")
    return F.when(age.between(0, MAX_AGE), age - age % 10)


def price_band() -> Column:
    """Round a finite price down to a power of two, or to 0 if it is below 1."""
    price = finite_or_null(F.col("price"))
    # The logarithm only finds the nearest power of two; the comparison makes the result exact.
    nearest = F.pow(2.0, F.rint(F.log2(price)))
    return F.when(price < 1, 0.0).when(nearest > price, nearest / 2).otherwise(nearest)


def is_incomplete() -> Column:
    """Return whether an invoice line has a null required field or a NaN price."""
    has_missing = F.isnan("price")
    for name in schemas.REQUIRED_SHOPPING_FIELDS:
        has_missing |= F.col(name).isNull()
    return has_missing


def enrich_sales(lines: DataFrame) -> DataFrame:
    """Add `total` and `day_of_week`. Each is null if any of its inputs is null."""
    return lines.withColumns(
        {"total": line_total(), "day_of_week": weekday_name(F.col("invoice_date"))}
    )


def sales(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Keep lines with a finite `total` and non-null `required_cols`, including duplicates and returns."""
    with_totals = filter_not_null(lines, *required_cols).withColumn(
        "total", line_total()
    )
    return with_totals.filter(is_finite(F.col("total")))


def get_live_sales(lines: DataFrame) -> DataFrame:
    """Return decoded messages with a finite price and a non-null quantity, adding `total`."""
    valid_lines = filter_not_null(lines, "quantity").filter(is_finite(F.col("price")))
    return valid_lines.withColumn("total", line_total())


def summarize_sales(sales_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate `sale_count`, `units` and `revenue` (summed in double precision) per group."""
    return sales_df.groupBy(*keys).agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        F.sum("total").alias("revenue"),
    )


def mall_days(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Aggregate sales by mall and date. Output size scales with dates, not sales volume."""
    return summarize_sales(
        sales(lines, "invoice_date", *required_cols), "shopping_mall", "invoice_date"
    )
