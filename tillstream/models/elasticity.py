"""Price elasticity of demand, estimated from invoice line quantities and unit prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite
from tillstream.sources.tables import read_table

MIN_ROWS = 30


def category_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit an OLS regression of ln(quantity) on ln(price) per category in a single aggregation."""
    price = F.col("price")
    quantity = F.col("quantity")
    invoice_lines = read_table(spark, tables_dir, "shopping_history")
    valid_lines = invoice_lines.filter((price > 0) & is_finite(price) & (quantity > 0))
    x, y = F.log(price), F.log(quantity)
    has_variance = (F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))
    fits = valid_lines.groupBy("category").agg(
        F.count("*").alias("row_count"),
        F.regr_slope(y, x).alias("elasticity"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
        has_variance.alias("varies"),
    )
    return fits.filter((F.col("row_count") >= MIN_ROWS) & F.col("varies")).drop(
        "varies"
    )
