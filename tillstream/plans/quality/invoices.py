"""Detect invoice numbers reused across purchases, which would merge unrelated baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.columns import filter_not_null
from tillstream.sources.tables import read_table

_PURCHASE_KEYS = ("invoice_no", "customer_id", "invoice_date")


def invoice_number_reuse(spark: SparkSession, tables: str) -> DataFrame:
    """Return invoice numbers associated with multiple customers or dates.

    A purchase is identified by invoice number, customer and date. Lines with a null key are
    excluded because they are not evidence of reuse.
    """
    lines = filter_not_null(
        read_table(spark, tables, "shopping_history"), *_PURCHASE_KEYS
    )
    purchases = lines.groupBy(*_PURCHASE_KEYS).agg(F.count("*").alias("lines"))
    invoice_stats = purchases.groupBy("invoice_no").agg(
        F.count("*").alias("purchase_count"),
        F.sum("lines").alias("line_count"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )
    return invoice_stats.filter(F.col("purchase_count") > 1)
