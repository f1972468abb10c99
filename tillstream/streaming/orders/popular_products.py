"""Approximate the most frequently ordered products, using memory independent of catalogue size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.columns import filter_not_null
from tillstream.sinks.tables import ReplaceableTable
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import stream_table
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    start_aggregate_updates,
)
from tillstream.workspace import resolve_output_dir

POPULAR_SCHEMA = "product_id bigint, order_estimate bigint, all_orders bigint"

# This many counters keeps the estimation error below 0.03% of all orders. A 0.45% threshold
# therefore includes every product with a true share of at least 0.5%, and none below 0.4%.
MAX_TRACKED_PRODUCTS = 10_000
MIN_ORDER_SHARE = 0.0045


def start_popular_products(
    orders: DataFrame,
    table: ReplaceableTable,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Overwrite the table after each micro-batch. The only state is one frequent-items sketch."""
    top_k = math.ceil(1 / MIN_ORDER_SHARE) * 2
    top_products = F.expr(f"approx_top_k(product_id, {top_k}, {MAX_TRACKED_PRODUCTS})")
    sketch = filter_not_null(orders, "product_id").agg(
        top_products.alias("leaders"), F.count("*").alias("all_orders")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        products = batch_df.select(F.inline("leaders"), "all_orders").toDF(
            *table.schema.names
        )
        is_popular = F.col("order_estimate") >= MIN_ORDER_SHARE * F.col("all_orders")
        table.log.remove_superseded()
        table.replace(products.filter(is_popular), batch)

    return start_aggregate_updates(
        sketch, write_batch, checkpoint, interval, output_mode="complete"
    )


def frequent_products_approx(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return estimated order counts for products with roughly 0.5% or more of all orders."""
    output = resolve_output_dir(spark, output)
    table = ReplaceableTable(spark, f"{output}/popular_products", POPULAR_SCHEMA)
    orders = stream_table(spark, tables, "order_history")
    start_popular_products(
        orders, table, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read()
