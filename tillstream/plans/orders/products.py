"""Product reports: top sellers by state, ABC classification and co-purchase families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE
from tillstream.operators.accounts import AccountLookup
from tillstream.operators.columns import filter_not_null
from tillstream.operators.families import find_family_roots
from tillstream.operators.ordering import (
    sort_into_blocks,
    top_n_per_group,
    with_running_sums,
)
from tillstream.operators.orders import get_priced_orders
from tillstream.sources.tables import read_table

TOP_PRODUCTS = 5
NEIGHBOUR_GAP_SECONDS = 30 * MINUTE

# A product gets the first class whose threshold exceeds the cumulative sales percentage of all
# higher-ranked products.
A_CLASS_PERCENT = 80
B_CLASS_PERCENT = 95


def _read_product_orders(spark: SparkSession, tables: str) -> DataFrame:
    return get_priced_orders(
        filter_not_null(read_table(spark, tables, "order_history"), "product_id")
    )


def top_products_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five products by sales amount for each customer state."""
    state_lookup = AccountLookup(
        read_table(spark, tables, "customer_accounts"), ["state"]
    )
    totals = state_lookup.add_up(
        _read_product_orders(spark, tables), "product_id", sales_cents=F.col("cents")
    )
    ranked = top_n_per_group(
        totals, ["state"], [F.desc("sales_cents"), "product_id"], TOP_PRODUCTS
    )
    return ranked.select("state", "place", "product_id", "order_count", "sales_cents")


def product_abc_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    sort_order = [F.desc("sales_cents"), F.asc("product_id")]
    by_product = _read_product_orders(spark, tables).groupBy("product_id")
    totals = by_product.agg(F.sum("cents").alias("sales_cents")).filter(
        F.col("sales_cents") > 0
    )
    blocks = sort_into_blocks(totals, *sort_order)

    # Use decimals to keep threshold comparisons exact and avoid overflow in the sums.
    cents = F.col("sales_cents").cast("decimal(20, 0)")
    ranked = with_running_sums(blocks, [], sort_order, place=F.lit(1), so_far=cents)
    ranked = ranked.withColumn("all_cents", blocks.agg(F.sum(cents)).scalar())
    scaled_prior_cents = (F.col("so_far") - cents) * 100
    total_cents = F.col("all_cents")
    abc_class = (
        F.when(scaled_prior_cents < total_cents * A_CLASS_PERCENT, "A")
        .when(scaled_prior_cents < total_cents * B_CLASS_PERCENT, "B")
        .otherwise("C")
    )
    share = (F.col("so_far").cast("double") / total_cents).alias("cumulative_share")
    return ranked.select(
        "product_id", "place", "sales_cents", share, abc_class.alias("abc_class")
    )


def product_families(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster products into families, linking each to the one most often in an adjacent order."""
    members = find_family_roots(
        read_table(spark, tables, "order_history"), NEIGHBOUR_GAP_SECONDS
    )
    families = members.groupBy("root").agg(
        F.min("product_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return members.join(families, "root").drop("root")
