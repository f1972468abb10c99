"""Market basket analysis: basket sizes, basket values and category co-occurrence."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import null_safe_join
from tillstream.operators.quantiles import compute_exact_quantiles, value_counts
from tillstream.operators.sales import invoice_month, sales, summarize_sales
from tillstream.operators.shoppers import build_category_baskets
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed

# A frequent itemset needs at least MIN_BASKETS baskets and a support of 1 / MIN_SUPPORT_DIVISOR.
MIN_BASKETS = 5
MIN_SUPPORT_DIVISOR = 1000


def mall_basket_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute basket size and value per mall and month, with exact median and 90th percentile.

    Invoice numbers get reused, so a basket is identified by invoice number, mall and date.
    """
    keys = ["shopping_mall", "month_start"]
    lines = read_table(spark, tables, "shopping_history")
    sales_df = sales(lines, "invoice_no", "invoice_date").select("*", invoice_month())
    baskets = summarize_sales(sales_df, "invoice_no", "invoice_date", *keys)
    revenue_counts = value_counts(baskets, keys, F.col("revenue"))
    quantiles = compute_exact_quantiles(
        revenue_counts, keys, median_value=0.5, p90_value=0.9
    )
    basket_count = F.col("value_count")
    return null_safe_join(summarize_sales(sales_df, *keys), quantiles, keys).select(
        *keys,
        basket_count.alias("basket_count"),
        (F.col("sale_count") / basket_count).alias("average_lines"),
        (F.col("revenue") / basket_count).alias("average_value"),
        "median_value",
        "p90_value",
    )


def category_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute support, confidence and lift for each pair of categories that share an invoice."""
    baskets = build_category_baskets(read_table(spark, tables, "shopping_history"))
    # Pre-aggregate identical baskets so that only the few distinct category sets are exploded.
    itemset_counts = baskets.groupBy("categories").agg(F.count("*").alias("baskets"))
    total_baskets = itemset_counts.agg(F.sum("baskets")).scalar()
    pair_counts = (
        itemset_counts.withColumn("category_a", F.explode_outer("categories"))
        .withColumn("category_b", F.explode_outer("categories"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("baskets").alias("basket_count"))
    )
    is_self_pair = F.col("category_a") == F.col("category_b")

    def count_baskets_with(category_col: str) -> Column:
        return F.max(F.when(is_self_pair, F.col("basket_count"))).over(
            Window.partitionBy(category_col)
        )

    confidence = F.col("basket_count") / count_baskets_with("category_a")
    metrics = {
        "support": F.col("basket_count") / total_baskets,
        "confidence": confidence,
        "lift": confidence / (count_baskets_with("category_b") / total_baskets),
    }
    return pair_counts.withColumns(metrics).filter(~is_self_pair)


def frequent_category_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Mine frequent category itemsets of any size from invoices using FP-growth."""
    baskets = checkpointed(
        build_category_baskets(read_table(spark, tables, "shopping_history"))
    )
    total_baskets = baskets.count()
    min_count = max(MIN_BASKETS, -(-total_baskets // MIN_SUPPORT_DIVISOR))
    # FP-growth rounds minSupport up to a count; subtract half a basket so it does not overshoot.
    min_support = (min_count - 0.5) / max(total_baskets, min_count)
    itemsets = (
        FPGrowth(itemsCol="categories", minSupport=min_support)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(total_baskets)).alias("support"),
    )
