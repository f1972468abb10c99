"""Reports on shopper demographics, customer value and transitions between malls."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.columns import filter_not_null
from tillstream.operators.ordering import top_n_per_group
from tillstream.operators.quantiles import (
    RankFunction,
    compute_order_statistics,
    value_counts,
)
from tillstream.operators.sales import age_band, sales, summarize_sales
from tillstream.operators.shoppers import compute_shopper_rfm
from tillstream.sources.tables import read_table

TOP_SHOPPERS = 10
NUM_SCORE_BUCKETS = 5


def demographic_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate sales by gender, age band and category.

    A `preference` above 1 means the category has a larger share of sales in the group than overall.
    """
    sales_df = sales(read_table(spark, tables, "shopping_history"))
    # Pre-aggregate so the windows process only a few thousand rows, regardless of sales volume.
    aggregated = summarize_sales(
        sales_df, "gender", age_band().alias("age_band"), "category"
    ).drop("units")

    def count_sales_by(*keys: str) -> Column:
        return F.sum("sale_count").over(Window.partitionBy(*keys))

    share_in_group = F.col("sale_count") / count_sales_by("gender", "age_band")
    return aggregated.withColumns(
        {
            "average_total": F.col("revenue") / F.col("sale_count"),
            "preference": share_in_group
            / (count_sales_by("category") / count_sales_by()),
        }
    )


def top_shoppers_per_mall(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten shoppers by revenue for each mall."""
    keys = ("shopping_mall", "customer_id")
    spending = summarize_sales(
        sales(read_table(spark, tables, "shopping_history"), *keys), *keys
    )
    top_shoppers = top_n_per_group(
        spending.withColumn("revenue", F.round("revenue", 2)),
        ["shopping_mall"],
        [F.desc("revenue"), "customer_id"],
        TOP_SHOPPERS,
    )
    return top_shoppers.select(
        "shopping_mall", "place", "customer_id", "sale_count", "revenue"
    )


def with_quintile_scores(df: DataFrame, **metrics: Column) -> DataFrame:
    """Add a quintile score per metric: 1 + floor(5w / n), where w of the n rows have a lower value.

    A row is above a quintile boundary if and only if it exceeds the value at that boundary's rank,
    so four exact thresholds per metric avoid a global ranking.
    """

    def make_rank_function(bucket: int) -> RankFunction:
        return lambda row_count: F.ceil(row_count * bucket / NUM_SCORE_BUCKETS) - 1

    ranks = {
        f"step_{bucket}": make_rank_function(bucket)
        for bucket in range(1, NUM_SCORE_BUCKETS)
    }
    values = df.select(
        [metric.cast("double").alias(name) for name, metric in metrics.items()]
    )
    counts = value_counts(
        values.unpivot([], None, "score", "value"), ["score"], F.col("value")
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for thresholds in compute_order_statistics(counts, ["score"], ranks).collect():
        for bucket in ranks:
            scores[thresholds.score] += (
                metrics[thresholds.score] > thresholds[bucket]
            ).cast("int")
    return df.withColumns(scores)


def shopper_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each shopper from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shoppers = compute_shopper_rfm(read_table(spark, tables, "shopping_history"))
    return with_quintile_scores(
        shoppers.withColumn("revenue", F.round("revenue", 2)),
        r_score=-F.col("recency_days"),
        f_score=F.col("visit_days"),
        m_score=F.col("revenue"),
    )


def mall_switching(spark: SparkSession, tables: str) -> DataFrame:
    """Return mall-to-mall transition counts, shares and average days between consecutive visits."""
    visit_keys = ("customer_id", "invoice_date", "shopping_mall")
    lines = filter_not_null(read_table(spark, tables, "shopping_history"), *visit_keys)
    # Deduplicating visits by mall and day bounds the window partition, even for the walk-in card.
    customer_window = Window.partitionBy("customer_id").orderBy(
        "invoice_date", "shopping_mall"
    )
    transitions = (
        lines.select(*visit_keys)
        .distinct()
        .select(
            F.col("shopping_mall").alias("from_mall"),
            F.lead("shopping_mall").over(customer_window).alias("to_mall"),
            F.datediff(
                F.lead("invoice_date").over(customer_window), "invoice_date"
            ).alias("gap_days"),
        )
    )
    by_mall_pair = filter_not_null(transitions, "to_mall").groupBy(
        "from_mall", "to_mall"
    )
    share = F.col("move_count") / F.sum("move_count").over(
        Window.partitionBy("from_mall")
    )
    return by_mall_pair.agg(
        F.count("*").alias("move_count"), F.avg("gap_days").alias("average_gap_days")
    ).select(
        "from_mall", "to_mall", "move_count", share.alias("share"), "average_gap_days"
    )
