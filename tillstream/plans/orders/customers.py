"""Cohort retention and lifetime value reports for online customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import HOUR, month_start, seconds
from tillstream.operators.accounts import group_accounts
from tillstream.operators.columns import filter_not_null
from tillstream.operators.joins import LookupTable
from tillstream.operators.orders import get_priced_orders
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed

EARLY_PERIOD_SECONDS = 90 * 24 * HOUR


def customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    orders = filter_not_null(
        read_table(spark, tables, "order_history"), "customer_id", "created_at"
    )
    # Each customer's set of months is combined map-side and is bounded by the date range.
    customer_months = orders.groupBy("customer_id").agg(
        F.collect_set(month_start(F.col("created_at"))).alias("months")
    )
    cohort = F.col("cohort_month")
    month = F.col("month")
    month_offset = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    cohort_activity = (
        customer_months.withColumn("cohort_month", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy(cohort, month_offset.alias("month_offset"))
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return cohort_activity.select(
        cohort,
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def customer_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    """Return lifetime sales and order activity per account, including accounts with no orders."""
    history = read_table(spark, tables, "order_history")
    orders = get_priced_orders(filter_not_null(history, "customer_id", "created_at"))
    orders = orders.withColumn("day", F.col("created_at").cast("date"))
    cutoff = F.col("first_order_at") + seconds(EARLY_PERIOD_SECONDS)

    # Pre-aggregate by customer and day to bound the window partition of the skewed guest account.
    daily_orders = orders.groupBy("customer_id", "day").agg(
        F.count("*").alias("orders"),
        F.sum("cents").alias("cents"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    daily_orders = daily_orders.withColumns(
        {
            "first_order_at": F.first("first_at").over(customer_window),
            "gap_days": F.datediff("day", F.lag("day").over(customer_window)),
        }
    )
    spans_cutoff = (F.col("first_at") < cutoff) & (F.col("last_at") >= cutoff)
    buyers = checkpointed(
        daily_orders.groupBy("customer_id").agg(
            F.sum("orders").alias("order_count"),
            F.sum("cents").alias("sales_cents"),
            F.min("first_at").alias("first_order_at"),
            F.max("last_at").alias("last_order_at"),
            sum_or_zero(F.when(F.col("last_at") < cutoff, F.col("cents"))).alias(
                "early_cents"
            ),
            F.max(F.when(spans_cutoff, F.col("day"))).alias("day"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )

    # Order-level detail is only needed for days with orders on both sides of the 90-day cutoff.
    cutoff_days = filter_not_null(buyers, "day").select(
        "customer_id", "day", "first_order_at"
    )
    cutoff_day_sales = (
        LookupTable(cutoff_days, "customer_id", "day")
        .join(orders)
        .filter(F.col("created_at") < cutoff)
        .groupBy("customer_id")
        .agg(F.sum("cents").alias("remainder_cents"))
    )
    accounts = group_accounts(read_table(spark, tables, "customer_accounts"))
    joined = accounts.join(buyers, "customer_id", "left").join(
        cutoff_day_sales, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        F.zeroifnull("order_count").alias("order_count"),
        F.zeroifnull("sales_cents").alias("sales_cents"),
        "first_order_at",
        "last_order_at",
        (F.zeroifnull("early_cents") + F.zeroifnull("remainder_cents")).alias(
            "first_90d_cents"
        ),
        "longest_gap_days",
    )
