"""Online sales reports by customer source and state.

Inner join semantics apply: an order counts once per account row with the same customer ID, and
unmatched orders are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import finite_or_null
from tillstream.functions.times import month_start
from tillstream.operators.accounts import AccountLookup, group_accounts
from tillstream.operators.columns import filter_not_null
from tillstream.operators.orders import get_priced_orders, cast_order_fields
from tillstream.sources.tables import read_table


def sales_by_source_state(spark: SparkSession, tables: str) -> DataFrame:
    """Sum order totals from the orders file by customer source and state."""
    orders = cast_order_fields(
        read_table(spark, tables, "order_csv_rows"), "customer_id", "total"
    )
    account_lookup = AccountLookup(read_table(spark, tables, "customer_accounts"))
    return account_lookup.add_up(orders, total_sum_amount=F.col("total")).drop(
        "order_count"
    )


def source_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate orders, buyers, sales, refunds and discount usage by customer source and month."""
    orders = filter_not_null(
        read_table(spark, tables, "order_history"), "customer_id", "created_at"
    )
    monthly_totals = (
        get_priced_orders(orders)
        .groupBy("customer_id", month_start(F.col("created_at")).alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("cents").alias("cents"),
            F.count_if(F.col("cents") < 0).alias("refunds"),
            F.count_if(finite_or_null(F.col("discount")) > 0).alias("discounted"),
        )
    )
    customer_sources = group_accounts(
        read_table(spark, tables, "customer_accounts"), "source"
    )
    orders, sales_cents, refund_count, discounted_count = (
        F.sum(F.col(name) * F.col("account_rows"))
        for name in ("orders", "cents", "refunds", "discounted")
    )
    return (
        monthly_totals.join(customer_sources, "customer_id")
        .groupBy("source", "month_start")
        .agg(
            orders.alias("order_count"),
            F.count("*").alias("buyer_count"),
            sales_cents.alias("sales_cents"),
            (sales_cents / orders).alias("average_order_cents"),
            refund_count.alias("refund_count"),
            (discounted_count / orders).alias("discounted_share"),
        )
    )
