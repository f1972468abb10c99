"""Match refunds to purchases, since refunds do not reference the original order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.joins import LookupTable
from tillstream.operators.ordering import (
    BLOCK_COLUMN,
    sort_into_blocks,
    with_previous_row,
    with_running_sums,
)
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed

_ITEM_KEYS = ("customer_id", "product_id")
# On timestamp ties, purchases sort before refunds, and the largest purchase is the last of them.
_SORT_COLUMNS = (*_ITEM_KEYS, "created_at", "is_refund", "quantity", "order_id")
_REFUND_COLUMNS = ("order_id", *_ITEM_KEYS, "created_at", "quantity")


def match_refunds(orders: DataFrame) -> DataFrame:
    """Match each refund to the customer's latest purchase of that product as of the refund time.

    `refunded_units` is the running total of units refunded against the purchase. `status` is
    "untraceable" if the customer, product or timestamp is null, "no_purchase" if nothing matches,
    "exceeds_purchase" if `refunded_units` exceeds the purchased quantity, and otherwise "matched".
    Duplicate rows count once. Purchases and refunds are sorted together to avoid joining each
    refund to every purchase of a high-volume customer.
    """
    transactions = orders.filter(F.col("quantity") != 0).withColumn(
        "is_refund", F.col("quantity") < 0
    )
    is_traceable = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*_ITEM_KEYS, "created_at"))
    )
    untraceable = (
        transactions.filter(F.col("is_refund") & ~is_traceable)
        .select(*_REFUND_COLUMNS)
        .distinct()
    )
    refunds = checkpointed(
        _with_last_purchase(transactions.filter(is_traceable).select(*_SORT_COLUMNS))
    )

    purchase = F.col("purchase")
    units = F.when(purchase.isNotNull(), -F.col("quantity").cast("bigint"))
    status = (
        F.when(purchase.isNull(), "no_purchase")
        .when(F.col("refunded_units") > purchase["quantity"], "exceeds_purchase")
        .otherwise("matched")
    )
    traced = with_running_sums(
        refunds, ["purchase"], _SORT_COLUMNS, refunded_units=units
    ).select(
        *_REFUND_COLUMNS,
        purchase["order_id"].alias("purchase_order_id"),
        purchase["created_at"].alias("purchased_at"),
        "refunded_units",
        status.alias("status"),
    )
    flagged = untraceable.withColumn("status", F.lit("untraceable"))
    return traced.unionByName(flagged, allowMissingColumns=True)


def _with_last_purchase(transactions: DataFrame) -> DataFrame:
    """Return refunds in sorted blocks with the latest prior `purchase` by customer and product."""
    refund_keys = LookupTable(
        checkpointed(transactions.filter("is_refund").select(*_ITEM_KEYS).distinct()),
        *_ITEM_KEYS,
    )
    blocks = sort_into_blocks(refund_keys.join(transactions).distinct(), *_SORT_COLUMNS)
    refunds = with_previous_row(
        blocks, *_SORT_COLUMNS, among=~F.col("is_refund")
    ).filter("is_refund")
    previous = F.col("previous")
    same_customer, same_product = (previous[name] == F.col(name) for name in _ITEM_KEYS)
    purchase = F.when(same_customer & same_product, previous)
    return refunds.select(BLOCK_COLUMN, *_SORT_COLUMNS, purchase.alias("purchase"))


def order_refund_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Match each refund to its most likely original purchase and flag unmatched refunds."""
    return match_refunds(read_table(spark, tables, "order_history"))
