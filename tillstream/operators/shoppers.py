"""Aggregate invoice lines by shopper and by basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.columns import filter_not_null
from tillstream.operators.sales import sales
from tillstream.workspace import checkpointed


def compute_shopper_rfm(lines: DataFrame) -> DataFrame:
    """Compute `recency_days` (as of the latest sale overall), `visit_days` and `revenue` per shopper.

    The aggregate is checkpointed because scoring and models read it several times.
    """
    visits = sales(lines, "customer_id", "invoice_date").groupBy(
        "customer_id", "invoice_date"
    )
    shoppers = checkpointed(
        visits.agg(F.sum("total").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_date"),
            F.count("*").alias("visit_days"),
            F.sum("revenue").alias("revenue"),
        )
    )
    latest_sale_day = shoppers.agg(F.unix_date(F.max("last_date"))).first()[0] or 0
    recency = (latest_sale_day - F.unix_date("last_date")).alias("recency_days")
    return shoppers.select("customer_id", recency, "visit_days", "revenue")


def build_category_baskets(lines: DataFrame) -> DataFrame:
    """Return the sorted, distinct `categories` on each invoice.

    Sets are partially aggregated before the shuffle and bounded by the number of categories,
    regardless of how many lines share an invoice number.
    """
    invoices = filter_not_null(lines, "invoice_no", "category").groupBy("invoice_no")
    baskets = invoices.agg(F.sort_array(F.collect_set("category")).alias("categories"))
    return baskets.select("categories")
