"""Spending alerts: one per customer and day, on the first order to reach the daily limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.columns import filter_not_null
from tillstream.operators.joins import LookupTable, can_broadcast
from tillstream.operators.messages import decode_typed_orders
from tillstream.operators.ordering import sort_into_blocks, with_running_sums
from tillstream.operators.orders import get_priced_orders
from tillstream.operators.ranges import DisjointRanges
from tillstream.schemas import POSITION_DDL, SEND_ORDER_COLUMNS
from tillstream.sinks.tables import KeyedTable
from tillstream.sinks.versions import Batch
from tillstream.sources.topics import open_orders_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    start_foreach_batch,
)
from tillstream.workspace import cached, checkpointed, resolve_output_dir

DEFAULT_LIMIT_CENTS = 50_000

_CUSTOMER_DAY_KEYS = ["sent_date", "customer_id"]
_ORDER_DDL = f"customer_id bigint, sent_date date, msg_ts timestamp_ntz, {POSITION_DDL}"
SPENDING_SCHEMA = f"{_ORDER_DDL}, cents bigint"
ALERTS_SCHEMA = f"{_ORDER_DDL}, spent_cents bigint, order_count bigint"


def find_first_limit_breaches(spending: DataFrame, limit_cents: int) -> DataFrame:
    """Return the first order per customer and day at which the running sum reaches the limit."""
    blocks = sort_into_blocks(spending, *_CUSTOMER_DAY_KEYS, *SEND_ORDER_COLUMNS)
    running_totals = with_running_sums(
        blocks,
        _CUSTOMER_DAY_KEYS,
        SEND_ORDER_COLUMNS,
        spent_cents=F.col("cents"),
        order_count=F.lit(1),
    )
    first_breach = F.min(
        F.struct(*SEND_ORDER_COLUMNS, "spent_cents", "order_count")
    ).alias("first")
    breaches = running_totals.filter(F.col("spent_cents") >= limit_cents)
    return (
        breaches.groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(first_breach)
        .select(*_CUSTOMER_DAY_KEYS, "first.*")
    )


def _get_days_to_recompute(new_orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the customer-days for which new orders may create or change an alert.

    Orders sent after an existing alert cannot affect it.
    """
    sort_key = F.struct(*SEND_ORDER_COLUMNS)
    earliest_orders = new_orders.groupBy(_CUSTOMER_DAY_KEYS).agg(
        F.min(sort_key).alias("earliest")
    )
    customer_days = earliest_orders.join(
        alerts.select(*_CUSTOMER_DAY_KEYS, sort_key.alias("alerted")),
        _CUSTOMER_DAY_KEYS,
        "left",
    )
    needs_recompute = F.col("alerted").isNull() | (F.col("earliest") < F.col("alerted"))
    return customer_days.filter(needs_recompute).select(_CUSTOMER_DAY_KEYS)


class SpendAlerts:
    """An alerts table that is correct after every batch, even with out-of-order messages.

    A late message can change when the limit was reached, so order amounts are persisted and each
    batch recomputes the customer-days it may affect. The table is keyed by customer and day, so
    neither recomputation nor a restart creates duplicate alerts. Amounts and alerts are stored
    sorted by date, and each batch reads only the affected dates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit_cents: int = DEFAULT_LIMIT_CENTS
    ):
        self.limit_cents = limit_cents
        # Each message has a unique partition and offset, so rows never need to be combined.
        self._spending = KeyedTable(
            spark,
            f"{folder}/spending",
            SPENDING_SCHEMA,
            [*_CUSTOMER_DAY_KEYS, *SEND_ORDER_COLUMNS],
            lambda df: df,
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", ALERTS_SCHEMA, _CUSTOMER_DAY_KEYS
        )

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: str | None = ORDERS_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that updates the alerts from a stream of order messages."""
        orders = filter_not_null(
            decode_typed_orders(messages, "customer_id", "total"), "customer_id"
        )
        spending = get_priced_orders(orders).withColumn(
            "sent_date", F.col("msg_ts").cast("date")
        )
        spending = spending.select(self._spending.schema.names)
        return start_foreach_batch(spending, self._settle, checkpoint, interval)

    def read(self, date_ranges: DisjointRanges | None = None) -> DataFrame:
        """Return the current alerts, optionally restricted to the given date ranges."""
        return filter_not_null(self._alerts.read(within=date_ranges), "msg_ts")

    def _settle(self, new_orders: DataFrame, batch: Batch) -> None:
        with cached(new_orders):
            if date_ranges := DisjointRanges.covering(new_orders, "sent_date"):
                self._spending.merge(new_orders, batch)
                self._settle_days(
                    _get_days_to_recompute(new_orders, self.read(date_ranges)),
                    date_ranges,
                    batch,
                )

    def _settle_days(
        self, customer_days: DataFrame, date_ranges: DisjointRanges, batch: Batch
    ) -> None:
        spending = self._spending.read(within=date_ranges)
        with cached(customer_days):
            if can_broadcast(customer_days):
                spending = spending.join(
                    F.broadcast(customer_days), _CUSTOMER_DAY_KEYS, "left_semi"
                )
            # Only sort customer-days whose gross spending (ignoring refunds) reaches the limit.
            gross_spending = spending.groupBy(_CUSTOMER_DAY_KEYS).agg(
                F.sum(F.greatest("cents", F.lit(0))).alias("cents")
            )
            high_spend_days = gross_spending.filter(
                F.col("cents") >= self.limit_cents
            ).select(_CUSTOMER_DAY_KEYS)
            candidate_days = checkpointed(
                high_spend_days.join(customer_days, _CUSTOMER_DAY_KEYS, "left_semi")
            )
            breaches = find_first_limit_breaches(
                LookupTable(candidate_days, *_CUSTOMER_DAY_KEYS).join(spending),
                self.limit_cents,
            )
        # Days without a breach are upserted with nulls, clearing any alert invalidated by a refund.
        self._alerts.merge(
            candidate_days.join(breaches, _CUSTOMER_DAY_KEYS, "left"), batch
        )


def orders_stream_spend_alerts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    limit_cents: int = DEFAULT_LIMIT_CENTS,
) -> DataFrame:
    """Return the order at which each customer's daily spending first reached the limit."""
    output = resolve_output_dir(spark, output)
    alerts = SpendAlerts(spark, output, limit_cents)
    messages = open_orders_archive(spark, tables).stream()
    alerts.start(messages, f"{output}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return alerts.read()
