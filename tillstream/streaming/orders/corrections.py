"""Resent and corrected orders: upsert the latest version of each and adjust the totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators.accounts import (
    SOURCE_STATE_KEYS,
    TOTALS_SCHEMA,
    AccountLookup,
)
from tillstream.operators.columns import filter_not_null
from tillstream.operators.messages import decode_orders, decode_typed_orders
from tillstream.operators.orders import cast_order_fields
from tillstream.operators.ranges import DisjointRanges
from tillstream.schemas import POSITION_COLUMNS, POSITION_DDL, SEND_ORDER_COLUMNS
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.tables import KeyedTable, open_summing_table
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.sources.topics import open_orders_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    start_foreach_batch,
)
from tillstream.workspace import cached, resolve_output_dir

_ORDER_DETAIL_COLUMNS = [
    name for name in schemas.TEXT_ORDERS_SCHEMA.names if name != "order_id"
]
_MESSAGE_METADATA_DDL = f"{POSITION_DDL}, msg_ts timestamp_ntz"

ORDER_STORE_SCHEMA = (
    f"order_id bigint, {_MESSAGE_METADATA_DDL}, {', '.join(f'{name} string' for name in _ORDER_DETAIL_COLUMNS)}, "
    "message_count bigint"
)
UNKEYED_SCHEMA = f"{_MESSAGE_METADATA_DDL}, msg_value binary"
KNOWN_ORDERS_SCHEMA = (
    f"order_id bigint, {_MESSAGE_METADATA_DDL}, customer_id bigint, total double"
)


def _get_latest_per_order(rows: DataFrame) -> DataFrame:
    """Return the latest record for each order, summing `message_count` if the column exists."""
    detail_columns = [name for name in rows.columns if name in _ORDER_DETAIL_COLUMNS]
    count_columns = [name for name in rows.columns if name == "message_count"]
    latest_record = F.max(F.struct(*SEND_ORDER_COLUMNS, *detail_columns)).alias(
        "newest"
    )
    orders = rows.groupBy("order_id").agg(
        latest_record, *(F.sum(name).alias(name) for name in count_columns)
    )
    return orders.select("order_id", "newest.*", *count_columns)


def open_order_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the store holding the raw fields of each order's latest version."""
    return KeyedTable(
        spark, path, ORDER_STORE_SCHEMA, ["order_id"], _get_latest_per_order
    )


def start_order_upsert(
    messages: DataFrame,
    store: KeyedTable,
    dead_letter_store: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Upsert each batch into the store and dead-letter messages without a valid order ID."""
    has_id = F.col("order_id").isNotNull()
    orders = cast_order_fields(decode_orders(messages), "order_id").select(
        *SEND_ORDER_COLUMNS,
        *schemas.TEXT_ORDERS_SCHEMA.names,
        F.when(~has_id, F.col("msg_value")).alias("msg_value"),
    )

    def upsert_batch(rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            store.merge(
                rows.filter(has_id).withColumn("message_count", F.lit(1)), batch
            )
            dead_letter_store.append(rows.filter(~has_id), batch)

    return start_foreach_batch(orders, upsert_batch, checkpoint, interval)


class CorrectedTotals:
    """Totals by source and state that count only the latest version of each order.

    Each batch adds its new versions and retracts the ones they supersede. Sums are bucketed by
    magnitude to limit floating-point error: otherwise an erroneous total of 1e30 would destroy
    the sum's precision even after being corrected. The account data must not change.
    """

    def __init__(self, spark: SparkSession, folder: str, accounts: AccountLookup):
        self.accounts = accounts
        self.orders = KeyedTable(
            spark,
            f"{folder}/known_orders",
            KNOWN_ORDERS_SCHEMA,
            ["order_id"],
            _get_latest_per_order,
        )
        self.sums = open_summing_table(
            spark,
            f"{folder}/corrected_totals",
            f"{TOTALS_SCHEMA}, magnitude bigint",
            [*SOURCE_STATE_KEYS, "magnitude"],
        )

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: str | None = ORDERS_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that updates the totals from a stream of order messages."""
        orders = decode_typed_orders(messages, "order_id", "customer_id", "total")
        order_versions = filter_not_null(orders, "order_id").select(
            self.orders.schema.names
        )
        return start_foreach_batch(order_versions, self.apply, checkpoint, interval)

    def apply(self, order_versions: DataFrame, batch: Batch) -> None:
        """Apply one batch of order versions to the totals and the stored orders."""
        with cached(_get_latest_per_order(order_versions)) as incoming_orders:
            id_ranges = DisjointRanges.covering(incoming_orders, "order_id")
            if not id_ranges:
                return
            # Order IDs increase over time, so range filters let the scan skip most stored orders.
            existing_orders = self.orders.read(only=incoming_orders, within=id_ranges)
            # Write the totals first so a retry can still read the versions this batch supersedes.
            self.sums.merge(self._differences(incoming_orders, existing_orders), batch)
            self.orders.merge(incoming_orders, batch)

    def read(self) -> DataFrame:
        """Return the current totals for each (source, state) pair with at least one order."""
        grouped_sums = (
            self.sums.read()
            .filter(F.col("order_count") > 0)
            .groupBy(*SOURCE_STATE_KEYS)
        )
        return grouped_sums.agg(
            *(F.sum(name).alias(name) for name in ("order_count", "total_sum_amount"))
        )

    def _differences(
        self, incoming_orders: DataFrame, existing_orders: DataFrame
    ) -> DataFrame:
        version = F.struct(*SEND_ORDER_COLUMNS, "customer_id", "total")
        new_versions = incoming_orders.select("order_id", version.alias("new"))
        old_versions = existing_orders.select("order_id", version.alias("old"))
        changelog = (
            new_versions.join(old_versions, "order_id", "left")
            .filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
            .select(
                F.stack(F.lit(2), "new", F.lit(1), "old", F.lit(-1)).alias(
                    "order", "sign"
                )
            )
            .select("order.customer_id", "order.total", F.col("sign").cast("bigint"))
            .withColumn("magnitude", F.floor(F.log(1000.0, F.abs("total"))))
        )
        deltas = self.accounts.add_up(
            changelog,
            "magnitude",
            net_orders=F.col("sign"),
            total_sum_amount=F.col("sign") * F.col("total"),
        )
        return deltas.withColumn("order_count", F.col("net_orders"))


def orders_store_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the latest version of each order in the topic, with its message count."""
    output = resolve_output_dir(spark, output)
    store = open_order_store(spark, f"{output}/orders")
    dead_letter_store = FolderStore(spark, output, "without_order_id", UNKEYED_SCHEMA)
    messages = open_orders_archive(spark, tables).stream()
    start_order_upsert(
        messages, store, dead_letter_store, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    orders = cast_order_fields(store.read(), "customer_id", "total")
    return orders.select(
        "order_id", *POSITION_COLUMNS, "msg_ts", "customer_id", "total", "message_count"
    )


def orders_stream_corrected_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return totals by source and state, deduplicating resent orders and applying corrections."""
    output = resolve_output_dir(spark, output)
    messages = open_orders_archive(spark, tables).stream()
    with AccountLookup(read_table(spark, tables, "customer_accounts")) as accounts:
        totals = CorrectedTotals(spark, output, accounts)
        totals.start(messages, f"{output}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return totals.read()
