"""Streaming jobs that join orders with the customers table."""

from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import files, schemas
from tillstream.functions.numbers import parse_whole
from tillstream.operators.accounts import (
    SOURCE_STATE_KEYS,
    TOTALS_SCHEMA,
    AccountLookup,
)
from tillstream.operators.columns import filter_not_null, with_computed_columns
from tillstream.operators.joins import LookupTable
from tillstream.operators.messages import decode_typed_orders
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.tables import open_summing_table
from tillstream.sinks.versions import Batch
from tillstream.sources.csv_files import CUSTOMER_COLUMNS, read_customers
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    start_foreach_batch,
)
from tillstream.workspace import checkpointed, resolve_output_dir

JOINED_SCHEMA = f"{schemas.to_ddl(schemas.TEXT_ORDERS_SCHEMA)}, {schemas.to_ddl(schemas.ACCOUNTS_SCHEMA)}"


def build_customer_lookup(customers: DataFrame) -> LookupTable:
    """Build a lookup table of full account rows, keyed by `id`."""
    return LookupTable(filter_not_null(customers, "id"), "id")


def start_customer_join(
    orders: DataFrame,
    customers: LookupTable,
    joined_store: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Join string-typed orders to accounts on the parsed `customer_id` and append every match.

    The join runs per micro-batch so that skewed keys can be detected and spread across tasks.
    """
    keyed_orders = filter_not_null(
        with_computed_columns(orders, id=parse_whole(F.col("customer_id"))), "id"
    )

    def join_batch(batch_df: DataFrame, batch: Batch) -> None:
        with customers.joined(batch_df) as joined_df:
            joined_store.append(joined_df, batch)

    return start_foreach_batch(keyed_orders, join_batch, checkpoint, interval)


def orders_customer_join(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Enrich streamed orders with customer details; `007` and `7.0` both match id 7."""
    output = resolve_output_dir(spark, output)
    joined_store = FolderStore(spark, output, "orders_with_customers", JOINED_SCHEMA)
    orders = stream_table(spark, tables, "order_csv_rows")
    with build_customer_lookup(
        read_table(spark, tables, "customer_accounts")
    ) as customers:
        query = start_customer_join(
            orders, customers, joined_store, f"{output}/checkpoint", AVAILABLE_NOW
        )
        query.awaitTermination()
    return joined_store.read()


class RefreshingTotals:
    """Order totals by source and state, joined against a periodically replaced customers file.

    The file is reloaded only when its size or modification time changes. Unmatched orders are
    aggregated per customer and retried after each reload. An order keeps the source and state
    its account had when it was matched. Totals and unmatched orders share one table, so an order
    moves between them in a single write. Use this as a context manager to release the cached
    accounts on exit.
    """

    _AMOUNTS = ("order_count", "total_sum_amount", "retried_orders")
    _SCHEMA = f"customer_id bigint, {TOTALS_SCHEMA}, retried_orders bigint"

    def __init__(self, spark: SparkSession, path: str, customers_path: str):
        self._spark = spark
        self._customers_path = customers_path
        self._ledger = open_summing_table(
            spark, path, self._SCHEMA, ["customer_id", *SOURCE_STATE_KEYS]
        )
        self._cache = ExitStack()
        self._accounts: AccountLookup | None = None
        self._loaded_files: list[tuple] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._cache.close()

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: str | None = ORDERS_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that updates the totals from a stream of order messages."""
        orders = filter_not_null(
            decode_typed_orders(messages, "customer_id", "total"), "customer_id"
        )
        increments = orders.select(
            "customer_id",
            F.lit(1).alias("order_count"),
            F.col("total").alias("total_sum_amount"),
            F.lit(0).alias("retried_orders"),
        )
        return start_foreach_batch(increments, self._settle, checkpoint, interval)

    def refresh(self) -> None:
        """Reload the customers and retry unmatched orders if the customers file has changed.

        Runs at the start of every micro-batch. Call it directly only while the stream is stopped.
        """
        fingerprint = files.fingerprint(self._spark, self._customers_path)
        # The file can be briefly missing while it is replaced, so treat that as unchanged.
        if self._accounts and fingerprint in (self._loaded_files, []):
            return
        # Checkpoint the data: lost partitions cannot be recomputed once the file is replaced.
        customers = read_customers(self._spark, self._customers_path).select(
            *CUSTOMER_COLUMNS
        )
        accounts = AccountLookup(checkpointed(customers))
        self._cache.close()
        self._accounts = self._cache.enter_context(accounts)
        retry_df = self.waiting().withColumn("retried_orders", F.col("order_count"))
        if not retry_df.isEmpty():
            updated_df = self._matched(retry_df).unionByName(
                self.totals(), allowMissingColumns=True
            )
            self._ledger.replace(updated_df)
        self._loaded_files = fingerprint

    def totals(self) -> DataFrame:
        """Return the current totals. `retried_orders` counts the orders matched on a retry."""
        return (
            self._ledger.read()
            .filter(F.col("customer_id").isNull())
            .drop("customer_id")
        )

    def waiting(self) -> DataFrame:
        """Return the order count and total amount for each customer with no account yet."""
        unmatched_df = filter_not_null(self._ledger.read(), "customer_id")
        return unmatched_df.select("customer_id", "order_count", "total_sum_amount")

    def _settle(self, batch_df: DataFrame, batch: Batch) -> None:
        self.refresh()
        sum_exprs = [F.sum(name).alias(name) for name in self._AMOUNTS]
        self._ledger.merge(
            self._matched(batch_df.groupBy("customer_id").agg(*sum_exprs)), batch
        )

    def _matched(self, customer_totals: DataFrame) -> DataFrame:
        """Key per-customer totals by account source and state, or by `customer_id` if unmatched."""
        accounts = self._accounts.table
        accounts = F.broadcast(accounts) if self._accounts.is_small else accounts
        weight = F.coalesce("account_rows", F.lit(1))
        return customer_totals.join(accounts, "customer_id", "left").select(
            F.when(F.col("account_rows").isNull(), F.col("customer_id")).alias(
                "customer_id"
            ),
            *SOURCE_STATE_KEYS,
            *((F.col(name) * weight).alias(name) for name in self._AMOUNTS),
        )
