"""Order aggregation by customer account attributes."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.columns import filter_not_null
from tillstream.operators.joins import LookupTable, can_broadcast

SOURCE_STATE_KEYS = ("source", "state")
TOTALS_SCHEMA = (
    "source string, state string, order_count bigint, total_sum_amount double"
)


def group_accounts(accounts: DataFrame, *labels: str) -> DataFrame:
    """Group accounts by `customer_id` and labels, with the row count as `account_rows`.

    An order counts once per matching account row. Using the count as a weight avoids join fan-out
    on heavily duplicated ids.
    """
    grouped = filter_not_null(accounts, "id").groupBy(
        F.col("id").alias("customer_id"), *labels
    )
    return grouped.agg(F.count("*").alias("account_rows"))


class AccountLookup(LookupTable):
    """Lookup table of customer accounts, pre-aggregated to the labels that a job groups by."""

    def __init__(self, accounts: DataFrame, labels: Sequence[str] = SOURCE_STATE_KEYS):
        # Grouping can only shrink the table, so measure its input to avoid a shuffle.
        is_small = can_broadcast(
            accounts.select("id", *labels, F.lit(1).alias("account_rows"))
        )
        super().__init__(
            group_accounts(accounts, *labels), "customer_id", is_small=is_small
        )
        self.labels = tuple(labels)

    def _repeated_keys(self) -> list[int]:
        """Return no hot keys: rows are unique per id and labels, so `add_up` can join unsalted."""
        return []

    def add_up(self, orders: DataFrame, *keys: str, **measures: Column) -> DataFrame:
        """Compute `order_count` and each measure's sum by labels and keys, for a batch or a stream.

        Orders without an account are dropped. If the accounts are too large to broadcast, orders
        are pre-aggregated per customer before the join, reducing the guest account to a few rows.
        """
        measures = {"order_count": F.lit(1).cast("bigint"), **measures}
        group_keys = ["customer_id", *keys]
        facts = (
            filter_not_null(orders, "customer_id")
            .withColumns(measures)
            .select(*group_keys, *measures)
        )
        if self.is_small:
            joined = facts.join(F.broadcast(self.table), "customer_id")
        else:
            joined = _compute_partial_sums(facts, group_keys, list(measures)).join(
                self.table, "customer_id"
            )
        weighted_sums = [
            F.sum(F.col(name) * F.col("account_rows")).alias(name) for name in measures
        ]
        return joined.groupBy(*self.labels, *keys).agg(*weighted_sums)


def _compute_partial_sums(
    df: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    if not df.isStreaming:
        return df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in measures))

    # Update mode allows only one streaming aggregation, so pre-aggregate within each task.
    def aggregate_batches(batches):
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            sums = grouped.aggregate([(name, "sum") for name in measures])
            projected = sums.select(keys + [f"{name}_sum" for name in measures])
            yield from projected.rename_columns(keys + measures).cast(
                batch.schema
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
