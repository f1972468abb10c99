"""Quarantine invalid messages that would silently become nulls or be dropped from the totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.numbers import sum_or_zero
from tillstream.operators.accounts import AccountLookup
from tillstream.operators.messages import (
    decode_shopping,
    decode_typed_orders,
    payload_bytes,
)
from tillstream.operators.sales import is_incomplete
from tillstream.reporting import ControlError
from tillstream.schemas import POSITION_COLUMNS, POSITION_DDL
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.sources.topics import Topic, open_orders_archive, open_shopping_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    SHOPPING_INTERVAL,
    start_foreach_batch,
)
from tillstream.workspace import cached, resolve_output_dir

QUARANTINE_SCHEMA = (
    f"{POSITION_DDL}, msg_ts timestamp_ntz, msg_value binary, reason string"
)
VALID_SALES_SCHEMA = f"{POSITION_DDL}, {schemas.to_ddl(schemas.SHOPPING_SCHEMA)}"
VALID_ORDERS_SCHEMA = f"{POSITION_DDL}, {schemas.to_ddl(schemas.TYPED_ORDERS_SCHEMA)}"


def _parse_failure_reason() -> Column:
    return F.when(payload_bytes() == 0, "empty").when(~F.col("is_object"), "malformed")


def _shopping_rejection_reason() -> Column:
    reason = _parse_failure_reason().when(F.col("has_bad_type"), "bad_type")
    return reason.when(is_incomplete(), "missing_required")


def _order_rejection_reason() -> Column:
    reason = _parse_failure_reason()
    for name in ("order_id", "created_at", "total", "customer_id"):
        reason = reason.when(F.col(name).isNull(), f"bad_{name}")
    return reason.when(F.col("account_rows").isNull(), "unknown_customer")


def _route_rows(
    batch_df: DataFrame,
    reason: Column,
    valid_store: Store,
    quarantine: Store,
    batch: Batch,
) -> None:
    is_invalid = F.col("reason").isNotNull()
    flagged_df = batch_df.withColumn("reason", reason)
    flagged_df = flagged_df.withColumn(
        "msg_value", F.when(is_invalid, F.col("msg_value"))
    )
    with cached(flagged_df):
        quarantine.append(flagged_df.filter(is_invalid), batch)
        valid_store.append(flagged_df.filter(~is_invalid), batch)


def start_shopping_validation(
    messages: DataFrame,
    valid_store: Store,
    quarantine: Store,
    checkpoint: str,
    interval: str | None = SHOPPING_INTERVAL,
) -> StreamingQuery:
    """Parse and store valid shopping messages; quarantine the rest with raw payload and reason."""

    def validate_batch(batch_df: DataFrame, batch: Batch) -> None:
        _route_rows(
            batch_df, _shopping_rejection_reason(), valid_store, quarantine, batch
        )

    return start_foreach_batch(
        decode_shopping(messages), validate_batch, checkpoint, interval
    )


def start_order_validation(
    messages: DataFrame,
    accounts: AccountLookup,
    valid_store: Store,
    quarantine: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Parse and store valid orders; quarantine the rest with raw payload and reason.

    `accounts` must be built without labels, so that it has one row per id.
    """
    if accounts.labels:
        raise ValueError(
            "accounts with labels would repeat the orders of a repeated id"
        )

    def validate_batch(batch_df: DataFrame, batch: Batch) -> None:
        with accounts.joined(batch_df, "left") as orders:
            _route_rows(
                orders, _order_rejection_reason(), valid_store, quarantine, batch
            )

    return start_foreach_batch(
        decode_typed_orders(messages), validate_batch, checkpoint, interval
    )


def validate_exactly_once(messages: DataFrame, *stores: Store) -> None:
    """Raise unless every message appears exactly once across the stores.

    Compares row counts and a checksum of message positions, which detects a missing row even when
    a duplicate masks it. This takes one scan and no shuffle.
    """
    signed_positions = messages.select(*POSITION_COLUMNS, F.lit(-1).alias("sign"))
    for store in stores:
        signed_positions = signed_positions.union(
            store.read().select(*POSITION_COLUMNS, F.lit(1))
        )
    signed_hash = F.xxhash64(*POSITION_COLUMNS).cast("decimal(24, 0)") * F.col("sign")
    count_diff, checksum_diff = signed_positions.agg(
        sum_or_zero("sign"), sum_or_zero(signed_hash)
    ).first()
    if count_diff or checksum_diff:
        raise ControlError(
            f"stored positions differ from the topic's ({count_diff:+d} rows)"
        )


def validate_shopping_topic(topic: Topic, output: str) -> DataFrame:
    """Route new messages to the valid and quarantine tables under `output`; return the latter."""
    valid_store = FolderStore(topic.spark, output, "good_sales", VALID_SALES_SCHEMA)
    quarantine = FolderStore(topic.spark, output, "quarantine", QUARANTINE_SCHEMA)
    query = start_shopping_validation(
        topic.stream(), valid_store, quarantine, f"{output}/checkpoint", AVAILABLE_NOW
    )
    query.awaitTermination()
    validate_exactly_once(topic.read(), valid_store, quarantine)
    return quarantine.read()


def shopping_message_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the shopping messages that are empty, malformed, wrongly typed or incomplete."""
    quarantined_df = validate_shopping_topic(
        open_shopping_archive(spark, tables), resolve_output_dir(spark, output)
    )
    return quarantined_df.select(
        *POSITION_COLUMNS, "reason", payload_bytes().alias("payload_bytes")
    )


def order_message_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the order messages that fail to parse, lack a required field or match no account."""
    output = resolve_output_dir(spark, output)
    topic = open_orders_archive(spark, tables)
    valid_store = FolderStore(spark, output, "good_orders", VALID_ORDERS_SCHEMA)
    quarantine = FolderStore(spark, output, "quarantine", QUARANTINE_SCHEMA)
    with AccountLookup(
        read_table(spark, tables, "customer_accounts"), labels=()
    ) as accounts:
        query = start_order_validation(
            topic.stream(),
            accounts,
            valid_store,
            quarantine,
            f"{output}/checkpoint",
            AVAILABLE_NOW,
        )
        query.awaitTermination()
    validate_exactly_once(topic.read(), valid_store, quarantine)
    return quarantine.read().select(*POSITION_COLUMNS, "reason")
