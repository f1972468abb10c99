"""Order quality checks: type inference, amounts, customer joins and feed reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import (
    parse_integer,
    parse_number,
    parse_whole,
    sum_or_zero,
    to_cents,
)
from tillstream.functions.times import parse_time
from tillstream.operators.accounts import SOURCE_STATE_KEYS, group_accounts
from tillstream.operators.columns import filter_not_null, with_computed_columns
from tillstream.operators.messages import decode_typed_orders
from tillstream.operators.orders import cast_order_fields
from tillstream.sources.tables import read_table, read_text_table

CHECKED_AMOUNT_LIMIT = 1e15
TOLERANCE_CENTS = 1

_VALUE_CLASSES = ["null", "int", "bigint", "decimal", "time", "other"]


def _classify_value(text: Column) -> Column:
    integer = parse_integer(text)
    return (
        F.when(text.isNull() | (text == ""), "null")
        .when(integer.between(-(2**31), 2**31 - 1), "int")
        .when(integer.isNotNull(), "bigint")
        .when(parse_number(text).isNotNull(), "decimal")
        .when(parse_time(text).isNotNull(), "time")
        .otherwise("other")
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the type of each column in an all-string DataFrame and count its values by class."""
    values = df.select(F.posexplode(F.array(*df.columns)).alias("position", "text"))
    classified = with_computed_columns(values, kind=_classify_value(F.col("text")))
    counts = classified.groupBy("position").pivot("kind", _VALUE_CLASSES).count()
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "column_name"
    )
    column_stats = column_names.join(counts, "position", "left").fillna(0)

    integer_count = F.col("int") + F.col("bigint")
    numeric_count = integer_count + F.col("decimal")
    non_null_count = numeric_count + F.col("time") + F.col("other")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(non_null_count == F.col("int"), "int")
        .when(non_null_count == integer_count, "bigint")
        .when(non_null_count == numeric_count, "double")
        .when(non_null_count == F.col("time"), "timestamp")
        .otherwise("string")
    )
    return column_stats.select(
        "column_name",
        "position",
        F.col("null").alias("null_count"),
        integer_count.alias("integer_count"),
        *(F.col(kind).alias(f"{kind}_count") for kind in ("decimal", "time", "other")),
        inferred_type.alias("inferred_type"),
    )


def orders_type_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer column types for the orders file, with value counts that expose type conflicts."""
    return infer_types(read_table(spark, tables, "order_csv_rows"))


def orders_amount_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return orders whose total differs from `subtotal - discount + tax` by more than one cent."""

    def get_cents(name: str) -> Column:
        return to_cents(F.col(name), CHECKED_AMOUNT_LIMIT)

    expected = (
        get_cents("subtotal")
        - F.coalesce(get_cents("discount"), F.lit(0))
        + get_cents("tax")
    )
    return (
        read_table(spark, tables, "order_history")
        .withColumns({"expected_cents": expected, "total_cents": get_cents("total")})
        .withColumn("difference_cents", F.col("total_cents") - F.col("expected_cents"))
        .filter(F.abs("difference_cents") > TOLERANCE_CENTS)
        .select(
            "order_id",
            "created_at",
            "expected_cents",
            "total_cents",
            "difference_cents",
        )
    )


def orders_join_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report the order counts and amounts that the customer join matches, drops or duplicates."""
    raw_id = F.col("id_text")
    raw_totals = (
        read_table(spark, tables, "order_csv_rows")
        .groupBy(F.col("customer_id").alias("id_text"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(parse_number(F.col("total"))).alias("amount"),
        )
    )
    id_error = F.when(raw_id.isNull() | (raw_id == ""), "missing_id").when(
        parse_number(raw_id).isNull(), "unreadable_id"
    )
    # Invalid IDs aggregate to at most three rows, so null join keys cannot cause skew.
    customer_totals = raw_totals.groupBy(
        parse_whole(raw_id).alias("customer_id"), id_error.alias("fault")
    ).agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    accounts = group_accounts(read_table(spark, tables, "customer_accounts"))
    match_status = (
        F.when(F.col("account_rows") == 1, "one_account")
        .when(F.col("account_rows") > 1, "several_accounts")
        .otherwise("no_account")
    )
    return (
        customer_totals.join(accounts, "customer_id", "left")
        .groupBy(F.coalesce("fault", match_status).alias("outcome"))
        .agg(
            F.sum("orders").alias("order_count"),
            sum_or_zero("amount").alias("order_total"),
            sum_or_zero(F.col("amount") * F.col("account_rows")).alias("joined_total"),
        )
    )


def customer_account_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return customer IDs with duplicate accounts and the amount by which each inflates sales.

    If `label_variants` is greater than 1, the accounts also differ in source or state.
    """
    duplicate_ids = (
        group_accounts(
            read_table(spark, tables, "customer_accounts"), *SOURCE_STATE_KEYS
        )
        .groupBy("customer_id")
        .agg(
            F.sum("account_rows").alias("account_rows"),
            F.count("*").alias("label_variants"),
        )
        .filter(F.col("account_rows") > 1)
    )
    orders = cast_order_fields(
        read_table(spark, tables, "order_csv_rows"), "customer_id", "total"
    )
    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total").alias("amount")
    )
    return duplicate_ids.join(customer_totals, "customer_id", "left").select(
        *duplicate_ids.columns,
        F.zeroifnull("orders").alias("order_count"),
        (F.zeroifnull("amount") * (F.col("account_rows") - 1)).alias(
            "overcounted_amount"
        ),
    )


def reconcile_orders(file_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Return order IDs that differ between the raw file and the topic, with the mismatch type."""

    def tag_source(orders: DataFrame, is_file: bool) -> DataFrame:
        valid_orders = filter_not_null(orders, "order_id")
        return valid_orders.select("order_id", "total", F.lit(is_file).alias("is_file"))

    combined = tag_source(
        cast_order_fields(file_rows, "order_id", "total"), True
    ).union(tag_source(decode_typed_orders(messages, "order_id", "total"), False))
    file_count = F.col("file_rows")
    topic_count = F.col("topic_messages")
    counts_by_total = combined.groupBy("order_id", "total").agg(
        F.count_if("is_file").alias("file_rows"),
        F.count_if(~F.col("is_file")).alias("topic_messages"),
    )
    is_unmatched_total = F.col("total").isNotNull() & (
        F.least(file_count, topic_count) == 0
    )
    orders = counts_by_total.groupBy("order_id").agg(
        F.sum(file_count).alias("file_rows"),
        F.sum(topic_count).alias("topic_messages"),
        F.bool_or(is_unmatched_total).alias("totals_differ"),
    )
    status = (
        F.when(topic_count == 0, "missing_in_topic")
        .when(file_count == 0, "missing_in_file")
        .when(F.col("totals_differ"), "total_differs")
        .when(file_count != topic_count, "count_differs")
    )
    reconciled = orders.select(
        "order_id", status.alias("status"), file_count, topic_count
    )
    return filter_not_null(reconciled, "status")


def orders_feed_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Return orders that are missing, extra, modified or duplicated in the topic versus the file."""
    messages = read_text_table(spark, tables, "order_messages")
    return reconcile_orders(read_table(spark, tables, "order_csv_rows"), messages)
