"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark import SparkContext

from tests.support import assert_same_rows, create_df, physical_plan
from tillstream import files
from tillstream.catalog import QUERIES
from tillstream.operators.columns import filter_not_null
from tillstream.operators.joins import LookupTable
from tillstream.operators.messages import decode_shopping, decode_typed_orders
from tillstream.operators.sales import enrich_sales
from tillstream.sources.tables import read_table, repartition_small_input


def test_decoding_avoids_shuffles_and_python_udfs(spark, sample_tables):
    messages_df = read_table(spark, sample_tables, "shopping_messages")
    assert not re.search(
        "Exchange|Python|Arrow",
        physical_plan(enrich_sales(decode_shopping(messages_df))),
    )


def test_filters_do_not_reparse_json(spark, sample_tables):
    messages_df = read_table(spark, sample_tables, "order_messages")
    orders_df = filter_not_null(
        decode_typed_orders(messages_df), "customer_id", "created_at", "total"
    )
    assert physical_plan(orders_df).count("from_json") == 1


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_tables):
    plan = physical_plan(QUERIES["mall_weekday_revenue"](spark, sample_tables))
    assert (
        "struct<quantity:int,price:float,invoice_date:date,shopping_mall:string>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(invoice_date\)", plan)


def test_orders_are_aggregated_before_joining_large_accounts_table(
    spark, large_spark, sample_tables
):
    query = QUERIES["sales_by_source_state"]
    assert "BroadcastHashJoin" in physical_plan(query(spark, sample_tables))
    plan = physical_plan(query(large_spark, sample_tables))
    assert "Broadcast" not in plan
    assert re.search(
        r"HashAggregate\(keys=\[customer_id#\w+\], functions=\[partial_sum", plan
    )


def test_lookup_join_computes_batch_once_without_reshuffling_cached_accounts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    rows_computed = session.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    # Skew both sides of the join: ID 1 has a third of the orders, ID 2 a third of the accounts.
    accounts = [
        *((n, n) for n in range(200)),
        *((2, -n) for n in range(100)),
        (None, 0),
    ]
    orders = [*((n,) for n in range(2, 402)), *[(1,)] * 200, (None,)]
    batch_df = create_df(session, orders, "id bigint").mapInArrow(
        count_rows, "id bigint"
    )
    with LookupTable(
        create_df(session, accounts, "id bigint, serial int"), "id"
    ) as lookup:
        assert lookup.table.filter("id = 2").select("_salt").distinct().count() > 1
        with lookup.joined(batch_df, "left") as joined_df:
            rows = joined_df.collect()
            plan = physical_plan(joined_df)
    serials_by_key = {
        key: [serial for account_id, serial in accounts if account_id == key]
        for (key,) in orders
    }
    expected = [
        (key, serial) for (key,) in orders for serial in serials_by_key[key] or [None]
    ]
    assert_same_rows(rows, expected)
    assert rows_computed.value == len(orders)
    (cached_id,) = set(
        re.findall(r"hashpartitioning\((id#\w+), .*REPARTITION_BY_COL", plan)
    )
    assert not re.search(
        rf"hashpartitioning\([^)]*{cached_id}.*ENSURE_REQUIREMENTS", plan
    )


@pytest.mark.parametrize("name", ["top_shoppers_per_mall", "top_products_by_state"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_tables, name):
    plan = physical_plan(QUERIES[name](spark, sample_tables))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_duplicate_count_shuffles_only_price_and_one_string_key(spark, sample_tables):
    plan = physical_plan(QUERIES["shopping_duplicate_count"](spark, sample_tables))
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert len(shuffle_keys.split(", ")) == 2
    assert re.search(r"hashpartitioning.*\n.*partial_count", plan)


def test_preview_avoids_global_sort(spark, sample_tables):
    plan = physical_plan(QUERIES["shopping_earliest_rows"](spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("size", "is_shuffled"), [(10**4, False), (10**6, True), (10**12, False)]
)
def test_only_megabyte_scale_inputs_are_repartitioned(
    spark, monkeypatch, size, is_shuffled
):
    monkeypatch.setattr(files, "size_in_bytes", lambda spark, path: size)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    assert (
        "Exchange" in physical_plan(repartition_small_input(spark.range(1), "path"))
    ) == is_shuffled
