"""Tests for batch job outputs, idempotency and recovery from failures."""

import math
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    add_file,
    assert_same_rows,
    assert_same_table,
    write_data_folder,
    create_df,
    message,
    physical_plan,
    run_sql,
    sorted_rows,
)
from tillstream import schemas, sql_specs
from tillstream.catalog import QUERIES
from tillstream.operators import cuts, ordering
from tillstream.operators.joins import LookupTable
from tillstream.plans.loading import prepare, sales_export
from tillstream.plans.loading.account_history import AccountHistory
from tillstream.plans.loading.history import load_history, shopping_validate_clean
from tillstream.plans.loading.orders import load_typed_orders
from tillstream.plans.loading.sales_export import SalesExport
from tillstream.plans.loading.star_schema import SURROGATE_KEYS, SalesStarSchema
from tillstream.reporting import ControlError
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.streaming.shopping.ingest import get_sales_store

SALE = {
    "invoice_no": "I1",
    "quantity": 1,
    "price": 2.0,
    "invoice_date": date(2024, 1, 31),
}
LONG_ADDRESS = "Long Lane " * 30


@pytest.fixture
def tables(tmp_path) -> str:
    sales = [
        SALE,
        SALE,
        SALE | {"invoice_date": date(2024, 2, 1)},
        SALE | {"price": 0.0},
    ]
    log_rows = [("Ads", None, 5.0, "2021-01-01 10:00:00", 0)]
    return write_data_folder(
        tmp_path / "tables",
        shopping_history=sales,
        totals_log=log_rows,
        shopping_csv_lines=[
            ("a.csv", 2, "I1,,,,,1,2,,5/8/2024,"),
            ("a.csv", 3, "short"),
        ],
        customer_accounts=[
            (2**40 + n, "Made Up", LONG_ADDRESS, "Ads", "7") for n in range(7)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "shopping_history_load",
        "shopping_validate_clean",
        "shopping_sales_cube",
        "totals_log_current",
        "shopping_csv_prepare",
        "customers_csv_load",
        "customer_account_history",
    ],
)
def test_batch_job_is_idempotent(spark, tables, tmp_path, name):
    first_result = QUERIES[name](spark, tables, str(tmp_path)).toArrow()
    assert_same_rows(QUERIES[name](spark, tables, str(tmp_path)), first_result)


def test_validation_partitions_by_month_and_quarantines_invalid_rows(
    spark, tables, tmp_path
):
    shopping_validate_clean(spark, tables, str(tmp_path))
    months = sorted(
        folder.name for folder in tmp_path.glob("clean_lines/*/month_start=*")
    )
    assert months == ["month_start=2024-01-01", "month_start=2024-02-01"]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_lines")
    assert_same_rows(quarantined_df.select("status"), [("bad_price",)])


def test_clean_and_quarantined_rows_are_each_shuffled_once(spark, tables, monkeypatch):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        shuffle_counts.append(physical_plan(writer._df).count("Exchange"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(cuts, "MIN_PART_ROWS", 1)
    shopping_validate_clean(spark, tables)
    assert shuffle_counts == [1, 1]


def test_validation_avoids_skew_from_duplicates_and_hot_dates(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        {},
        SALE | {"gender": ""},
        SALE | {"age": 121},
        SALE | {"quantity": -1},
    ]
    edge_cases += [
        SALE | {"price": price}
        for price in (None, math.nan, math.inf, -math.inf, 0.0, -0.0)
    ]
    edge_cases += [
        SALE | {"invoice_date": day} for day in (None, date(1969, 12, 31), date.max)
    ]
    hot_date_sales = [SALE | {"customer_id": f"C{number}"} for number in range(300)]
    for _ in range(2):
        add_file(
            tmp_path, "shopping_history", [SALE] * 200 + hot_date_sales + edge_cases
        )
    tables = write_data_folder(tmp_path)
    partition_sizes = []
    original_deal = cuts.RangePartitioner.deal

    def spy_deal(self, df):
        partitioned_df = original_deal(self, df)
        partition_sizes.extend(
            size
            for _, size in partitioned_df.groupBy(cuts.RANGE_PARTITION_COLUMN)
            .count()
            .collect()
        )
        return partitioned_df

    monkeypatch.setattr(cuts.RangePartitioner, "deal", spy_deal)
    monkeypatch.setattr(cuts, "MIN_PART_ROWS", 1)
    expected = run_sql(sql_specs.build_statement("shopping_validate_clean"), tables)
    assert_same_table(shopping_validate_clean(spark, tables), expected)
    assert max(partition_sizes) < 100


def test_reloading_orders_overwrites_only_matching_date_partitions(spark, tmp_path):
    def load_orders(*orders: tuple):
        orders_df = create_df(spark, orders, schemas.TEXT_ORDERS_SCHEMA)
        return load_typed_orders(orders_df, str(tmp_path)).select("order_id")

    load_orders(
        ("1", "2025-01-01 10:00:00"), ("2", "2025-01-02 10:00:00"), ("3", "pending")
    )
    assert_same_rows(
        load_orders(("4", "2025-01-02 11:00:00"), ("5", None)), [(1,), (4,), (5,)]
    )


def test_history_load_raises_on_row_count_mismatch(spark, tmp_path):
    store = get_sales_store(spark, str(tmp_path))
    load_history(create_df(spark, [SALE], schemas.SHOPPING_SCHEMA), store)
    with pytest.raises(ControlError, match="input_rows=2, loaded_rows=1"):
        load_history(create_df(spark, [SALE, SALE], schemas.SHOPPING_SCHEMA), store)


def crash(*_arguments):
    raise OSError("the disk is full")


def test_csv_prepare_can_be_retried_after_write_failure(
    spark, tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(prepare, "write_csv", crash)
        prepare.shopping_csv_prepare(spark, tables, str(tmp_path))
    assert (tmp_path / "rejected").exists() and not (tmp_path / "prepared").exists()
    assert prepare.shopping_csv_prepare(spark, tables, str(tmp_path)).count() == 1
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 1


def test_customer_load_prints_inferred_schema_and_five_untruncated_rows(
    spark, tables, capsys
):
    QUERIES["customers_csv_load"](spark, tables)
    stdout = capsys.readouterr().out
    fields = ("id: long", "source: string", "state: integer")
    assert all(f" |-- {field} " in stdout for field in fields)
    assert stdout.count(LONG_ADDRESS) == 5


def test_account_history_merges_snapshots_idempotently(spark, tmp_path):
    history = AccountHistory(spark, str(tmp_path))
    snapshots = {1: [(1, "a"), (2, "b"), (3, None)], 2: [(1, "A"), (3, None), (4, "d")]}
    snapshots[3] = [(1, "a"), (2, "b"), (3, None), (3, None), (None, "e")]
    for snapshot_id in (1, 2, 3, 3):
        history.merge(
            create_df(spark, snapshots[snapshot_id], schemas.ACCOUNTS_SCHEMA),
            snapshot_id,
        )
    expected = [
        (1, "a", 1, 2, "changed"),
        (1, "A", 2, 3, "changed"),
        (1, "a", 3, None, "changed"),
    ]
    expected += [(2, "b", 1, 2, "opened"), (2, "b", 3, None, "opened")]
    expected += [(3, None, 1, None, "kept"), (4, "d", 2, 3, "closed")]
    assert_same_rows(history.read().drop("address", "source", "state"), expected)


def test_surrogate_keys_are_stable_across_failure_and_retry(
    spark, tmp_path, monkeypatch
):
    star = SalesStarSchema(spark, str(tmp_path))
    first_df = create_df(
        spark, [SALE | {"shopping_mall": "Quay"}, SALE, SALE], schemas.SHOPPING_SCHEMA
    )
    second_df = create_df(
        spark,
        [SALE | {"shopping_mall": ""}, SALE | {"age": 30}],
        schemas.SHOPPING_SCHEMA,
    )
    star.load(first_df, "first")
    initial_rows = sorted_rows(star.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(star.facts, "append", crash)
        star.load(second_df, "second")
    star.load(second_df, "second")
    assert set(initial_rows) < set(sorted_rows(star.read()))
    assert_same_rows(star.read().drop(*SURROGATE_KEYS), first_df.union(second_df))
    assert [dimension.store.read().count() for dimension in star.dimensions] == [
        3,
        1,
        1,
        2,
    ]

    mall_dimension = star.dimensions[0]
    mall_dimension.store.append(mall_dimension.store.read(), Batch("doubled"))
    with pytest.raises(ControlError, match="3 values of mall_key"):
        mall_dimension.require_one_member_each(star.facts.read())


def test_large_shopper_dimension_is_shuffle_joined_before_broadcast_joins(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    # Long, compressible IDs exceed the broadcast threshold in memory but are far below it on disk.
    sales = [
        SALE | {"customer_id": f"{n:01000}", "shopping_mall": "Quay"}
        for n in range(200)
    ]
    star = SalesStarSchema(session, str(tmp_path))
    sales = create_df(session, sales * 40, schemas.SHOPPING_SCHEMA)
    star.load(sales, "first")
    result_df = star.read()
    joins_top_down = re.findall(r"\w+Join", physical_plan(result_df))
    assert joins_top_down == ["BroadcastHashJoin"] * 3 + ["SortMergeJoin"]
    assert_same_rows(result_df.drop(*SURROGATE_KEYS), sales)


def test_incremental_load_retry_validates_counts_but_skips_key_lookup(
    spark, tmp_path, monkeypatch
):
    star = SalesStarSchema(spark, str(tmp_path))
    sales_df = create_df(spark, [SALE, SALE], schemas.SHOPPING_SCHEMA)
    star.load(sales_df, "first")
    with monkeypatch.context() as patch:
        patch.setattr(LookupTable, "join", crash)
        star.load(sales_df, "first")
        with pytest.raises(ControlError, match="input_rows=1, facts=2"):
            star.load(sales_df.limit(1), "first")
    assert_same_rows(star.read().drop(*SURROGATE_KEYS), sales_df)


def test_export_overwrites_previous_output(spark, tmp_path, capsys):
    SalesExport(spark, str(tmp_path)).replace(
        create_df(spark, [SALE], schemas.SHOPPING_SCHEMA)
    )
    sales = [
        {"invoice_no": "new", "invoice_date": date(2024, 2, day)}
        for day in range(7, 0, -1)
    ]
    sales.insert(0, {"invoice_no": "", "price": float("nan")})
    SalesExport(spark, str(tmp_path)).replace(
        create_df(spark, sales, schemas.SHOPPING_SCHEMA)
    )
    (file,) = (tmp_path / "sales").glob("*.csv")
    dated_lines = [f"new,,,,,,,,2024-02-0{day}," for day in range(1, 8)]
    assert file.read_text().splitlines() == [
        ",".join(schemas.SHOPPING_SCHEMA.names),
        *dated_lines,
        "," * 9,
    ]
    assert capsys.readouterr().out.count("\nnew ") == 5


def test_export_decodes_each_message_once(spark, tmp_path, monkeypatch):
    messages = [message(offset, invoice_no=f"L{offset}") for offset in range(9)]
    tables = write_data_folder(
        tmp_path / "tables", shopping_history=[SALE], shopping_messages=messages
    )
    rows_decoded = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_decoded.add(len(batch))
            yield batch

    messages_df = read_table(spark, tables, "shopping_messages")
    instrumented_df = messages_df.mapInArrow(count_rows, messages_df.schema)
    monkeypatch.setattr(
        sales_export, "read_text_table", lambda *_arguments: instrumented_df
    )
    export = SalesExport(spark, str(tmp_path))
    export.replace(sales_export.union_history_and_live_sales(spark, tables))
    assert export.read().count() == 10
    assert rows_decoded.value == len(messages)


def test_export_checkpoints_only_for_row_indexing_and_avoids_per_row_path_padding(
    spark, tmp_path, monkeypatch
):
    checkpoint_plans = []
    original_checkpointed = ordering.checkpointed

    def spy_checkpointed(df):
        checkpoint_plans.append(physical_plan(df))
        return original_checkpointed(df)

    monkeypatch.setattr(ordering, "checkpointed", spy_checkpointed)
    export = SalesExport(spark, str(tmp_path))
    export.replace(create_df(spark, [SALE, SALE], schemas.SHOPPING_SCHEMA))
    assert_same_rows(export.read().select("row_index"), [(0,), (1,)])
    assert not any("regexp_replace" in plan for plan in checkpoint_plans)
    assert len(checkpoint_plans) == 1


def test_multi_file_export_is_previewed_and_indexed_in_order(
    large_spark, tmp_path, capsys
):
    class OneRowPerFileExport(SalesExport):
        def write_files(self, sorted_df, path):
            for part_number, row in enumerate(sorted_df.collect(), 99_998):
                file = Path(path) / f"part-{part_number}.csv"
                file.parent.mkdir(exist_ok=True)
                line = f"{row.invoice_no},,,,,,,,{row.invoice_date or ''},"
                file.write_text(f"{','.join(sorted_df.columns)}\n{line}\n")

    dates = [
        date.min,
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2024, 2, 29),
        date.max,
        None,
    ]
    sales = [
        {"invoice_no": f"I{index}", "invoice_date": day}
        for index, day in enumerate(dates)
    ]
    export = OneRowPerFileExport(large_spark, str(tmp_path))
    export.replace(create_df(large_spark, sales[::-1], schemas.SHOPPING_SCHEMA))
    previewed_invoices = [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[2:]
    ]
    assert previewed_invoices == ["I0", "I1", "I2", "I3", "I4"]
    assert_same_rows(
        export.read().select("row_index", "invoice_date"), list(enumerate(dates))
    )


def test_export_retry_reads_input_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sales_df = create_df(spark, [SALE] * 9, schemas.SHOPPING_SCHEMA).mapInArrow(
        count_rows, schemas.SHOPPING_SCHEMA
    )
    export = SalesExport(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(export, "write_files", crash)
        export.replace(sales_df)
    count_before_retry = rows_read.value
    export.replace(sales_df)
    assert rows_read.value - count_before_retry == export.read().count() == 9


def test_export_accepts_new_input_after_write_failure(spark, tmp_path, monkeypatch):
    export = SalesExport(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(export, "write_files", crash)
        export.replace(create_df(spark, [SALE], schemas.SHOPPING_SCHEMA))
    export.replace(
        create_df(spark, [SALE | {"invoice_no": "I2"}], schemas.SHOPPING_SCHEMA)
    )
    assert_same_rows(export.read().select("invoice_no"), [("I2",)])


@pytest.mark.parametrize("busy_day", [date(2024, 1, 31), None])
def test_export_splits_hot_date_across_files(spark, tmp_path, monkeypatch, busy_day):
    monkeypatch.setattr(cuts, "MIN_PART_ROWS", 1)
    dates = [None, date.max, date(1969, 12, 31), date.min, *[busy_day] * 46]
    sales_df = create_df(
        spark, [SALE | {"invoice_date": day} for day in dates], schemas.SHOPPING_SCHEMA
    )
    replicated_df = spark.range(8, numPartitions=8).crossJoin(F.broadcast(sales_df))
    export = SalesExport(spark, str(tmp_path))
    export.replace(replicated_df)
    sorted_dates = sorted(dates * 8, key=lambda day: (day is None, day))
    assert_same_rows(
        export.read().select("row_index", "invoice_date"), list(enumerate(sorted_dates))
    )
    line_counts = [
        len(file.read_text().splitlines())
        for file in (tmp_path / "sales").glob("*.csv")
    ]
    assert max(line_counts) < len(sorted_dates) / 3
