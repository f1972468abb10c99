"""End-to-end CLI tests, from input files to tables. All exports and credentials are synthetic."""

import shlex
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from tests.support import assert_same_rows, write_data_folder, message
from tillstream import cli, schemas
from tillstream.catalog import QUERIES
from tillstream.operators.sales import SALES_SCHEMA
from tillstream.sinks.stores import JdbcStore
from tillstream.streaming.orders.application import current_totals, open_folder_stores
from tillstream.streaming.shopping.ingest import get_sales_store

HEADER = ",".join(schemas.SHOPPING_SCHEMA.names)
EXPORT = f"""{HEADER}
I2,C1,Male,28.0,"Toys, small",2,1.5,Cash,6/8/2024,Quay
I3,C2,Female,40,Books,1,NaN,Cash,2024-08-01,Quay
I4,too,short
I1,C1,Male,28,Books,3,2.5,Cash,05/08/2024,Quay
"""
ORDERS = f"""{",".join(schemas.TEXT_ORDERS_SCHEMA.names)}
1,2025-01-01 10:00:00,,5,1,2,0.5,2.5,007
2,2025-01-01 10:00:00,,5,1,2,0.5,NaN,7.0
3,2025-01-01 10:00:00,,5,1,2,0.5,9,8
"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a directory with exports, orders and customers."""
    inputs = {
        "exports": EXPORT,
        "orders": ORDERS,
        "customers": "ID,source,state\n7,Ads,North\n",
    }
    for name, text in inputs.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "file.csv").write_text(text)
    log_args = ["--log-level", "FATAL"]
    return lambda command: cli.main(
        log_args + shlex.split(command.replace("@", str(tmp_path)))
    )


def test_list_describes_every_query(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(descriptions.values())


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in guide] == []


def test_default_feed_rate_and_trigger_intervals():
    def parse_command(command: str):
        return cli.build_parser().parse_args(
            f"{command} --topic t --checkpoint c".split()
        )

    assert parse_command("feed orders --input i").rate == 1
    assert parse_command("ingest --sales-location s").interval == "5 seconds"
    orders_args = parse_command(
        "orders --raw-location r --totals-location t --customers c"
    )
    assert orders_args.interval == "15 seconds"


def test_exports_are_prepared_published_and_ingested_into_jdbc(
    spark, run, tmp_path, monkeypatch, capsys
):
    run("prepare --input @/exports --output @/out")
    (prepared_file,) = (tmp_path / "out" / "prepared").glob("*.csv")
    assert prepared_file.read_text().splitlines() == [
        HEADER,
        "I1,C1,Male,28,Books,3,2.5,Cash,2024-08-05,Quay",
        'I2,C1,Male,,"Toys, small",2,1.5,Cash,2024-08-06,Quay',
        "I3,C2,Female,40,Books,1,,Cash,,Quay",
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert_same_rows(rejected_df, [("file.csv", 4, "I4,too,short", "too_few_fields")])
    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in ("duplicate_rows", "null_count", "std", "q50", "Earliest")
    )

    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    monkeypatch.setenv("SALES_PASSWORD", "made-up")
    run(
        "feed shopping --input @/out/prepared --topic @/topic --checkpoint @/feed --rate unlimited"
    )
    run("consume shopping --topic @/topic --checkpoint @/console --drain")
    assert capsys.readouterr().out.count('"shopping_mall":"Quay"}') == 3
    run(
        "ingest --topic @/topic --checkpoint @/ingest --drain --sales-kind jdbc "
        f"--sales-location {url} --sales-user tester --sales-password-env SALES_PASSWORD"
    )
    store = JdbcStore(spark, url, "shopping_data", SALES_SCHEMA, {"user": "tester"})
    expected = [
        ("I1", 7.5, "Monday", 0),
        ("I2", 3.0, "Tuesday", 0),
        ("I3", None, None, 0),
    ]
    sales_df = store.read().select("invoice_no", "total", "day_of_week", "batch_id")
    assert_same_rows(sales_df, expected)


def test_export_ingestion_and_compaction_are_idempotent(spark, run, tmp_path):
    for _ in range(2):
        run("carry-exports --input @/exports --output @/out")
        run("compact --input @/out --output @/compact")
    dates_df = (
        get_sales_store(spark, f"{tmp_path}/compact").read().select("invoice_date")
    )
    assert_same_rows(dates_df, [(date(2024, 8, 5),), (date(2024, 8, 6),), (None,)])


def test_one_step_and_two_step_order_pipelines_produce_same_totals(
    spark, run, tmp_path
):
    run("carry-orders --input @/orders --customers @/customers --output @/one")
    run("feed orders --input @/orders --topic @/topic --checkpoint @/feed --rate 100")
    run(
        "orders --topic @/topic --checkpoint @/app --drain --customers @/customers "
        "--raw-location @/two --totals-location @/two"
    )
    for output in ("one", "two"):
        raw_store, totals_log = open_folder_stores(spark, f"{tmp_path}/{output}")
        assert raw_store.read().count() == 3
        assert_same_rows(current_totals(totals_log), [("Ads", "North", 2, 2.5)])


def test_history_live_sales_and_backfill_share_one_table(spark, run, tmp_path):
    messages = [
        message(day, f"2025-01-0{day} 10:00", invoice_date=f"{day}/1/2025")
        for day in (1, 2)
    ]
    write_data_folder(
        tmp_path, shopping_history=[{"invoice_no": "I1"}], shopping_messages=messages
    )
    common_args = "--topic @/shopping_messages.parquet --checkpoint @/ingest --sales-location @/out"
    run("load-history --input @/shopping_history.parquet --sales-location @/out")
    run(f"ingest {common_args} --start-time 2025-01-02 --day-first --drain")
    run(f"backfill {common_args} --start-time 2025-01-02 --day-first")
    sales_df = (
        get_sales_store(spark, f"{tmp_path}/out")
        .read()
        .select("load_path", "day_of_week")
    )
    assert_same_rows(
        sales_df, [("history", None), ("backfill", "Wednesday"), ("live", "Thursday")]
    )


def test_run_prints_and_writes_result(spark, run, awkward_tables, tmp_path, capsys):
    run(f"run shopping_null_counts --tables {awkward_tables} --output @/out")
    assert "null_share" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == 10


def test_unmatched_orders_are_counted_after_customer_refresh(run, tmp_path, capsys):
    run(
        "feed orders --input @/orders --topic @/topic --checkpoint @/feed --rate unlimited"
    )
    command = "refreshing-totals --topic @/topic --checkpoint @/at --customers @/customers --drain"
    run(f"{command} --output @/totals")
    assert "Mail" not in capsys.readouterr().out
    (tmp_path / "customers" / "file.csv").write_text("id,source,state\n8,Mail,South\n")
    run(f"{command} --output @/totals")
    assert "Mail|South|1|9.0|1" in capsys.readouterr().out.replace(" ", "")


def test_loads_star_schema_and_accounts_and_exports_sales(spark, run, tmp_path):
    write_data_folder(
        tmp_path, shopping_history=[{"age": 1}], shopping_messages=[message(1, age=2)]
    )
    (tmp_path / "accounts.csv").write_text(
        f"{','.join(schemas.ACCOUNTS_SCHEMA.names)}\n7,A,B,Ads,North\n"
    )
    run("load-star --input @/shopping_history.parquet --output @/out --name first")
    run("load-accounts --input @/accounts.csv --output @/out --number 1")
    run("export-sales --tables @ --output @/out")
    for table in ("fact_sales", "dim_shopper", "account_history"):
        assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == 1
    exported_df = spark.read.csv(f"{tmp_path}/out/sales", header=True)
    assert_same_rows(exported_df.select("age"), [("1",), ("2",)])
