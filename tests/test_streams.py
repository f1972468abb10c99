"""Test streaming job restarts, retries, late messages, rate limiting and failure handling."""

import json
import os
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_file,
    assert_same_rows,
    write_data_folder,
    create_df,
    message,
    run_sql,
)
from tillstream import schemas, sql_specs
from tillstream.catalog import QUERIES
from tillstream.operators.accounts import AccountLookup
from tillstream.reporting import ControlError
from tillstream.sinks.stores import FolderStore
from tillstream.sinks.tables import KeyedTable
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.sources.topics import (
    LATEST,
    open_topic,
    open_orders_archive,
    open_shopping_archive,
)
from tillstream.streaming.drills import copy_topic_in_batches, simulate_restarts
from tillstream.streaming.feeds import ORDERS_FEED
from tillstream.streaming.orders import application, customers
from tillstream.streaming.quarantine import validate_exactly_once
from tillstream.streaming.runner import AVAILABLE_NOW, STATE_STORE_SETTING
from tillstream.streaming.shopping.compaction import (
    compact_sales,
    build_compaction_report,
)
from tillstream.streaming.shopping.end_to_end import carry_exports
from tillstream.streaming.shopping.ingest import get_sales_store, start_ingest
from tillstream.streaming.watch import start_watch

ACCOUNTS = [(1, None, None, "Ads", "North"), (2, None, None, "Mail", None)]
ORDERS_HEADER = ",".join(schemas.TEXT_ORDERS_SCHEMA.names)
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

RESUMABLE_QUERIES = [
    "orders_stream_totals",
    "orders_store_upsert",
    "orders_stream_corrected_totals",
    "orders_stream_sessions",
    "orders_stream_sliding_sales",
    "orders_stream_spend_alerts",
    "orders_totals_update_log",
    "order_message_quarantine",
    "mall_daily_merge",
    "shopper_profile_upsert",
    "shopping_stream_hourly_revenue",
    "channel_stream_comparison",
]


def remove_checkpoint_commits(output_dir: Path) -> None:
    """Delete the checkpoint commit logs to simulate a crash right after the first batch write."""
    commits = list(output_dir.glob("checkpoint/**/commits/0"))
    assert commits
    for commit in commits:
        shutil.rmtree(commit.parent)


def test_jobs_recover_to_same_result_after_post_write_crash(
    spark, awkward_tables, tmp_path
):
    def assert_recovers(name: str) -> None:
        tables = tmp_path / name / "tables"
        output_dir = tmp_path / name / "output"
        source_suffix = (
            "shopping_history" if name == "shopper_profile_upsert" else "_messages"
        )
        shutil.copytree(
            awkward_tables,
            tables,
            ignore=lambda path, _: ["part-1.parquet"] * (source_suffix in path),
        )
        QUERIES[name](spark.newSession(), str(tables), str(output_dir))
        remove_checkpoint_commits(output_dir)
        for remaining_file in Path(awkward_tables).glob(
            f"*{source_suffix}.parquet/part-1.parquet"
        ):
            shutil.copy(remaining_file, tables / remaining_file.parent.name)
        result_df = QUERIES[name](spark.newSession(), str(tables), str(output_dir))
        assert_same_rows(
            result_df, run_sql(sql_specs.build_statement(name), awkward_tables)
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(assert_recovers, name) for name in RESUMABLE_QUERIES
        }
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds messages to both topics and reruns a job on the same output."""
    tables = write_data_folder(tmp_path / "tables", customer_accounts=ACCOUNTS)

    def run_job(name: str, *messages: dict):
        for table in ("order_messages", "shopping_messages") if messages else ():
            add_file(Path(tables), table, messages)
        return QUERIES[name](spark, tables, f"{tmp_path}/output")

    return run_job


def test_correction_retracts_large_amount_without_precision_loss(deliver):
    job = "orders_stream_corrected_totals"
    deliver(
        job,
        message(5, order_id=1, customer_id=1, total=1e30),
        message(6, order_id=2, customer_id=1, total=0.25),
        message(7, order_id=3, customer_id=2, total=4.0),
    )
    totals_df = deliver(
        job,
        message(8, order_id="001", customer_id=1, total=2.0),
        message(1, order_id=2, customer_id=2, total=9.0),
        message(9, order_id=3, customer_id=2, total=None),
    )
    assert_same_rows(totals_df, [("Ads", "North", 2, 2.25), ("Mail", None, 1, None)])
    assert_same_rows(deliver(job, message(10, order_id=3)), [("Ads", "North", 2, 2.25)])


def test_correction_applies_once_after_crash_between_totals_and_orders_writes(
    deliver, monkeypatch
):
    job = "orders_stream_corrected_totals"
    original_merge = KeyedTable.merge

    def fail_known_orders_merge(table, rows, batch):
        if table.path.endswith("known_orders"):
            raise OSError("the disk is full")
        original_merge(table, rows, batch)

    deliver(job, message(1, order_id=1, customer_id=1, total=5))
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="disk"
    ):
        patcher.setattr(KeyedTable, "merge", fail_known_orders_merge)
        deliver(job, message(2, order_id=1, customer_id=1, total=7))
    totals_df = deliver(job, message(3, order_id=1, customer_id=1, total=4))
    assert_same_rows(totals_df, [("Ads", "North", 1, 4.0)])


def test_refund_retracts_alert_only_if_sent_before_threshold_crossing(deliver):
    job = "orders_stream_spend_alerts"
    initial_df = deliver(
        job, message(5, customer_id=1, total=500), message(6, customer_id=2, total=500)
    )
    assert initial_df.count() == 2
    alerts_df = deliver(
        job, message(1, customer_id=1, total=-1), message(9, customer_id=2, total=-1)
    )
    assert_same_rows(
        alerts_df.select("customer_id", "msg_offset", "spent_cents"), [(2, 6, 50_000)]
    )


def test_late_order_merges_two_sessions(deliver):
    def make_order(offset: int, time_of_day: str) -> dict:
        return message(
            offset, customer_id=1, created_at=f"2025-01-01 {time_of_day}:00", total=1
        )

    assert (
        deliver(
            "orders_stream_sessions", make_order(1, "10:00"), make_order(2, "11:00")
        ).count()
        == 2
    )
    merged_df = deliver("orders_stream_sessions", make_order(3, "10:30"))
    assert_same_rows(
        merged_df, [(1, datetime(2025, 1, 1, 10), datetime(2025, 1, 1, 11), 3, 3.0)]
    )


def test_deduplication_state_survives_crash(spark, deliver, tmp_path):
    deliver("shopping_stream_dedup", message(1, age=1))
    remove_checkpoint_commits(tmp_path / "output")
    deduplicated_df = deliver(
        "shopping_stream_dedup", message(2, age=1), message(3, age=2)
    )
    assert_same_rows(deduplicated_df.select("msg_offset"), [(1,), (3,)])
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_backfill_is_idempotent(deliver):
    deliver("shopping_topic_backfill", message(1), message(2, "2025-01-19 00:00"))
    counts_df = deliver("shopping_topic_backfill", message(3))
    assert_same_rows(
        counts_df.select("load_path", "row_count"), [("backfill", 1), ("live", 2)]
    )


def test_simulate_restarts_stops_early_retries_one_batch_then_idles(spark, tmp_path):
    tables = write_data_folder(
        tmp_path, shopping_messages=[message(n) for n in range(3)]
    )
    topic = copy_topic_in_batches(
        open_shopping_archive(spark, tables), f"{tmp_path}/copy"
    )
    table = get_sales_store(spark, str(tmp_path))
    batch_ids_per_run = simulate_restarts(
        lambda append: start_ingest(
            topic, append, f"{tmp_path}/checkpoint", AVAILABLE_NOW
        ),
        table.append,
    )
    assert batch_ids_per_run == [[0, 1], [1, 2], []]
    assert_same_rows(table.read().select("msg_offset"), [(0,), (1,), (2,)])


def test_latest_offsets_skip_backlog_but_include_messages_sent_during_downtime(
    spark, tmp_path
):
    topic = open_shopping_archive(
        spark, write_data_folder(tmp_path, shopping_messages=[message(1)])
    )
    table = get_sales_store(spark, str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoint"
    query = start_ingest(topic, table.append, checkpoint, "100 milliseconds", LATEST)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    add_file(tmp_path, "shopping_messages", [message(2), message(0, partition=1)])
    start_ingest(
        topic, table.append, checkpoint, AVAILABLE_NOW, LATEST
    ).awaitTermination()
    assert_same_rows(table.read().select(*schemas.POSITION_COLUMNS), [(0, 2), (1, 0)])


@pytest.mark.parametrize(
    ("name", "counted"),
    [
        ("shopping_ingest_restart", "sum(row_count)"),
        ("orders_totals_restart_upsert", "sum(order_count)"),
        ("orders_feed_publish", "count(*)"),
        ("orders_end_to_end", "sum(order_count)"),
        ("shopping_end_to_end", "sum(row_count)"),
    ],
)
def test_each_run_ingests_new_data_incrementally(deliver, tmp_path, name, counted):
    counts = []
    for start_id in (10, 20, 30):
        ids = range(start_id, start_id + 10)
        orders = [{"order_id": str(n), "customer_id": "1"} for n in ids]
        lines = [("a.csv", n, "I1,C1,Male,28,Toys,1,2,Cash,5/8/2024,Quay") for n in ids]
        add_file(tmp_path / "tables", "order_csv_rows", orders)
        add_file(tmp_path / "tables", "shopping_csv_lines", lines)
        result_df = deliver(name, *(message(n, customer_id=1) for n in ids))
        counts.append(result_df.selectExpr(counted).first()[0])
    assert counts == [10, 20, 30]


def test_new_export_with_same_name_and_length_is_ingested(spark, tmp_path):
    for invoice in ("I1", "I2"):
        line = ("a.csv", 2, f"{invoice},C1,Male,28,Toys,1,2,Cash,5/8/2024,Quay")
        table = carry_exports(
            create_df(spark, [line], schemas.TEXT_LINES_SCHEMA), str(tmp_path)
        )
    assert_same_rows(table.read().select("invoice_no"), [("I1",), ("I2",)])


def test_all_updated_totals_are_printed(spark, tmp_path, capsys):
    accounts = [(n, None, None, "Ads", f"state-{n}") for n in range(1500)]
    messages = [message(n, customer_id=n, total=1) for n in range(1500)]
    tables = write_data_folder(
        tmp_path, customer_accounts=accounts, order_messages=messages
    )
    application.orders_stream_totals(spark, tables)
    stdout = capsys.readouterr().out
    assert len(set(re.findall(r"state-\d+", stdout))) == 1500
    assert " |-- total_sum_amount: double" in stdout


def test_watch_prints_all_new_messages_without_truncation(spark, tmp_path, capsys):
    topic = open_shopping_archive(
        spark, write_data_folder(tmp_path, shopping_messages=[message(0, old=1)])
    )
    start_watch(
        topic, f"{tmp_path}/checkpoint", LATEST, AVAILABLE_NOW
    ).awaitTermination()
    messages = [message(n, note=f"{n} " * 200) for n in range(1, 51)]
    # The last payload is deliberately invalid UTF-8.
    add_file(
        tmp_path,
        "shopping_messages",
        [*messages, message(51) | {"msg_value": b"\xff\x00a"}],
    )
    start_watch(
        topic, f"{tmp_path}/checkpoint", LATEST, AVAILABLE_NOW
    ).awaitTermination()
    stdout = capsys.readouterr().out
    assert all(row["msg_value"].decode() in stdout for row in messages)
    assert "| FF0061\n" in stdout and '"old"' not in stdout


def test_compaction_merges_small_batches_into_date_sorted_files(spark, tmp_path):
    for batch_id in range(12):
        messages = [
            message(28 * batch_id + n, invoice_date=f"2025-01-{n + 1:02}")
            for n in range(28)
        ]
        add_file(tmp_path, "shopping_messages", messages)
    topic = open_shopping_archive(spark, str(tmp_path))
    topic.files_per_batch = 1
    table, compacted = (
        get_sales_store(spark, f"{tmp_path}/{name}") for name in ("live", "compacted")
    )
    start_ingest(
        topic, table.append, f"{tmp_path}/ingest", AVAILABLE_NOW
    ).awaitTermination()
    compact_sales(table, compacted, f"{tmp_path}/compaction", rows_per_file=120)

    part_files = sorted((tmp_path / "compacted").rglob("part-*.parquet"))
    rows = [
        row for file in part_files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    dates = [row["invoice_date"] for row in rows]
    assert len(part_files) == 3 and len(dates) == 12 * 28 and dates == sorted(dates)
    report = build_compaction_report(table, compacted).collect()
    assert all(
        day.row_count == day.files_before == 12 and day.files_after <= 2
        for day in report
    )


def test_totals_log_appends_only_updated_keys(spark, deliver, tmp_path):
    job = "orders_stream_totals"
    deliver(job, message(1, customer_id=1, total=2), message(2, customer_id=2, total=3))
    deliver(job, message(3, customer_id="1.0", total="5"))

    raw_store, totals_log = application.open_folder_stores(spark, f"{tmp_path}/output")
    log_df = totals_log.read()
    expected = [("Ads", 0, 2.0), ("Mail", 0, 3.0), ("Ads", 1, 7.0)]
    assert_same_rows(log_df.select("source", "batch_id", "total_sum_amount"), expected)
    timestamps = log_df.select("batch_id", "processed_at").distinct().collect()
    assert [bool(re.fullmatch(r"[\d-]{10} [\d:]{8}", ts)) for _, ts in timestamps] == [
        True,
        True,
    ]
    assert raw_store.read().count() == 3


def test_totals_limit_state_partitions_without_reducing_join_parallelism(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, "23")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    messages = [message(1, customer_id=1, total=2)]
    tables = write_data_folder(
        tmp_path, customer_accounts=ACCOUNTS, order_messages=messages
    )
    _, totals_log = application.open_folder_stores(session, str(tmp_path))
    with AccountLookup(read_table(session, tables, "customer_accounts")) as accounts:
        stream_df = open_orders_archive(session, tables).stream()
        checkpoint = f"{tmp_path}/checkpoint"
        query = application.start_totals_log(
            stream_df, accounts, totals_log, checkpoint, AVAILABLE_NOW
        )
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 4
    plan = query._jsq.explainInternal(False)
    assert set(re.findall(r"hashpartitioning\(customer_id#\w+, (\d+)\)", plan)) == {
        "23"
    }
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == "23"


@pytest.mark.parametrize("failing", [0, 1], ids=["raw_store", "totals_log"])
def test_orders_application_fails_when_any_sink_fails(spark, tmp_path, failing):
    def fail_append(rows, batch):
        raise OSError("the store is down")

    messages = [message(1, customer_id=1, total=2)]
    tables = write_data_folder(
        tmp_path, customer_accounts=ACCOUNTS, order_messages=messages
    )
    topic = open_orders_archive(spark, tables)
    customers_df = read_table(spark, tables, "customer_accounts")
    stores = application.open_folder_stores(spark, str(tmp_path))
    stores[failing].append = fail_append
    with pytest.raises(StreamingQueryException, match="the store is down"):
        application.run_orders_application(
            topic, customers_df, *stores, f"{tmp_path}/checkpoint"
        )
    assert not spark.streams.active


def test_running_stream_reloads_replaced_customers_file(
    large_spark, tmp_path, monkeypatch
):
    read_calls = []
    original_read = customers.read_customers
    path = tmp_path / "customers.csv"
    monkeypatch.setattr(
        customers,
        "read_customers",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    topic = open_orders_archive(large_spark, write_data_folder(tmp_path))
    path.write_text("id,source,state\n1,Ads,North\n")

    def send_and_process(*messages: dict) -> None:
        add_file(tmp_path / "outbox", "order_messages", messages)
        (file,) = (tmp_path / "outbox").rglob("part-*")
        file.rename(f"{topic.path}/from-{messages[0]['msg_offset']}.parquet")
        for _ in range(2):
            query.processAllAvailable()

    with customers.RefreshingTotals(
        large_spark, f"{tmp_path}/totals", str(path)
    ) as totals:
        query = totals.start(
            topic.stream(), f"{tmp_path}/checkpoint", "50 milliseconds"
        )
        try:
            send_and_process(
                message(1, customer_id=1, total=2), message(2, customer_id=2, total=3)
            )
            assert_same_rows(totals.waiting(), [(2, 1, 3.0)])
            assert len(read_calls) == 1
            path.write_text("id,source,state\n1,Ads,South\n2,Mail,\n")
            send_and_process(message(3, customer_id=1, total=5))
        finally:
            query.stop()
    assert totals.waiting().isEmpty() and len(read_calls) == 2
    expected = [
        ("Ads", "North", 1, 2.0, 0),
        ("Ads", "South", 1, 5.0, 0),
        ("Mail", None, 1, 3.0, 1),
    ]
    assert_same_rows(totals.totals(), expected)


@pytest.mark.parametrize(
    "job", ["orders_stream_spend_alerts", "orders_stream_corrected_totals"]
)
def test_late_order_lookup_prunes_intervening_files(deliver, monkeypatch, job):
    def make_order(day: int, offset: int) -> dict:
        return message(
            offset, f"2025-01-{day:02}", order_id=1000 * day, customer_id=1, total=300
        )

    monkeypatch.setattr(KeyedTable, "SMALL_BYTES", 0)
    monkeypatch.setattr(KeyedTable, "MAX_FOLD_BYTES_PER_CORE", 0)
    for day in (1, 10):
        deliver(job, make_order(day, day))
    input_files, original_read = [], KeyedTable.read

    def read_and_track_files(table, only=None, within=None):
        df = original_read(table, only, within)
        input_files.extend(
            df.inputFiles() if table.path.endswith(("spending", "orders")) else []
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", read_and_track_files)
    result_df = deliver(job, make_order(20, 20), make_order(1, 21))
    versions = {
        int(number) for number in re.findall(r"version=(\d+)", " ".join(input_files))
    }
    assert 0 in versions and 1 not in versions
    assert_same_rows(result_df.select("order_count"), [(2 if "alerts" in job else 3,)])


def write_order_file(path: Path, order_ids) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([ORDERS_HEADER, *(f"{n},,,,,,,2.5,1" for n in order_ids)])
    )


def test_rate_limited_feed_respects_limit_and_resumes_mid_file(spark, tmp_path):
    write_order_file(tmp_path / "inbox" / "orders.csv", range(7))
    topic = open_topic(spark, "orders", f"{tmp_path}/topic")
    original_publish = topic.publish
    attempt_times = []

    def fail_once(payloads, batch):
        attempt_times.append(time.monotonic())
        original_publish(payloads, batch)
        if len(attempt_times) == 2:
            raise OSError("the connection broke")

    topic.publish = fail_once
    with pytest.raises(StreamingQueryException, match="the connection broke"):
        ORDERS_FEED.send_files(f"{tmp_path}/inbox", topic, f"{tmp_path}/checkpoint", 2)
    assert topic.read().count() == 4
    ORDERS_FEED.send_files(f"{tmp_path}/inbox", topic, f"{tmp_path}/checkpoint", 2)

    published = topic.read().orderBy("msg_offset").collect()
    assert [json.loads(row.msg_value)["order_id"] for row in published] == list(
        "0123456"
    )
    assert (
        attempt_times[1] - attempt_times[0] > 0.9
        and attempt_times[-1] - attempt_times[2] > 1.9
    )


def test_rate_limited_feed_sorts_files_by_number_not_mtime(spark, tmp_path):
    for age, number in enumerate((2, 99_999, 100_000)):
        write_order_file(
            tmp_path / "inbox" / f"part-{number:05}.csv", [number, -number]
        )
        os.utime(tmp_path / "inbox" / f"part-{number:05}.csv", (1e9 - age, 1e9 - age))
    topic = open_topic(spark, "orders", f"{tmp_path}/topic")
    published = []
    topic.publish = lambda payloads, batch: published.extend(payloads.collect())
    ORDERS_FEED.send_files(f"{tmp_path}/inbox", topic, f"{tmp_path}/checkpoint", 3)
    ids = [int(json.loads(row.msg_value)["order_id"]) for row in published]
    assert ids == [2, -2, 99_999, -99_999, 100_000, -100_000]


def test_order_ingest_respects_files_per_batch_limit(spark, tmp_path):
    for number in range(5):
        write_order_file(tmp_path / "inbox" / f"{number}.csv", [number])
    accounts_df = create_df(spark, ACCOUNTS, schemas.ACCOUNTS_SCHEMA)
    application.ingest_order_files(
        f"{tmp_path}/inbox", accounts_df, str(tmp_path), files_per_batch=2
    )
    batch_dirs = sorted((tmp_path / schemas.ORDERS_TOPIC).glob("version=*"))
    assert [spark.read.parquet(str(batch_dir)).count() for batch_dir in batch_dirs] == [
        2,
        2,
        1,
    ]


def test_restart_ingests_only_new_order_files_regardless_of_mtime(spark, tmp_path):
    accounts_df = create_df(spark, ACCOUNTS, schemas.ACCOUNTS_SCHEMA)
    inbox = tmp_path / "inbox"
    for name, order_ids, mtime in (
        ("new.csv", [1, 2], time.time()),
        ("old.csv", [3], 1e9),
    ):
        write_order_file(inbox / name, order_ids)
        os.utime(inbox / name, (mtime, mtime))
        totals_df = application.ingest_order_files(
            str(inbox), accounts_df, f"{tmp_path}/output"
        )
    assert_same_rows(totals_df, [("Ads", "North", 3, 7.5)])


def test_exactly_once_validation_detects_missing_message_masked_by_duplicate(
    spark, tmp_path
):
    store = FolderStore(spark, str(tmp_path), "rows", schemas.POSITION_DDL)
    store.append(create_df(spark, [(0, 1), (0, 1)], schemas.POSITION_DDL), Batch())
    with pytest.raises(ControlError):
        validate_exactly_once(
            create_df(spark, [(0, 1), (0, 2)], schemas.POSITION_DDL), store
        )
