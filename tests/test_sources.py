"""Test the CSV file and topic sources."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, write_data_folder, create_df, message
from tillstream import schemas
from tillstream.sinks.versions import Batch
from tillstream.sources import csv_files, topics


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    file_lines = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(300)],
        "short.csv": ["one"],
    }
    for name, lines in file_lines.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        (name, n, line)
        for name in file_lines
        for n, line in enumerate(file_lines[name], 1)
    ]
    assert_same_rows(csv_files.read_numbered_lines(session, str(tmp_path)), expected)


def test_read_customers_validates_required_columns_case_insensitively(spark, tmp_path):
    (tmp_path / "good.csv").write_text("ID,Source,state\n7.0,Ads,007\nx,,\n")
    (tmp_path / "bad.csv").write_text("ID,name\n1,a\n")
    customers_df = csv_files.read_customers(spark, f"{tmp_path}/good.csv")
    assert_same_rows(customers_df, [(7, "Ads", "007"), (None, None, None)])
    with pytest.raises(ValueError, match="source, state"):
        csv_files.read_customers(spark, f"{tmp_path}/bad.csv")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        " a ",
        'a,"b"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#a",
        "\ta",
        "null",
        "a\0b",
    ]
    df = create_df(
        spark,
        [(value, value) for value in [*values, None]],
        "first string, second string",
    )
    csv_files.write_csv(df.coalesce(1), f"{tmp_path}/files")
    assert_same_rows(csv_files.read_csv(spark, f"{tmp_path}/files", df.schema), df)


def test_folder_topic_assigns_unique_message_positions(spark, tmp_path):
    topic = topics.open_topic(spark, "test", f"{tmp_path}/topic")
    payloads_df = create_df(spark, [(b"same",)] * 5, "msg_value binary")
    for label in ("first", "second", "second"):
        topic.publish(payloads_df, Batch(label))
    positions = topic.read().select(*schemas.POSITION_COLUMNS).collect()
    assert len(positions) == len(set(positions)) == 10


def test_start_timestamp_resolves_to_one_offset_per_partition(spark, tmp_path):
    early = "2025-01-01 10:00"
    late = "2025-01-01 12:00"
    messages = [
        message(3, early),
        message(5, late),
        message(9, early),
        message(4, early, partition=1),
    ]
    topic = topics.open_orders_archive(
        spark, write_data_folder(tmp_path, order_messages=messages)
    )
    offsets_df = topic.offsets_at("2025-01-01 12:00:00")
    assert_same_rows(offsets_df, [(0, 5), (1, 5)])
    assert_same_rows(
        topic.read(before=offsets_df).select(*schemas.POSITION_COLUMNS),
        [(0, 3), (1, 4)],
    )


def test_kafka_url_maps_to_connector_options(spark):
    topic = topics.open_topic(
        spark, "sales", "kafka://a:9092,b:9092", {"failOnDataLoss": "false"}
    )
    options = topic.read_options(
        topics.LATEST, create_df(spark, [(0, 2**40)], topics.OFFSETS_SCHEMA)
    )
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert (options["subscribe"], options["failOnDataLoss"]) == ("sales", "false")
    assert options["startingOffsets"] == "latest"
    assert json.loads(options["endingOffsets"]) == {"sales": {"0": 2**40}}


def test_kafka_records_are_converted_to_message_schema(large_spark):
    sent_at = datetime(2025, 1, 1, 12)
    records_df = create_df(
        large_spark,
        [(None, b"{}", "sales", 2, 9, sent_at.replace(tzinfo=UTC), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.schema == schemas.MESSAGES_SCHEMA
    assert_same_rows(messages_df, [(9, 2, "sales", sent_at, 0, None, b"{}")])
