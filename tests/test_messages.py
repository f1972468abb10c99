"""Tests for JSON message serialization and deserialization. Malformed payloads are synthetic."""

import hashlib
import json
import math
from datetime import date

import pytest

from tests.support import assert_same_rows, create_df, run_sql
from tillstream import schemas, sql_specs
from tillstream.operators.messages import decode_orders, decode_shopping
from tillstream.streaming.feeds import orders_feed_publish, shopping_feed_publish
from tillstream.streaming.shopping.dedup import shopping_stream_dedup
from tillstream.streaming.shopping.ingest import shopping_stream_ingest


def create_payloads_df(spark, *payloads):
    values = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return create_df(spark, [(value,) for value in values], "msg_value binary")


def test_fields_are_null_unless_payload_is_single_json_object(spark):
    malformed = [
        None,
        b"",
        b"text",
        b"null",
        b'[{"age": 1}]',
        b'{"age": 1',
        b"{'age': 1}",
    ]
    malformed += [
        b'{"age": 1} x',
        b'{"age": 1},{"age": 1}',
        b'{"age": 1, "gender": "\xff"}',
    ]
    malformed += [
        b'{"age": 1,}',
        b'{"age": 01}',
        b'{"age": 1, "note": tru}',
        b'{"age": 1}]',
    ]
    malformed += [b'{"age": 1}], "more": [2', b'{"age": 1}], "closed": true}']
    malformed += [
        b'{"age": 1, "price": %s}' % token for token in (b"+INF", b"-INF", b"Infinity")
    ]
    malformed += [b'{"age": 1, "note": [-Infinity]}', b'{"age": 1},{"end_7c1e4d2b":""}']
    decoded_df = decode_shopping(create_payloads_df(spark, *malformed)).select(
        "is_object", "age"
    )
    assert_same_rows(decoded_df, [(False, None)] * len(malformed))


def test_type_mismatch_nulls_only_affected_field(spark):
    messages_df = create_payloads_df(
        spark,
        '{"age": 28, "price": 2, "invoice_date": "2024-08-05"}',
        '{"age": 28.0, "price": NaN, "invoice_date": "05/08/2024"}',
        '{"age": "28", "price": "1.5"}',
        '{"age": 99999999999, "price": "NaN"}',
        '{"age": {"years": 3}, "price": 1.5}',
        '{"Age": 1, "price": null}',
        '{"age": "x", "age": 3, "price": 1, "price": null}',
        '{"invoice_no": "a", "age": {"a": 1, "a": 2}, "price": 2}',
        '{"quantity": [{"a": 1, "a": 2}], "age": 4, "price": NaN, "invoice_date": "2024-08-06"}',
        '{"quantity": {"a": 1, "a": 2}, "age": "5", "price": 2.5}',
        '{"age": 6, "note": "+INF \\" Infinity"}',
    )
    decoded_df = decode_shopping(messages_df).select(
        "age", "price", "invoice_date", "has_bad_type"
    )
    expected = [
        (28, 2.0, date(2024, 8, 5), False),
        (None, math.nan, None, True),
        (None, None, None, True),
        (None, None, None, True),
        (None, 1.5, None, True),
        (None, None, None, False),
        (3, None, None, False),
        (None, 2.0, None, True),
        (4, math.nan, date(2024, 8, 6), True),
        (None, 2.5, None, True),
        (6, None, None, False),
    ]
    assert_same_rows(decoded_df, expected)


def test_order_fields_decode_any_json_value_as_string(spark):
    expected_by_json = {
        '" 7 "': " 7 ",
        '""': "",
        "null": None,
        "123456789012345678901234": "123456789012345678901234",
        "1.50": "1.5",
        "2.0": "2.0",
        "0.0001": "1.0E-4",
        "7000008261.0": "7.000008261E9",
        "NaN": '"NaN"',
        "true": "true",
        '{"a": [1, 2]}': '{"a":[1,2]}',
    }
    decoded_df = decode_orders(
        create_payloads_df(
            spark, *(f'{{"total": {value}}}' for value in expected_by_json)
        )
    )
    assert [row.total for row in decoded_df.collect()] == list(
        expected_by_json.values()
    )


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


@pytest.mark.parametrize(
    ("publish", "topic", "source"),
    [
        (
            shopping_feed_publish,
            "shopping_topic",
            "SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM shopping_history",
        ),
        (
            orders_feed_publish,
            "orderstopic",
            "SELECT nullif(nullif(COLUMNS(*), ''), 'NaN') FROM order_csv_rows",
        ),
    ],
    ids=["shopping", "orders"],
)
def test_published_rows_round_trip(large_spark, awkward_tables, publish, topic, source):
    expected = run_sql(source, awkward_tables)
    published = publish(large_spark, awkward_tables).toArrow()
    assert_same_rows(published.select(expected.column_names), expected)
    for row in published.to_pylist():
        assert (row["topic"], row["has_key"]) == (topic, False)
        assert (
            list(json.loads(row["message"], parse_constant=_reject_json_constant))
            == expected.column_names
        )


def test_ingest_writes_one_enriched_row_per_message(large_spark, awkward_tables):
    columns = ", ".join(
        [*schemas.POSITION_COLUMNS, *schemas.SHOPPING_SCHEMA.names, "total"]
    )
    events_sql = sql_specs.build_statement("shopping_events")
    expected = run_sql(
        f"SELECT {columns}, dayname(invoice_date) FROM ({events_sql})", awkward_tables
    )
    ingested_df = shopping_stream_ingest(large_spark, awkward_tables)
    assert_same_rows(ingested_df.drop("batch_id"), expected)
    assert_same_rows(ingested_df.select("batch_id").distinct(), [(0,), (1,)])


def test_stream_deduplicates_messages_by_payload(large_spark, awkward_tables):
    messages = run_sql("FROM shopping_messages", awkward_tables).to_pylist()
    payload_by_position = {
        (row["partition_id"], row["msg_offset"]): row["msg_value"] for row in messages
    }
    deduplicated_rows = shopping_stream_dedup(large_spark, awkward_tables).collect()
    emitted_payloads = [
        payload_by_position[row.partition_id, row.msg_offset]
        for row in deduplicated_rows
    ]
    assert sorted(emitted_payloads) == sorted(
        set(filter(None, payload_by_position.values()))
    )
    for row, payload in zip(deduplicated_rows, emitted_payloads):
        assert row[:2] == (hashlib.sha256(payload).hexdigest(), len(payload))
