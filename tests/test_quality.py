"""Test that data quality checks detect injected synthetic faults without false positives."""

from datetime import date, datetime, timedelta

from tests.support import assert_same_rows, write_data_folder, create_df, message
from tillstream import schemas
from tillstream.plans.orders.refunds import match_refunds
from tillstream.plans.quality.drift import compute_feature_drift
from tillstream.plans.quality.outages import topic_outages
from tillstream.streaming.shopping.repair import shopping_message_repair

MINUTE = timedelta(minutes=1)


def generate_minute_timestamps() -> list[datetime]:
    opening_hours = [timedelta(minutes=minute) for minute in range(10 * 60, 14 * 60)]
    return [
        datetime(2025, 1, day) + delta for day in (1, 2, 3) for delta in opening_hours
    ]


def run_topic_outages(spark, folder, timestamps):
    messages = [message(offset, str(ts)) for offset, ts in enumerate(timestamps)]
    return topic_outages(spark, write_data_folder(folder, order_messages=messages))


def test_outage_detection_flags_midday_gap_and_ignores_overnight_gaps(spark, tmp_path):
    start = datetime(2025, 1, 2, 11, 30)
    end = datetime(2025, 1, 2, 12, 30)
    timestamps = [
        end if start <= ts < end else ts for ts in generate_minute_timestamps()
    ]
    expected = [("orders", start, end, 60.0, 0, 61, end + MINUTE)]
    assert_same_rows(run_topic_outages(spark, tmp_path, timestamps), expected)


def test_outage_spans_isolated_messages_and_burst_spans_multiple_minutes(
    spark, tmp_path
):
    start1 = datetime(2025, 1, 2, 10, 30)
    end1 = datetime(2025, 1, 2, 12, 30)
    start2 = datetime(2025, 1, 3, 13)
    end2 = datetime(2025, 1, 3, 13, 50)
    timestamps = [
        ts
        for ts in generate_minute_timestamps()
        if not (start1 <= ts < end1 or start2 <= ts < end2)
    ]
    timestamps += [
        start1 + 40 * MINUTE,
        start1 + 80 * MINUTE,
        *[end1, end1 + MINUTE] * 59,
    ]
    expected = [
        ("orders", start1, end1, 2, 120, end1 + 2 * MINUTE),
        ("orders", start2, end2, 0, 0, None),
    ]
    assert_same_rows(
        run_topic_outages(spark, tmp_path, timestamps).drop("expected_messages"),
        expected,
    )


def test_sample_topic_has_one_afternoon_outage(spark, data_dir):
    (outage,) = topic_outages(spark, str(data_dir / "sf0.1")).collect()
    assert outage.feed == "orders" and 550 < outage.burst_messages < 600
    assert abs(outage.silent_from - datetime(2025, 1, 12, 13)) <= 5 * MINUTE
    assert abs(outage.silent_until - datetime(2025, 1, 12, 19)) <= 5 * MINUTE


def test_drift_is_null_without_live_rows(spark):
    history = [{"gender": "Female", "age": 30, "price": 5.0}] * 50 + [{}]
    drift_df = compute_feature_drift(
        *(create_df(spark, rows, schemas.SHOPPING_SCHEMA) for rows in (history, []))
    )
    assert_same_rows(
        drift_df.select("stability_index", "has_drifted"), [(None, None)] * 6
    )


def test_field_missing_from_live_data_is_flagged_as_drift(spark):
    history = [
        {"gender": gender, "age": 30, "price": 5.0}
        for gender in ("Female", "Male") * 50
    ]
    live = [row | {"gender": None} for row in history[:40]]
    drift_df = compute_feature_drift(
        *(create_df(spark, rows, schemas.SHOPPING_SCHEMA) for rows in (history, live))
    )
    drifted_df = drift_df.filter("has_drifted").select(
        "trait", "new_values", "vanished_values"
    )
    assert_same_rows(drifted_df, [("gender", 1, 2)])


def test_repairs_only_unambiguous_messages(spark, tmp_path):
    valid = {
        "invoice_no": "I1",
        "quantity": 2,
        "price": 1.5,
        "invoice_date": "2024-08-05",
    }
    repairable = [{"quantity": 2.0}, {"price": "1.5"}, {"invoice_date": "5/8/2024"}]
    repairable += [
        {"price": None, "Price": 1.5},
        {"quantity": "2", "PRICE": 99},
        {"age": float("nan")},
    ]
    ambiguous = [{"price": "1,5"}, {"quantity": 2.5}, {"invoice_date": "5/8/24"}]
    ambiguous += [{"age": "unknown"}, {"age": 28.5}, {"age": "12,50"}]
    ambiguous.append({"price": None, "Price": 1.5, "PRICE": 99})
    messages = [
        message(n, **(valid | fault))
        for n, fault in enumerate([*repairable, *ambiguous, {}])
    ]
    repaired_df = shopping_message_repair(
        spark, write_data_folder(tmp_path, shopping_messages=messages)
    )
    expected = [(n, 2, 1.5, date(2024, 8, 5)) for n in range(len(repairable))]
    assert_same_rows(
        repaired_df.select("msg_offset", "quantity", "price", "invoice_date"), expected
    )


def test_refund_matches_latest_prior_purchase(spark):
    join_keys = {"customer_id": 1, "product_id": 1}
    orders = [
        join_keys
        | {"order_id": day, "created_at": datetime(2024, 1, day), "quantity": quantity}
        for day, quantity in enumerate([-1, 5, 2, -2, -3], 1)
    ]
    orders.append(orders[-1] | {"order_id": 6, "product_id": 2})
    matches_df = match_refunds(create_df(spark, orders, schemas.TYPED_ORDERS_SCHEMA))
    expected = [(1, None, "no_purchase"), (4, 3, "matched"), (5, 3, "exceeds_purchase")]
    expected.append((6, None, "no_purchase"))
    assert_same_rows(
        matches_df.select("order_id", "purchase_order_id", "status"), expected
    )


def test_refunds_accumulate_per_purchase_and_untraceable_refunds_are_retained(spark):
    join_keys = {"customer_id": 1, "product_id": 1}
    orders = [
        join_keys
        | {"order_id": day, "created_at": datetime(2024, 1, day), "quantity": quantity}
        for day, quantity in enumerate([2, -2, -2, -2], 1)
    ]
    orders += [
        orders[1] | {"order_id": 9, column: None}
        for column in (*join_keys, "created_at")
    ]
    matches_df = match_refunds(create_df(spark, orders, schemas.TYPED_ORDERS_SCHEMA))
    expected = [
        (2, 2, "matched"),
        (3, 4, "exceeds_purchase"),
        (4, 6, "exceeds_purchase"),
    ]
    expected += [(9, None, "untraceable")] * 3
    assert_same_rows(
        matches_df.select("order_id", "refunded_units", "status"), expected
    )
