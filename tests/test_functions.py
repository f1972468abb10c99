"""Tests for parsing numbers, dates, timestamps and CSV lines. Malformed values are synthetic."""

import csv
import itertools
import math
import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType

from tests.support import create_df
from tillstream.functions import csv_lines, numbers, times


def evaluate_function(spark, function, values, data_type="string") -> dict:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, df.select(function(F.col("value"))).toArrow()[0].to_pylist())
    )


def assert_parses(
    spark, function, valid: dict, invalid: list, data_type="string"
) -> None:
    expected = valid | dict.fromkeys([None, *invalid])
    assert evaluate_function(spark, function, expected, data_type) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"17": 17, "0017": 17, " -3.5 ": -3.5, "+1.2e+02": 120, "1E-2": 0.01}
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "12,50",
        "7d",
        "7f",
        "0x10",
        "7\n",
        "1 2",
    ]
    assert_parses(spark, numbers.parse_number, valid, invalid)


def test_parse_whole_is_exact_across_int64_range(spark):
    valid = dict.fromkeys(["7", " 7", "007", "7.0", "+7", "0.7e1", "7." + "0" * 60], 7)
    valid |= {"-0.0": 0, "0e99": 0, "1e18": 10**18, "9007199254740993.0": 2**53 + 1}
    valid |= {f"{2**63 - 1}.0": 2**63 - 1, f"{-(2**63)}": -(2**63)}
    invalid = [
        "7.5",
        "x7",
        "",
        str(2**63),
        "1e19",
        "1e-30",
        "1e-999999999",
        "1e999999999",
    ]
    invalid += [
        "9007199254740993.5",
        "7." + "0" * 19 + "1",
        "6." + "9" * 30,
        "1" * 5000 + ".0",
    ]
    assert_parses(spark, numbers.parse_whole, valid, invalid)


def test_to_cents_rounds_half_away_from_zero(spark):
    valid = {
        0.125: 13,
        -0.125: -13,
        0.124: 12,
        19.99: 1999,
        999999999999.99: 99999999999999,
    }
    valid |= {
        1.005: 101,
        0.285: 29,
        1.255: 126,
        2.675: 268,
        -1.005: -101,
        1.0049999: 100,
    }
    assert_parses(
        spark, numbers.to_cents, valid, [1e12, -1e300, math.nan, math.inf], "double"
    )


def test_date_parsers_reject_invalid_dates_and_other_formats(spark):
    valid = {"05/08/2024": date(2024, 8, 5), "29/2/2024": date(2024, 2, 29)}
    invalid = [
        "29/2/2023",
        "8/13/2024",
        "5/8/24",
        " 5/8/2024",
        "2024-08-05",
        "1/1/0000",
    ]
    assert_parses(spark, times.parse_day_first_date, valid, invalid)
    invalid = ["2024-8-5", "2024", "2024-02-30", "2024-08-05 10:00:00", "05/08/2024"]
    assert_parses(
        spark, times.parse_iso_date, {"2024-08-05": date(2024, 8, 5)}, invalid
    )


def test_timestamp_functions_ignore_session_time_zone(large_spark):
    # This local time falls in the DST gap of the session time zone, America/New_York.
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 20)
    valid = {
        str(dst_gap_ts): dst_gap_ts,
        "2024-03-10T02:30:20.5Z": dst_gap_ts + timedelta(seconds=0.5),
    }
    invalid = [
        "2024-03-10",
        "2024-03-10 24:00:00",
        f"{dst_gap_ts}+01:00",
        "0000-00-00 00:00:00",
    ]
    assert_parses(large_spark, times.parse_time, valid, invalid)

    floor_cases = {dst_gap_ts: dst_gap_ts.replace(second=15)}
    assert_parses(
        large_spark,
        lambda ts: times.floor_time(ts, 15),
        floor_cases,
        [],
        "timestamp_ntz",
    )
    utc_cases = {dst_gap_ts.replace(tzinfo=UTC): dst_gap_ts}
    assert_parses(large_spark, times.utc_clock, utc_cases, [], "timestamp")


def test_weekday_names_are_english(spark):
    week = [date(1969, 12, 29) + timedelta(days) for days in range(7)]
    assert_parses(
        spark, times.weekday_name, {day: f"{day:%A}" for day in week}, [], "date"
    )


def test_split_fields_matches_csv_module_and_rejects_malformed_quoting(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a",', repeat=n)
    ]
    valid_line_pattern = re.compile(r'(("([^"]|"")*"|[^",]*),)+')
    expected = {
        line: (
            next(csv.reader([line]))
            if valid_line_pattern.fullmatch(f"{line},")
            else None
        )
        for line in lines
    }
    assert evaluate_function(spark, csv_lines.split_fields, lines) == expected


def test_split_fields_handles_long_quoted_field(spark):
    text = 'a,"' * 100_000
    line = '"' + text.replace('"', '""') + '",end'
    assert_parses(spark, csv_lines.split_fields, {line: [text, "end"]}, [line[1:]])


def test_parse_field_accepts_only_export_formats(spark):
    def make_parser(data_type):
        return lambda text: csv_lines.parse_field(text, data_type)

    assert_parses(
        spark,
        make_parser(IntegerType()),
        {"-28": -28},
        ["28.0", "+1", " 1", "2147483648"],
    )
    assert_parses(
        spark,
        make_parser(FloatType()),
        {"2.5": 2.5, "3": 3},
        ["NaN", "1e2", ".5", "9" * 40],
    )
    assert_parses(spark, make_parser(StringType()), {" a ": " a ", "NaN": "NaN"}, [""])
