"""Tests comparing distributed operators with local reference implementations on skewed data."""

import math
import random
import re
from bisect import bisect_left
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, physical_plan
from tillstream.operators import ordering, profile
from tillstream.operators.cuts import (
    MIN_PART_ROWS,
    RANGE_PARTITION_COLUMN,
    RangePartitioner,
)
from tillstream.operators.families import resolve_roots
from tillstream.operators.joins import LookupTable, can_broadcast
from tillstream.operators.quantiles import compute_exact_quantiles, value_counts

SCHEMA = "key string, step int, amount int"


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return rows sorted by key and step, including a hot key and a null key."""
    rng = random.Random(1)
    keys = [None] * 10 + ["a"] * 5 + ["hot"] * 200 + ["z"]
    return [(key, step, rng.choice([None, -2, 1, 5])) for step, key in enumerate(keys)]


@pytest.fixture(scope="module")
def blocks(large_spark, skewed_rows):
    return ordering.sort_into_blocks(
        create_df(large_spark, skewed_rows[::-1], SCHEMA), "key", "step"
    )


def test_hot_key_is_split_across_blocks(blocks):
    assert (
        blocks.where("key = 'hot'").select(ordering.BLOCK_COLUMN).distinct().count()
        == 3
    )


def test_row_indexes_are_contiguous_across_blocks(blocks, skewed_rows):
    global_df = ordering.with_row_index(blocks, "index").select("step", "index")
    assert_same_rows(global_df, [(step, step) for _, step, _ in skewed_rows])

    first_steps = {key: step for key, step, _ in reversed(skewed_rows)}
    per_key_df = ordering.with_row_index(blocks, "index", ["key"]).select(
        "step", "index"
    )
    assert_same_rows(
        per_key_df, [(step, step - first_steps[key]) for key, step, _ in skewed_rows]
    )


def test_running_sums_accumulate_across_blocks(blocks, skewed_rows):
    sums, expected = {}, []
    for key, step, amount in skewed_rows:
        if amount is not None:
            sums[key] = sums.get(key, 0) + amount
        expected.append((step, sums.get(key)))
    running_sums_df = ordering.with_running_sums(
        blocks, ["key"], ["step"], so_far=F.col("amount")
    )
    assert_same_rows(running_sums_df.select("step", "so_far"), expected)


def test_previous_rows_are_found_across_blocks(blocks, skewed_rows):
    steps = range(len(skewed_rows))
    lagged_df = ordering.with_previous_row(blocks, "key", "step").select(
        "step", "previous.step"
    )
    assert_same_rows(lagged_df, [(step, step - 1 if step else None) for step in steps])

    lagged_df = ordering.with_previous_row(
        blocks, "key", "step", among=F.col("step") == 3
    )
    expected = [(step, 3 if step > 3 else None) for step in steps]
    assert_same_rows(lagged_df.select("step", "previous.step"), expected)


@pytest.mark.parametrize(
    "values", [[], [0], [-3, 1, 1, 4], [-(2**62), *range(5), 2**62]]
)
def test_partition_id_equals_number_of_boundaries_below_key(spark, values):
    keys = [-(2**63), *range(-5, 6), 2**62, 2**62 + 1]
    partitioned_df = RangePartitioner("key", values).deal(
        create_df(spark, [(key,) for key in [None, *keys]], "key bigint")
    )
    expected = [(None, 0), *((key, bisect_left(values, key)) for key in keys)]
    assert_same_rows(partitioned_df.select("key", F.spark_partition_id()), expected)


@pytest.mark.parametrize(("shares", "parts"), [(0, 0), (1, 1), (4, 4), (20, 8)])
def test_range_partitions_are_balanced_and_scale_with_row_count(spark, shares, parts):
    row_count = shares * MIN_PART_ROWS
    df = spark.range(row_count).select((F.col("id") * F.col("id")).alias("key"))
    partition_sizes = dict(
        RangePartitioner.measured(df, "key")
        .deal(df)
        .groupBy(RANGE_PARTITION_COLUMN)
        .count()
        .collect()
    )
    assert partition_sizes == {
        partition: pytest.approx(row_count / parts, rel=0.1)
        for partition in range(parts)
    }


def test_exact_quantiles_match_numpy(large_spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": [*rng.normal(0, 1e6, 500), 0.0, -0.0, 5e-324, -1e300, 1e300],
        "narrow": list(1 + rng.random(301) * 1e-9),
        "tied": [2.0] * 99 + [3.0],
        None: [4.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts_df = value_counts(
        create_df(large_spark, rows, "key string, x double"), ["key"], F.col("x")
    )
    probabilities = {
        "low": 0.0,
        "quarter": 0.25,
        "middle": 0.5,
        "high": 0.995,
        "top": 1.0,
    }
    for key, row_count, *quantiles in compute_exact_quantiles(
        counts_df, ["key"], **probabilities
    ).collect():
        values = groups.pop(key)
        assert row_count == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14
        )
    assert not groups


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_shuffle_lookups_return_same_rows(
    spark, large_spark, skewed_rows, how
):
    lookup_rows = [("hot", "first"), ("hot", "second"), (None, "none"), ("unused", "x")]
    expected = []
    for row in skewed_rows:
        labels = [label for key, label in lookup_rows if key == row[0]]
        expected += [(*row, label) for label in labels or [None] * (how == "left")]
    for session, is_broadcast in ((spark, True), (large_spark, False)):
        lookup = LookupTable(
            create_df(session, lookup_rows, "key string, label string"), "key"
        )
        joined_df = lookup.join(create_df(session, skewed_rows, SCHEMA), how)
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
        assert_same_rows(joined_df, expected)


def test_shuffle_lookup_distributes_identical_rows_across_partitions(large_spark):
    facts_df = large_spark.range(900, numPartitions=9).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = LookupTable(
        create_df(large_spark, [(0, "x")], "key bigint, label string"), "key"
    ).join(facts_df)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 900 and len(partition_sizes) > 1


def test_small_fact_table_prefilters_large_lookup_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    lookup_df = (
        session.range(1000)
        .groupBy(F.nullif(F.col("id"), F.lit(0)).alias("key"))
        .count()
    )
    facts_df = create_df(session, [(7,), (7,), (None,), (-1,)], "key bigint")
    joined_df = LookupTable(lookup_df, "key").join(facts_df, "left")
    assert re.search(
        "partial_count.*BroadcastHashJoin .* LeftSemi", physical_plan(joined_df), re.S
    )
    assert_same_rows(joined_df, [(7, 1), (7, 1), (None, 1), (-1, None)])


def test_broadcast_size_estimate_includes_string_length(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert can_broadcast(create_df(session, [("x" * 100,), (None,)], "text string"))
    assert not can_broadcast(create_df(session, [("x" * 2000,)], "text string"))


def test_resolve_roots_traverses_long_parent_chain(spark):
    edges = [(product, product + 1) for product in range(40)] + [(40, 39), (77, 77)]
    roots_df = resolve_roots(
        create_df(spark, edges, "product_id bigint, parent bigint")
    )
    assert_same_rows(roots_df, [(product, 39) for product in range(41)] + [(77, 77)])


def test_profile_matches_pandas(spark):
    day = date(2024, 1, 1)
    rows = [("a", 1.5, day), ("a", 1.5, day), ("", math.nan, None), ("", None, None)]
    rows += [(None, 0.0, day), (None, -0.0, day), ("A", 40.0, day)]
    df = create_df(spark, rows, "label string, price double, day date")
    pandas_df = df.toArrow().to_pandas()

    assert (
        profile.duplicate_count(df).first().duplicate_rows
        == pandas_df.duplicated().sum()
    )
    null_counts_df = profile.with_null_counts(profile.get_table_info(df)).select(
        "column_name", "null_count"
    )
    assert dict(null_counts_df.collect()) == pandas_df.isnull().sum().to_dict()
    price_stats = profile.describe(df).where("column_name = 'price'").first()
    assert list(price_stats[1:]) == pytest.approx(pandas_df.price.describe().tolist())


def test_duplicate_count_distinguishes_similar_strings(spark):
    # Synthetic values that resemble delimiters or null markers, or are invalid UTF-8.
    values = [
        None,
        b"",
        b" ",
        b"|",
        b"\\",
        b"\\|",
        b"\\N",
        b"N",
        b"n",
        b"\xc3",
        b"\xc3|",
        b"\xff",
    ]
    values += ["\u00e9".encode(), "e\u0301".encode()]
    rows = [(first, second) for first in values for second in values]
    df = create_df(spark, rows * 2, "first binary, second binary")
    df = df.select([F.col(name).cast("string") for name in df.columns])
    assert profile.duplicate_count(df).first() == (2 * len(rows), len(rows), len(rows))


@pytest.mark.parametrize(
    ("schema", "rows", "distinct"),
    [
        (
            "a int, b bigint",
            [(1, 11), (11, 1), (None, 1), (1, None), (0, 1), (1, 11)],
            5,
        ),
        (
            "day date",
            [(date.min,), (date(1970, 1, 1),), (date.max,), (None,), (None,)],
            4,
        ),
        ("price float", [(0.0,), (-0.0,), (math.nan,), (None,), (math.inf,)], 3),
        ("label string", [], 0),
    ],
)
def test_duplicate_count_compares_rows_by_value(spark, schema, rows, distinct):
    counts = profile.duplicate_count(create_df(spark, rows, schema)).first()
    assert counts == (len(rows), distinct, len(rows) - distinct)
