"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import add_file, run_sql
from tillstream.plans.malls import sketches
from tillstream.streaming.orders.popular_products import frequent_products_approx


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write the edge-case tables with more shoppers and products than a sketch tracks exactly."""
    tables_dir = tmp_path_factory.mktemp("many")
    rng = np.random.default_rng(1)
    line_items = [
        {
            "customer_id": f"C{shopper}",
            "shopping_mall": mall,
            "invoice_date": date(2024, 1 + shopper % 2, 5),
            "quantity": 2,
            "price": rng.lognormal(4),
        }
        for mall, start_id in (("East", 0), ("West", 30_000), ("Far", 100_000))
        for shopper in range(start_id, start_id + 45_000)
    ]
    add_file(tables_dir, "shopping_history", line_items)
    for frequent_ids in (range(10), range(5, 15)):
        product_ids = [
            *rng.integers(100, 10**6, 40_000),
            *np.repeat(frequent_ids, range(150, 450, 30)),
        ]
        add_file(
            tables_dir,
            "order_history",
            [{"product_id": id_} for id_ in rng.permutation(product_ids)],
        )
    return write_edge_case_tables(tables_dir)


@pytest.fixture(scope="module")
def lines(tables) -> list[dict]:
    query = "SELECT *, price * quantity::FLOAT AS total FROM shopping_history"
    return run_sql(query, tables).to_pylist()


def test_approx_quartiles_are_within_rank_error(spark, tables, lines):
    groups = defaultdict(list)
    for line in lines:
        for column in ("age", "quantity", "price", "total"):
            if line[column] is not None and np.isfinite(line[column]):
                groups[line["shopping_mall"], column].append(line[column])
    for row in sketches.shopping_quartiles_approx(spark, tables).collect():
        values = np.sort(groups.pop((row.shopping_mall, row.column_name)))
        value_count = len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            value_count,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * value_count).min() <= 0.001 * value_count + 1
            )
    assert not groups


def test_distinct_shopper_rollup_does_not_double_count(spark, tables, lines):
    groups = defaultdict(list)
    for line in lines:
        shopper = line["customer_id"]
        mall = line["shopping_mall"]
        day = line["invoice_date"]
        if None not in (shopper, mall, day):
            month = day.replace(day=1)
            groups["mall_month", mall, month].append(shopper)
            groups["mall", mall, None].append(shopper)
            groups["month", None, month].append(shopper)
            groups["all", None, None].append(shopper)
    for row in sketches.distinct_shoppers_approx(spark, tables).collect():
        shoppers = groups.pop(row[:3])
        assert row.row_count == len(shoppers)
        assert row.shoppers == pytest.approx(len(set(shoppers)), rel=0.05, abs=2)
    assert not groups


def test_estimates_shopper_overlap_for_every_mall_pair(spark, tables, lines):
    shoppers_by_mall = defaultdict(set)
    for line in lines:
        if None not in (line["customer_id"], line["shopping_mall"]):
            shoppers_by_mall[line["shopping_mall"]].add(line["customer_id"])
    rows = sketches.mall_overlap_approx(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(shoppers_by_mall), 2)
    )
    for row in rows:
        shoppers_a = shoppers_by_mall[row.mall_a]
        shoppers_b = shoppers_by_mall[row.mall_b]
        tolerance = 0.03 * len(shoppers_a | shoppers_b) + 2
        assert abs(row.either_shoppers - len(shoppers_a | shoppers_b)) <= tolerance
        assert abs(row.shared_shoppers - len(shoppers_a & shoppers_b)) <= tolerance
        assert 0 <= row.shared_shoppers <= row.either_shoppers


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    large_spark, tables
):
    product_ids = run_sql(
        "SELECT product_id FROM order_history WHERE product_id NOT NULL", tables
    )[0]
    counts = Counter(product_ids.to_pylist())
    total_orders = len(product_ids)
    rows = frequent_products_approx(large_spark, tables).collect()
    frequent_ids = {
        product for product, count in counts.items() if count >= 0.005 * total_orders
    }
    assert frequent_ids and frequent_ids <= {row.product_id for row in rows}
    for row in rows:
        assert (
            row.all_orders == total_orders
            and counts[row.product_id] >= 0.004 * total_orders
        )
        assert abs(row.order_estimate - counts[row.product_id]) <= 0.001 * total_orders
