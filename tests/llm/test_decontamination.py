"""Test that winnowing and match extension find the same windows as a brute-force search."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, create_df
from tillstream.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEMS = [
    *((length, generate_text(500 + length, length)) for length in range(1, 30)),
    (100, "ECHO, " * 15),
    (100, "one-two"),
    (101, generate_text(520, 20)),
    (102, None),
    (103, "?!"),
    (None, "École"),
]


def benchmark(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


def generate_contaminated_rows(count: int) -> list[tuple]:
    """Generate rows with full or partial benchmark items, some one word too short to match."""
    rng, rows = random.Random(count), []
    for doc_id in range(100, 100 + count):
        parts = []
        for _, item in rng.choices(BENCHMARK_ITEMS[:29], k=rng.randint(1, 3)):
            excerpt = item.split()[rng.choice([0, 0, 1, 4]) :][
                : rng.choice([12, 13, 14, 99])
            ]
            parts += [
                generate_text(rng.random(), rng.choice([0, 1, 150])),
                " -\n".join(excerpt),
            ]
        rows.append((doc_id, ". ".join(parts).replace("k", "K")))
    return rows


@pytest.mark.parametrize(("session", "window"), [("crowded", 13), ("spark", 5)])
def test_contamination_matches_brute_force(request, session, window):
    spark = request.getfixturevalue(session)
    rows = [*generate_contaminated_rows(300), *EDGE_CASE_ROWS]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), window
    )
    expected = brute_force.contamination(rows, BENCHMARK_ITEMS, window)
    assert 30 < sum(row[-1] for row in expected) < len(rows) - 30
    assert_same_rows(actual.drop("text_hash"), expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"q{n}" for n in range(13))
    rows = [
        (1, item + " pad" * 247),
        (2, item + " pad" * 248),
        (3, item[:-4]),
        (1, "clean"),
    ]
    docs = documents(spark, rows)
    filtered = drop_contaminated(docs, benchmark(spark, [(0, item)]))
    assert filtered.columns == docs.columns
    assert_same_rows(filtered, documents(spark, rows[1:]))


def test_empty_corpus_or_benchmark_returns_no_contamination(spark):
    actual = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(actual.drop("text_hash"), [(1, 2, [], [], False)])
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
