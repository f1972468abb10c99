"""Test that the filtered Jaccard join finds the same components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, create_df
from tillstream.llm import jaccard
from tillstream.llm.components import connected_components
from tillstream.llm.jaccard import JaccardJoin, drop_near_duplicates, overlap

RANKS = st.sets(st.integers(0, 20), min_size=1)


def generate_near_duplicates(count: int) -> list[tuple]:
    """Generate rows by slightly editing earlier texts, so many pairs are near the threshold."""
    rng = random.Random(count)
    texts = [generate_text(seed, rng.randint(3, 70)).split() for seed in range(10, 22)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 3)] = generate_text(
            rng.randint(0, 9), rng.randint(0, 2)
        ).split()
        texts.append(words)
    return list(zip(rng.sample(range(100, 10**6), count), map(" ".join, texts)))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(RANKS, RANKS, st.integers(1, 12))
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    arrays = (np.array(sorted(ranks)) for ranks in (left, right))
    assert overlap(*arrays, min_overlap) == (
        len(left & right) if len(left & right) >= min_overlap else None
    )


@pytest.mark.parametrize(
    ("session", "size", "share"), [("crowded", 5, "4/5"), ("spark", 2, "2/3")]
)
def test_components_match_brute_force(request, monkeypatch, session, size, share):
    if session == "spark":
        monkeypatch.setattr(jaccard, "_MEETINGS_PER_POSTING", 0.1)
    rows = [*generate_near_duplicates(400), *EDGE_CASE_ROWS]
    threshold = Fraction(share)
    docs = documents(request.getfixturevalue(session), rows)
    actual = JaccardJoin(docs, size, float(threshold)).components()
    expected = brute_force.jaccard_components(rows, size, threshold)
    assert 20 < len({component for *_, component in expected}) < 300
    assert_same_rows(actual.select("doc_id", "n_shingles", "component_id"), expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(generate_near_duplicates(300))
    shingle_sets = {
        doc_id: frozenset(brute_force.ngrams(text.split(), 5)) for doc_id, text in rows
    }
    min_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs = combinations(sorted(min_ids.values()), 2)
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    join = JaccardJoin(documents(spark, rows))
    assert_same_rows(join.links(), [pair for pair in scored_pairs if pair[2] >= 0.8])
    expected_classes = [
        (doc_id, min_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(join.copies().select("doc_id", "class_id"), expected_classes)


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    lengths = {3: 12, 2: 14, 1: 17, 4: 0, 5: 0}
    rows = [
        (doc_id, " ".join(map(str, range(count)))) for doc_id, count in lengths.items()
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, docs.filter("doc_id != 3"))


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return an accumulator that counts candidate pair verifications."""
    counter = spark.sparkContext.accumulator(0)

    def overlap_spy(*args):
        counter.add(1)
        return overlap(*args)

    monkeypatch.setattr(jaccard, "overlap", overlap_spy)
    return counter


def test_near_duplicates_not_matching_leader_avoid_all_pairs_comparison(
    spark, comparisons
):
    rng, rows = random.Random(0), []
    for doc_id in range(1500):
        words = generate_text(0, 150).split()
        for pos in rng.sample(range(5, 145, 10), rng.choice([1, 3])):
            words[pos] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    # Three-edit texts only match one-edit texts sharing an edit position; most don't match the leader.
    components = JaccardJoin(documents(spark, rows)).components()
    assert_same_rows(components.groupBy("component_id").count(), [(0, 1500)])
    assert 2000 < comparisons.value < 750 * 750 / 10


def test_large_cluster_needs_one_comparison_per_distinct_near_duplicate(
    spark, comparisons
):
    rows = [
        (doc_id, f"{generate_text(0, 60)} {doc_id % 1500}") for doc_id in range(3000)
    ]
    components = JaccardJoin(documents(spark, rows)).components()
    assert_same_rows(
        components.groupBy("component_id", "component_size").count(), [(0, 3000, 3000)]
    )
    assert comparisons.value == 1499


def test_long_randomly_ordered_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = create_df(
        spark, [*zip(nodes, nodes[1:]), (501, 500), (600, 600)], "a bigint, b bigint"
    )
    expected = [*((node, 0) for node in range(1, 200)), (501, 500)]
    assert_same_rows(connected_components(edges), expected)


def test_empty_input_returns_no_components_or_links(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().isEmpty() and join.links().isEmpty()
