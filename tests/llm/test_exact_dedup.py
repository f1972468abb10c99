"""Test that the hash index groups exact duplicates despite bucket splits and hash collisions."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import ascii_lower
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, physical_plan
from tillstream.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)

# Skewed input: half of these rows have the same text.
ROWS = [
    (100 + n, generate_text(n % 150 * (n % 3 > 0), 20).title() if n % 2 else "X")
    for n in range(450)
]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    result = []
    for text, ids in groups.items():
        keep_id = max(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    return result


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = BucketDirectory()
    assert directory.split(0b1) == (0b10, 0b11)
    directory.split(0b10)
    assert directory.slots == [0b100, 0b101, 0b11, 0b11]
    directory.split(0b11)
    assert directory.slots == [0b100, 0b101, 0b110, 0b111]


@pytest.mark.parametrize(("session", "hash_bits"), [("spark", 63), ("crowded", 3)])
def test_duplicate_groups_are_correct_despite_hash_collisions(
    request, session, hash_bits
):
    rows = [*ROWS, *EDGE_CASE_ROWS, (50, "ÉCOLE"), (51, "école"), (52, "École")]
    docs = documents(request.getfixturevalue(session), rows)
    actual = find_exact_duplicates(docs, bucket_bytes=8000, hash_bits=hash_bits)
    assert_same_rows(actual.drop("text_hash"), expected_groups(rows))


def test_index_splits_full_buckets_and_rewrites_only_modified_buckets(spark, tmp_path):
    def open_index() -> HashIndex:
        return HashIndex(spark, str(tmp_path), bucket_bytes=2000)

    open_index().add(documents(spark, ROWS[:10]))
    assert open_index().directory.depth == 0
    open_index().add(documents(spark, ROWS[10:]))
    bucket_sizes = (
        open_index()
        .entries()
        .groupBy("_metadata.file_path")
        .agg(F.sum(F.octet_length("key")))
    )
    assert (
        open_index().directory.depth > 2
        and max(size for _, size in bucket_sizes.collect()) <= 2000
    )

    open_index().add(documents(spark, [(999, "x")]))
    assert list(open_index().written_in.values()).count(2) == 1
    rows = [*ROWS, (999, "x")]
    groups = open_index().groups(documents(spark, rows))
    assert_same_rows(groups.drop("text_hash"), expected_groups(rows))
    assert not re.search("Python|Arrow|Pandas", physical_plan(groups))


def test_keeps_one_row_per_text_with_duplicate_rows_and_ids(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (None, "b"),
    ]
    docs = documents(spark, [*rows, (3, None), (4, "")])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, documents(spark, [(2, "A"), (1, "b"), (None, "c"), (4, "")])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
