"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    WORD_BPE,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df
from tillstream.llm.token_counts import (
    SegmentTree,
    apply_edits,
    build_trees,
    current_texts,
)
from tillstream.llm.tokenizer import tokenizer_file
from tillstream.workspace import materialize_to_parquet

EDITS_SCHEMA = "doc_id bigint, start bigint, length bigint, replacement string"
INSERTS = [
    "",
    " ",
    "  \n",
    "x",
    "'s",
    "\u0301",
    "\xa0",
    "🙂 7",
    "<|endoftext|>",
    generate_text(9, 40),
]


def apply_text_edits(text: str, edits: list[tuple]) -> str:
    result, cursor = "", 0
    for start, length, replacement in sorted(set(edits)):
        result += text[cursor : max(start, cursor)] + replacement
        cursor = max(cursor, start + length)
    return result + text[cursor:]


def test_segment_tree_finds_leaves_and_maintains_sums_on_resize():
    tree = SegmentTree.over([3, 0, 4], [1, 0, 2])
    assert [tree.leaf_at(position) for position in (2, 3, 99)] == [
        (0, 0, 3),
        (2, 3, 7),
        (2, 3, 7),
    ]
    tree.replace(0, 0, [5], [4])
    assert (tree.width, tree.chars[1], tree.tokens[1]) == (4, 9, 6)
    tree.replace(1, 1, [1, 1, 1], [1, 1, 1])
    assert (tree.width, tree.tokens[1], tree.leaf_at(8)) == (8, 9, (4, 8, 12))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_counts_match_full_encoding_across_random_edit_batches(crowded, name):
    tokenizer_path = tokenizer_file(name)
    rng = random.Random(name)
    encode = Tokenizer.from_file(tokenizer_path).encode
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_text(seed, seed % 25)) for seed in range(100, 300)),
    ]
    trees_df = build_trees(documents(crowded, rows), tokenizer_path, leaf_words=2)
    for _ in range(3):
        rows = [(doc_id, text or "") for doc_id, text in rows]
        edits = [
            (
                doc_id,
                rng.randint(0, len(text)),
                rng.choice([0, 1, 2, 40]),
                rng.choice(INSERTS),
            )
            for doc_id, text in rows
            for _ in range(rng.randint(0, 5) if doc_id is not None else 0)
        ]
        trees_df = materialize_to_parquet(
            apply_edits(
                trees_df,
                create_df(crowded, edits, EDITS_SCHEMA),
                tokenizer_path,
                max_leaf_words=4,
            )
        )
        rows = [
            (
                doc_id,
                apply_text_edits(
                    text, [edit[1:] for edit in edits if edit[0] == doc_id]
                ),
            )
            for doc_id, text in rows
        ]
        assert_same_rows(
            current_texts(trees_df), [(*row, len(encode(row[1]))) for row in rows]
        )


def test_edit_reencodes_only_surrounding_text(spark):
    tokenizer_path = tokenizer_file(BYTE_BPE)
    trees_df = build_trees(
        documents(spark, [(1, " the" * 64_000), (2, " the")]), tokenizer_path
    )
    updated_df = apply_edits(
        trees_df,
        create_df(spark, [(1, 100_000, 0, " cat")], EDITS_SCHEMA),
        tokenizer_path,
    )
    counts_df = updated_df.select(
        "doc_id", "n_tokens_before", "n_tokens", "encoded_chars"
    )
    assert_same_rows(counts_df, [(1, 64_000, 64_001, 33 * 4), (2, 1, 1, 0)])


def test_handles_null_duplicate_overlapping_and_out_of_range_edits(spark):
    tokenizer_path = tokenizer_file(BYTE_BPE)
    edits = [(1, None, 1, "x"), (None, 0, 1, "x"), (9, 0, 1, "x")]
    edits += [(1, 1, None, "+"), (1, 1, 0, "+")]
    edits += [
        (2, -5, 6, None),
        (2, 99, 99, "!"),
        (3, 0, 2, "x"),
        (3, 1, 2, "y"),
        (4, 0, -3, "new"),
    ]
    trees_df = build_trees(
        documents(spark, [(1, "abcd"), (2, "abcd"), (3, "abcd"), (4, None)]),
        tokenizer_path,
    )
    texts_df = current_texts(
        apply_edits(trees_df, create_df(spark, edits, EDITS_SCHEMA), tokenizer_path)
    ).drop("n_tokens")
    assert_same_rows(texts_df, [(1, "a+bcd"), (2, "bcd!"), (3, "xyd"), (4, "new")])


@pytest.mark.parametrize(("doc_id", "n_tokens"), [(7, 3), (None, 2)])
def test_skewed_doc_id_is_spread_across_partitions(crowded, doc_id, n_tokens):
    tokenizer_path = tokenizer_file(BYTE_BPE)
    trees_df = build_trees(
        documents(crowded, [(doc_id, " the end")] * 900), tokenizer_path
    )
    edits_df = create_df(
        crowded, [(7, 4, 0, " very"), (None, 4, 0, " very")], EDITS_SCHEMA
    )
    updated_df = apply_edits(trees_df, edits_df, tokenizer_path)
    rows = updated_df.select("n_tokens", F.spark_partition_id().alias("task")).collect()
    assert [row.n_tokens for row in rows] == [n_tokens] * 900
    assert max(Counter(row.task for row in rows).values()) < 900


def test_empty_input_returns_no_counts(spark):
    tokenizer_path = tokenizer_file(BYTE_BPE)
    trees_df = build_trees(documents(spark, []), tokenizer_path)
    assert apply_edits(
        trees_df, create_df(spark, [], EDITS_SCHEMA), tokenizer_path
    ).isEmpty()
