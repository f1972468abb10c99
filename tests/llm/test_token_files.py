"""Tests that token files store all token IDs in order and support partial reads."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, WORD_BPE, documents, generate_text
from tests.support import assert_same_rows, physical_plan
from tillstream.llm.token_files import (
    FileLayout,
    describe_shards,
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from tillstream.llm.tokenizer import tokenizer_file

ROWS = [
    *((1000 - seed, generate_text(seed, 150)) for seed in range(400)),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_all_token_ids_in_doc_id_order(crowded, tmp_path, encoding, stored_as):
    tokenizer_path = tokenizer_file(WORD_BPE)
    output_dir = tmp_path / "tokens"
    layout = FileLayout(encoding, row_group_bytes=2**14, page_rows=4)
    write_token_files(
        documents(crowded, ROWS), str(output_dir), tokenizer_path, 1, layout
    )

    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [(doc_id, [*encode(text or "").ids, 1]) for doc_id, text in ROWS]
    expected.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    part_files = [
        pq.ParquetFile(part) for part in sorted(output_dir.glob("part-*.parquet"))
    ]
    actual = [
        (row["doc_id"], row["ids"])
        for part in part_files
        for row in part.read().to_pylist()
    ]
    assert actual == expected

    assert len(part_files) > 1 and part_files[-1].num_row_groups > 1
    doc_id_column, _, token_column = map(
        part_files[-1].metadata.row_group(0).column, range(3)
    )
    assert (
        stored_as in token_column.encodings
        and token_column.has_offset_index
        and doc_id_column.has_column_index
    )

    token_counts = [len(ids) for _, ids in expected]
    expected_offsets = zip(
        (doc_id for doc_id, _ in expected),
        accumulate(token_counts, initial=0),
        token_counts,
    )
    offsets_df = with_start_offsets(
        read_token_files(crowded, str(output_dir)).drop("ids")
    )
    assert_same_rows(offsets_df.select("doc_id", "start", "n_tokens"), expected_offsets)
    shards = describe_shards(crowded, str(output_dir)).collect()
    assert sum(shard.n_tokens for shard in shards) == sum(token_counts)


def test_range_read_uses_predicate_pushdown_and_column_pruning(spark, tmp_path):
    output_dir = f"{tmp_path}/tokens"
    rows = [(doc_id, "a " * doc_id) for doc_id in range(6)]
    write_token_files(documents(spark, rows), output_dir, tokenizer_file(WORD_BPE))
    counts_df = read_token_files(spark, output_dir, (2, 3)).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [(2, 2), (3, 3)])
    plan = physical_plan(counts_df)
    assert "GreaterThanOrEqual(doc_id,2)" in plan and "ids:array" not in plan


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/tokens", tokenizer_file(WORD_BPE), 1
    )
    assert with_start_offsets(read_token_files(spark, f"{tmp_path}/tokens")).isEmpty()


def test_rejects_unknown_encoding():
    with pytest.raises(ValueError, match="dictionary or delta"):
        FileLayout("plain")
