"""Test that BPE encoding and decoding match the tokenizers library on full texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    WORD_BPE,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df, physical_plan
from tillstream.llm import bpe
from tillstream.llm.tokenizer import (
    cut_words,
    encode_words,
    load_tokenizer,
    tokenizer_file,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\u1680\u2009\u2028\u3000\u0301às'.1ΣİÅ",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(tokenizer_file(name))

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join))
    def check(text):
        words, _ = cut_words(pa.array([text.encode()]))
        expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode_words(tokenizer, words).values.to_pylist() == expected_ids

    check()


def test_rejects_tokenizer_with_cross_word_dependencies(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    with pytest.raises(ValueError, match="does not encode a text as"):
        load_tokenizer(f"{tmp_path}/prefixed.json")


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_library_on_edge_cases(crowded, name):
    path = tokenizer_file(name)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
        assert name == WORD_BPE or expected[-1][2] == (text or "")
    encoded = bpe.encode(documents(crowded, EDGE_CASE_ROWS), path)
    assert_same_rows(bpe.decode(encoded, path, keep=["doc_id", "ids"]), expected)


def test_encodes_each_distinct_word_once_and_reuses_shuffle(crowded, monkeypatch):
    word_count = crowded.sparkContext.accumulator(0)

    def encode_words_spy(tokenizer, words):
        word_count.add(len(words))
        return encode_words(tokenizer, words)

    monkeypatch.setattr(bpe, "encode_words", encode_words_spy)
    rows = [(seed, f" {generate_text(seed, 300)}") for seed in range(100)]
    encoded = bpe.encode(documents(crowded, rows), tokenizer_file(WORD_BPE))
    encoded.collect()
    assert word_count.value == len({word for _, text in rows for word in text.split()})
    assert "ReusedExchange" in physical_plan(encoded)


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [None, 64, 10**6, 65]), (None, [-1])]
    encoded = create_df(spark, rows, "doc_id bigint, ids array<int>")
    decoded = bpe.decode(encoded, tokenizer_file(BYTE_BPE))
    assert_same_rows(decoded, [(1, ""), (2, ""), (3, "ab"), (None, "")])


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_file(WORD_BPE)
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).isEmpty()
