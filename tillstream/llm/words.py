"""Word splitting and 64-bit hashing of words and word n-grams for batches of UTF-8 texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    flat,
    list_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`; `offsets` gives each text's range of word indices."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.ends)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index `start` (inclusive) to `end` (exclusive)."""
        if start >= end:
            return []
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase ASCII letters and split the texts into maximal runs of non-separator bytes."""
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(
        b" ".join([b"", *texts.to_pylist(), b""]).translate(table), np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != _SPACE)) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = flat(texts)[1] + np.arange(1, len(texts) + 2)
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span `data[start:end]`, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    chunk_offsets = sizes_to_offsets((sizes + 7) >> 3)
    span_idx = parent_indices(chunk_offsets)
    byte_offsets = (np.arange(len(span_idx)) - chunk_offsets[span_idx]) << 3
    remaining = sizes[span_idx] - byte_offsets
    values = (
        u64_view[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return list_sums(mix64(mix64(values) + remaining.view(np.uint64)), chunk_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each byte string with the same hash function as `Words.hashes`."""
    data, offsets = flat(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` consecutive words."""
    n_ngrams = max(len(word_hashes) - size + 1, 0)
    combined = np.full(n_ngrams, size, np.uint64)
    for offset in range(size):
        combined *= _ODD_MULTIPLIER
        combined += word_hashes[offset : offset + n_ngrams]
    return mix64(combined)
