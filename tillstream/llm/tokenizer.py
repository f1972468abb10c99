"""Word-by-word tokenization using the `tokenizers` library.

A *word* here is a run of whitespace followed by a run of non-whitespace characters. Pre-tokens of
a byte-level or word-level BPE never cross a word boundary, so a text's token ids are the
concatenation of its words' token ids.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm.arrays import binary_array, flat, list_array, sizes_to_offsets

# Non-ASCII Unicode whitespace. Words are not split after these, since the whitespace run continues.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_WORDS_PER_CALL = 512
_VALIDATION_TEXT = "It's  a probe,\n\n\twith 1234 wörds \xa0 and... marks!\r\nEnd "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Raises `ValueError` if word-by-word encoding of a sample text differs from whole-text encoding.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    per_word_ids = encode_words(
        tokenizer, cut_words(pa.array([_VALIDATION_TEXT.encode()]))[0]
    )
    if (
        per_word_ids.values.to_pylist()
        != tokenizer.encode(_VALIDATION_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{path} does not encode a text as it encodes the text's words"
        )
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast a tokenizer so that executors do not need a copy of its file."""
    return spark.sparkContext.broadcast(load_tokenizer(path))


def _follows_multibyte_space(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    mask = data[boundaries - 1] >= 0x80
    prev_bytes = data.take(boundaries[mask, None] - [3, 2, 1], mode="clip") @ [
        2**16,
        2**8,
        1,
    ]
    space_codes = [int.from_bytes(chr(space).encode()) for space in _MULTIBYTE_SPACES]
    mask[mask] = np.isin(prev_bytes, space_codes) | np.isin(
        prev_bytes & 0xFFFF, space_codes
    )
    return mask


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts losslessly into words, returning the words and per-text word offsets."""
    data, text_offsets = flat(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    boundaries = np.flatnonzero(is_boundary)
    is_boundary[boundaries[_follows_multibyte_space(data, boundaries)]] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word. Invalid UTF-8 bytes are replaced with U+FFFD."""
    ids = [np.empty(0, np.int32)]
    sizes = [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
        chunk = [word.decode(errors="replace") for word in chunk]
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
        )
    return list_array(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))
