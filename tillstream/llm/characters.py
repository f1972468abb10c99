"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import sizes_to_offsets

_WINDOW = 2**17
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes character n-grams of the given sizes into `2**bits` features.

    Texts are lower-cased, whitespace is collapsed, and both ends are padded with one space.
    """

    sizes: tuple[int, ...]
    bits: int

    @property
    def width(self) -> int:
        """The number of features. `of` also uses it as the padding index past the end of a text."""
        return 2**self.bits

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the features of UTF-8 texts as chunks of a sparse matrix with one row per text.

        Each chunk holds feature indices and row offsets for one n-gram size in one window of
        characters, so the memory used for features is bounded regardless of text length.
        """
        padded = [b" ".join([b"", *text.split(), b""]) for text in texts.to_pylist()]
        lowercased = [text.decode(errors="replace").lower() for text in padded]
        offsets = sizes_to_offsets([len(text) for text in lowercased])
        max_size = max(self.sizes)
        code_points = np.frombuffer(
            "".join([*lowercased, " " * max_size]).encode("utf-32-le"), "<u4"
        )
        for start in range(0, offsets[-1], _WINDOW):
            count = min(_WINDOW, offsets[-1] - start)
            window = code_points[start : start + count + max_size].astype(np.uint64)
            hashes = np.ones(count, np.uint64)
            for size in range(1, max_size + 1):
                hashes += window[size - 1 : size - 1 + count]
                hashes *= _ODD_MULTIPLIER
                if size in self.sizes:
                    features = (hashes >> (64 - self.bits)).view(np.int64)
                    cross_boundary = (
                        offsets[1:, None] - start - np.arange(1, size)
                    ).ravel()
                    features[
                        cross_boundary[(cross_boundary >= 0) & (cross_boundary < count)]
                    ] = self.width
                    yield features, np.clip(offsets - start, 0, count)
