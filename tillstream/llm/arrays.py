"""NumPy views of Arrow batches.

Lists are stored as flat `values` and `offsets`: list `i` is `values[offsets[i] : offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# NumPy is fastest on arrays that fit in the CPU cache.
_SLICE_BYTES = 2**18


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each list, returning zero for empty lists."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flat(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a binary or numeric list array."""
    is_large = pa.types.is_large_binary(array.type) or pa.types.is_large_list(
        array.type
    )
    offsets = np.frombuffer(array.buffers()[1], np.int64 if is_large else np.int32)
    offsets = offsets[array.offset : array.offset + len(array) + 1].astype(np.int64)
    if pa.types.is_nested(array.type):
        values = array.values.to_numpy()
    else:
        values = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct(items: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode numbers or byte strings into distinct values and each item's index."""
    if pa.types.is_primitive(items.type):
        values, indices = np.unique(items.to_numpy(), return_inverse=True)
        return pa.array(values), indices
    encoded = items.dictionary_encode()
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each at most 256 KiB plus one text."""
    starts = flat(texts)[1][:-1]
    split_points = np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts[start:end]


def compressed(values: Iterable[bytes], min_bytes: int = 0) -> pa.Array:
    """Compress each byte string separately and pad the result to at least `min_bytes`."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(value).ljust(min_bytes) for value in values], pa.binary())


def decompress(values: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Decompress byte strings produced by `compressed`."""
    return map(zstandard.ZstdDecompressor().decompress, values.to_pylist())


def release_memory() -> None:
    """Release unused memory to the OS. Arrow would otherwise retain it, even in an idle worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
