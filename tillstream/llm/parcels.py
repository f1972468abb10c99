"""Pack many small keys into a single row to reduce per-row shuffle overhead.

A packed row (parcel) holds numbers, byte strings or lists of numbers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm import arrays

PARCEL_COLUMNS = "sizes binary, data binary"

_MIN_COMPRESSED_BYTES = 256


def pack_numbers(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of `values` to a blob whose length indicates whether it is compressed.

    Slices get shorter as the bucket count grows. Short slices are stored uncompressed, so even a
    packed row with a single key costs no more than a regular row.
    """
    value_bytes = values.view(np.uint8).reshape(-1, values.itemsize)
    should_compress = np.diff(row_offsets) * values.itemsize >= _MIN_COMPRESSED_BYTES
    # Split into byte planes: bytes of equal significance are similar and compress better together.
    planes = (
        value_bytes[row_offsets[i] : row_offsets[i + 1]].T.tobytes()
        for i in np.flatnonzero(should_compress)
    )
    uncompressed = arrays.binary_array(values, row_offsets * values.itemsize)
    return pc.replace_with_mask(
        uncompressed, should_compress, arrays.compressed(planes, _MIN_COMPRESSED_BYTES)
    )


def unpack_numbers(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `pack_numbers` output into a flat array of numbers and per-row offsets."""
    blobs = column.combine_chunks().cast(pa.binary())
    itemsize = np.dtype(dtype).itemsize
    is_compressed = pc.greater_equal(pc.binary_length(blobs), _MIN_COMPRESSED_BYTES)
    planes = (
        np.frombuffer(raw, np.uint8)
        for raw in arrays.decompress(blobs.filter(is_compressed))
    )
    decoded = pa.array(
        (np.stack(buffer.reshape(itemsize, -1), 1).tobytes() for buffer in planes),
        pa.binary(),
    )
    data, offsets = arrays.flat(pc.replace_with_mask(blobs, is_compressed, decoded))
    return data.view(dtype), offsets // itemsize


def pack(items: pa.Array, row_offsets: np.ndarray) -> dict:
    """Pack `items` into `PARCEL_COLUMNS`, with one row per slice defined by `row_offsets`."""
    if pa.types.is_primitive(items.type):
        null_sizes = pa.nulls(len(row_offsets) - 1, pa.binary())
        return {
            "sizes": null_sizes,
            "data": pack_numbers(items.to_numpy(), row_offsets),
        }
    values, offsets = arrays.flat(items)
    sizes = np.diff(offsets).astype(np.uint32)
    return {
        "sizes": pack_numbers(sizes, row_offsets),
        "data": pack_numbers(values, offsets[row_offsets]),
    }


def unpack(packed: pa.Table, item_type: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """Unpack all rows into a single array of items and per-row offsets."""
    if pa.types.is_primitive(item_type):
        values, row_offsets = unpack_numbers(
            packed["data"], item_type.to_pandas_dtype()
        )
        return pa.array(values), row_offsets
    sizes, row_offsets = unpack_numbers(packed["sizes"], np.uint32)
    if pa.types.is_binary(item_type):
        data, _ = unpack_numbers(packed["data"], np.uint8)
        return arrays.binary_array(data, arrays.sizes_to_offsets(sizes)), row_offsets
    values, _ = unpack_numbers(packed["data"], item_type.value_type.to_pandas_dtype())
    return arrays.list_array(values, arrays.sizes_to_offsets(sizes)), row_offsets
