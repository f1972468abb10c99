"""Test pack/unpack round trips and the distribution of duplicate texts across blocks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text
from tillstream.llm.arrays import distinct
from tillstream.llm.blocks import Blocks, LookupSpec, LookupRequest
from tillstream.llm.parcels import pack, unpack
from tillstream.llm.words import hash_strings


@pytest.mark.parametrize(
    "items",
    [
        pa.array([2**64 - 1 - n for n in range(2000)], pa.uint64()),
        pa.array([0] * 2000, pa.uint8()),
        pa.array([b"\x00\xff" * (n % 7) for n in range(2000)]),
        pa.array([list(range(n % 5)) for n in range(2000)], pa.list_(pa.int32())),
    ],
    ids=["large", "zeros", "bytes", "lists"],
)
@pytest.mark.parametrize("bounds", [[0], [0, 1, 2, 257, 513, 513, 2000], range(2001)])
def test_pack_unpack_round_trip(items, bounds):
    expected = items[: bounds[-1]]
    actual, actual_bounds = unpack(
        pa.table(pack(expected, np.array(bounds))), items.type
    )
    assert actual.equals(expected) and actual_bounds.tolist() == list(bounds)


@pytest.mark.parametrize(
    "ids", [range(1200), [7] * 1200], ids=["copies", "repeated_rows"]
)
def test_skewed_text_is_distributed_and_looked_up_once_per_block(crowded, ids):
    def build_request(texts):
        keys, indices = distinct(texts)
        sizes = {"block_rows": [len(texts)] * len(texts)}
        return LookupRequest(
            keys,
            hash_strings(keys),
            lambda values: sizes | {"asked": values.take(indices)},
        )

    def resolve_keys(keys):
        return pa.array([len(keys)] * len(keys))

    lookup_spec = LookupSpec(
        build_request,
        resolve_keys,
        pa.binary(),
        pa.int64(),
        "block_rows bigint, asked bigint",
    )
    blocks = Blocks(
        documents(crowded, [(n, generate_text(0, 30)) for n in ids]), ["doc_id"]
    )
    summary = blocks.consult(lookup_spec).agg(
        F.count("*"), F.max("block_rows"), F.max("asked")
    )
    row_count, max_block_rows, max_lookups = summary.first()
    assert (
        row_count == 1200
        and max_block_rows < 200
        and blocks.count <= max_lookups < 2 * blocks.count
    )
