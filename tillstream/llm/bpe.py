"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary join."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    binary_array,
    distinct,
    flat,
    list_array,
    sizes_to_offsets,
    iter_slices,
)
from tillstream.llm.blocks import Blocks, LookupSpec, LookupRequest
from tillstream.llm.tokenizer import (
    broadcast_tokenizer,
    cut_words,
    encode_words,
    load_tokenizer,
)
from tillstream.llm.words import hash_strings


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    by_id: bool = False,
    with_bytes: bool = False,
) -> DataFrame:
    """Tokenize each text without adding special tokens, returning `doc_id` and `ids`.

    Each task splits its texts into words. The distinct words of the corpus form a hash-partitioned
    table in which each is encoded exactly once; its token ids are then joined back to every
    occurrence of the word (see `blocks`). Only the tokenizer is broadcast.

    `eos_id` is appended to every document. With `by_id` the rows are sorted by ascending `doc_id`,
    nulls first, across all partitions. `with_bytes` adds `id_bytes`, the same ids as
    little-endian unsigned 32-bit integers. A null or empty text produces no tokens of its own.
    Every row is encoded, even if its id is null or duplicated; other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def build_word_request(texts: pa.Array) -> LookupRequest:
        chunks, text_offsets = zip(*map(cut_words, iter_slices(texts)))
        chunk_ends = np.cumsum([len(chunk) for chunk in chunks])
        distinct_words, word_indices = distinct(pa.chunked_array(chunks))

        def join_token_ids(word_token_ids: pa.Array) -> dict:
            columns = {"ids": [], "id_bytes": []}
            for chunk_indices, offsets in zip(
                np.split(word_indices, chunk_ends), text_offsets
            ):
                ids, word_offsets = flat(word_token_ids.take(chunk_indices))
                offsets = word_offsets[offsets]
                if eos_id is not None:
                    ids = np.insert(ids, offsets[1:], eos_id)
                    offsets += np.arange(len(offsets))
                columns["ids"].append(list_array(ids, offsets))
                columns["id_bytes"].append(
                    binary_array(np.asarray(ids, "<i4"), 4 * offsets)
                )
            return {name: pa.chunked_array(columns[name]) for name in output_types}

        return LookupRequest(
            distinct_words, hash_strings(distinct_words), join_token_ids
        )

    def encode_distinct_words(requested_words: pa.Array) -> pa.Array:
        distinct_words, word_indices = distinct(requested_words)
        return encode_words(tokenizer.value, distinct_words).take(word_indices)

    output_types = {"ids": "array<int>"} | (
        {"id_bytes": "binary"} if with_bytes else {}
    )
    schema = ", ".join(map(" ".join, output_types.items()))
    lookup_spec = LookupSpec(
        build_word_request,
        encode_distinct_words,
        pa.binary(),
        pa.list_(pa.int32()),
        schema,
    )
    encoded = Blocks(documents, ["doc_id"], by_id).consult(lookup_spec)
    return encoded.sortWithinPartitions("doc_id", "ids") if by_id else encoded


def piece_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return the vocabulary as rows of `id` and `piece`, including special tokens."""
    vocabulary = tokenizer.get_vocab()
    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.createDataFrame(pa.table({"id": ids, "piece": list(vocabulary)}))


def decode(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return the `keep` columns and `decoded`.

    Each row's distinct ids are joined to the piece table, which is bounded by the vocabulary size
    and therefore broadcast. The join keeps a row's pieces contiguous, so they can be reassembled in
    token order without a shuffle. Null and unknown ids are skipped; a null or empty list decodes to
    an empty string.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    decoder = tokenizer.decoder
    rows = encoded.select(F.struct(*keep).alias("row"), "ids")
    row_header = F.when(F.nvl("place", F.lit(0)) == 0, F.struct("row", "ids")).alias(
        "head"
    )
    pieces = (
        rows.select(
            "*", F.posexplode_outer(F.array_distinct("ids")).alias("place", "id")
        )
        .join(F.broadcast(piece_table(encoded.sparkSession, tokenizer)), "id", "left")
        .select(row_header, "id", "piece")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_rows(batches):
            passthrough, ids = batch["head"].drop_null().flatten()
            ordered_pieces = batch["piece"].take(
                pc.index_in(ids.flatten(), batch["id"])
            )
            valid_offsets = sizes_to_offsets(
                ordered_pieces.is_valid().to_numpy(zero_copy_only=False)
            )
            row_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0))
            piece_lists = list_array(
                ordered_pieces.drop_null(), valid_offsets[row_offsets]
            )
            if decoder is None:
                texts = pc.binary_join(piece_lists, " ")
            else:
                texts = pa.array(
                    map(decoder.decode, piece_lists.to_pylist()), pa.string()
                )
            yield pa.RecordBatch.from_struct_array(passthrough).append_column(
                "decoded", texts
            )

    schema = StructType(list(rows.schema["row"].dataType.toNullable()))
    return pieces.mapInArrow(decode_batches, schema.add("decoded", StringType()))


def _row_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the index of each input row's first piece, the only one with a non-null `head`."""
    return np.flatnonzero(batch["head"].is_valid().to_numpy(zero_copy_only=False))


def _align_batches_to_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no input row's pieces are split across batches."""
    pending = []
    for batch in batches:
        row_starts = _row_start_indices(batch)
        if pending and len(row_starts):
            yield pa.concat_batches([*pending, batch[: row_starts[-1]]])
            pending = [batch[row_starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
