"""Join the words or n-grams of a corpus to a vocabulary-sized lookup table.

Exploding texts to one row per word would shuffle many times the corpus size and skew tasks on hot
keys such as "the". Instead, documents are partitioned into *blocks* of bounded size. Each block
deduplicates its keys and sends one batched lookup request per hash *bucket*. The bucket returns
the values in request order, and the block maps them back to the positions of the keys. The texts
are shuffled once, compressed.

Block and bucket assignments are either derived from row content alone or materialized, so any lost
task can be safely retried.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from inspect import signature
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.documents import packed_text, scan_texts, text_bytes
from tillstream.llm.parcels import (
    PARCEL_COLUMNS,
    pack,
    pack_numbers,
    unpack,
    unpack_numbers,
)
from tillstream.workspace import materialize_to_parquet

# Bytes of text per block. A task needs about fifteen times as much memory. Larger blocks make
# fewer lookups in larger batches, so set this as high as executor memory allows.
BLOCK_BYTES_SETTING = "spark.tillstream.blockBytes"
_BLOCK_BYTES = 12 * 2**20
_MIN_TASK_BYTES = 2**19
_MAX_GROUPS_PER_TASK = 64
_ROW_OVERHEAD_BYTES = 64
_SAMPLES_PER_RANGE = 200


class LookupRequest(NamedTuple):
    """A block's distinct keys, their hashes, and a function from lookup values to output columns."""

    keys: pa.Array
    hashes: np.ndarray
    resolve: Callable[[pa.Array], dict]


@dataclass(frozen=True)
class LookupSpec:
    """The callbacks and data types that define a lookup.

    `ask` builds a request from the UTF-8 texts of a block. `answer` takes all keys sent to a
    bucket, followed by the bucket's rows if a lookup table is used, and returns one value per key.
    Keys and values are numbers, byte strings or lists of numbers. `columns` is the DDL schema of
    what `LookupRequest.resolve` returns for each text.
    """

    ask: Callable[[pa.Array], LookupRequest]
    answer: Callable[..., pa.Array]
    key_type: pa.DataType
    answer_type: pa.DataType
    columns: str


def _block_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of text that a task processes at once."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(_BLOCK_BYTES)))


def _estimate_row_bytes() -> Column:
    return F.octet_length(text_bytes()).cast("long") + _ROW_OVERHEAD_BYTES


def corpus_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, including a fixed overhead per row."""
    return documents.agg(F.sum(_estimate_row_bytes())).first()[0] or 0


def block_count(spark: SparkSession, total_bytes: int, num_cores: int) -> int:
    """Return the number of blocks or buckets needed for the given corpus size and core count."""
    usable_cores = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    return max(1, usable_cores, ceil(total_bytes / _block_bytes(spark)))


def _task_count(spark: SparkSession, num_groups: int) -> int:
    groups_per_task = num_groups // int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ceil(num_groups / min(max(groups_per_task, 1), _MAX_GROUPS_PER_TASK))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each hash's bucket ID. Buckets are hash ranges, so sort order is preserved."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int32)


def hash_within_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the 32 bits of each hash that follow those used for bucket assignment."""
    return hashes * num_buckets >> 32


def _group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group by `bucket`, distributing the buckets evenly across tasks."""
    return df.repartitionById(
        _task_count(df.sparkSession, num_buckets), "bucket"
    ).groupBy("bucket")


def _with_memory_release(step: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap `step` to release unused memory after it returns."""

    def wrapper(*args) -> pa.Table:
        result = step(*args)
        arrays.release_memory()
        return result

    # Spark inspects the parameter count to decide whether to pass the grouping key.
    wrapper.__signature__ = signature(step)
    return wrapper


def _partition_hashes(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort hashes by bucket, the non-empty bucket IDs, and their offsets."""
    bucket_ids = assign_buckets(hashes, num_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=np.int32(-1)))
    return order, bucket_ids[starts], np.append(starts, len(bucket_ids))


def _rebatch_texts(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Array]:
    """Yield a task's texts in arrays of about `target_bytes`, regardless of input batch size."""
    chunks, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in arrays.iter_slices(batch["text"])
    ):
        chunks.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_arrays(chunks)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield pa.concat_arrays(chunks)


def count_keys(
    documents: DataFrame,
    num_buckets: int,
    count_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray, np.ndarray]],
    key_type: pa.DataType,
    build_row: Callable[[pa.Array, np.ndarray], dict],
    row_schema: str,
) -> DataFrame:
    """Count keys in a corpus without shuffling its texts, returning one row per non-empty `bucket`.

    `count_fn` returns the distinct keys in a batch of texts, with their hashes and counts.
    `build_row` converts a bucket's distinct keys and total counts into a row matching `row_schema`.
    """
    target_bytes = _block_bytes(documents.sparkSession)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in _rebatch_texts(batches, target_bytes):
            keys, hashes, counts = count_fn(texts)
            order, bucket_ids, offsets = _partition_hashes(hashes, num_buckets)
            counts = pack_numbers(counts[order].astype(np.uint32), offsets)
            partials = {"bucket": bucket_ids, "counts": counts} | pack(
                keys.take(order), offsets
            )
            yield pa.record_batch(partials)
            arrays.release_memory()

    @_with_memory_release
    def merge_counts(partials: pa.Table) -> pa.Table:
        keys, key_indices = arrays.distinct(unpack(partials, key_type)[0])
        totals = np.bincount(
            key_indices, unpack_numbers(partials["counts"], np.uint32)[0]
        )
        return pa.table(
            {"bucket": partials["bucket"][:1]}
            | build_row(keys, totals.astype(np.int64))
        )

    partials_df = scan_texts(
        documents, emit_partial_counts, f"bucket int, counts binary, {PARCEL_COLUMNS}"
    )
    return _group_by_bucket(partials_df, num_buckets).applyInArrow(
        merge_counts, f"bucket int, {row_schema}"
    )


def _range_partition_id(
    documents: DataFrame, num_ranges: int, total_bytes: int
) -> Column:
    """Return each document's partition ID, using `doc_id` ranges of roughly equal byte size."""
    if num_ranges == 1:
        return F.lit(0)
    stride = max(1, total_bytes // (num_ranges * _SAMPLES_PER_RANGE))
    sample_df = documents.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(stride)) < _estimate_row_bytes()
    )
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        sample_df.agg(
            F.percentile_approx("doc_id", quantiles, 20 * num_ranges)
        ).first()[0]
        or []
    )

    def assign_partitions(doc_ids: pa.Array) -> pa.Array:
        doc_ids = doc_ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
        return pa.array(np.searchsorted(bounds, doc_ids.to_numpy()), pa.int32())

    return F.arrow_udf(assign_partitions, "int")("doc_id")


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows so that the text order is independent of shuffle order."""
    return block.sort_by("_packed")


def _extract_texts(block: pa.Table) -> pa.Array:
    texts = list(arrays.decompress(block["_packed"]))
    return arrays.binary_array(
        b"".join(texts), arrays.sizes_to_offsets(list(map(len, texts)))
    )


class Blocks:
    """Documents partitioned into blocks, along with the passthrough columns in `keep`.

    With `by_id`, results are range-partitioned by `doc_id`, with the ranges in ascending order.
    """

    def __init__(
        self, documents: DataFrame, keep: Sequence[str | Column], by_id: bool = False
    ):
        spark = documents.sparkSession
        id_sizes = documents.select(
            "doc_id", _estimate_row_bytes().alias("weight")
        ).groupBy("doc_id")
        id_sizes = id_sizes.agg(
            F.sum("weight").alias("all"), F.max("weight").alias("longest")
        )
        total_bytes, max_duplicate_bytes = id_sizes.agg(
            F.sum("all"), F.max(F.col("all") - F.col("longest"))
        ).first()
        self.count = block_count(
            spark, total_bytes or 0, spark.sparkContext.defaultParallelism
        )
        self._tasks = _task_count(spark, self.count)

        # Duplicate rows differ only by position, so salt the hash when there are enough to fill a block.
        extra_blocks = (max_duplicate_bytes or 0) // _block_bytes(spark)
        salt = [F.monotonically_increasing_id()] if extra_blocks else []
        row_hash = F.xxhash64("doc_id", "text", *salt)
        task_id = (
            _range_partition_id(documents, self._tasks, total_bytes)
            if by_id
            else F.pmod(row_hash, self._tasks)
        )
        blocks_per_task = ceil(self.count / self._tasks) + (
            extra_blocks if by_id else 0
        )
        blocks_df = documents.select(
            task_id.cast("int").alias("_task"),
            F.pmod(F.shiftright(row_hash, 32), blocks_per_task)
            .cast("int")
            .alias("_block"),
            packed_text().alias("_packed"),
            *keep,
        )
        self._kept = documents.select(*keep).schema
        self._rows = materialize_to_parquet(blocks_df) if extra_blocks else blocks_df

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._tasks, "_task").groupBy("_task", "_block")

    def consult(
        self,
        spec: LookupSpec,
        lookup_df: DataFrame | None = None,
        num_buckets: int | None = None,
    ) -> DataFrame:
        """Run a lookup and return one row per document: the passthrough columns and `spec.columns`.

        If provided, `lookup_df` must have a `bucket` column and `num_buckets` must be its bucket count.
        """
        num_buckets = num_buckets or self.count
        # Avoid capturing all of `spec` in block-side closures, as it holds the data `answer` needs.
        passthrough_cols = self._kept.names
        build_request = spec.ask
        answer_type = spec.answer_type

        @_with_memory_release
        def emit_requests(group_key: tuple, block: pa.Table) -> pa.Table:
            keys, hashes = build_request(_extract_texts(_sort_block(block)))[:2]
            order, bucket_ids, offsets = _partition_hashes(hashes, num_buckets)
            arrays.release_memory()
            routing = {
                "_task": pa.repeat(group_key[0], len(bucket_ids)),
                "_block": pa.repeat(group_key[1], len(bucket_ids)),
            }
            return pa.table(
                {"bucket": bucket_ids} | routing | pack(keys.take(order), offsets)
            )

        @_with_memory_release
        def handle_requests(requests: pa.Table, *lookup_tables: pa.Table) -> pa.Table:
            keys, offsets = unpack(requests, spec.key_type)
            routing = {name: requests[name] for name in ("bucket", "_task", "_block")}
            return pa.table(routing | pack(spec.answer(keys, *lookup_tables), offsets))

        @_with_memory_release
        def resolve_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            block = _sort_block(block)
            hashes, resolve = build_request(_extract_texts(block))[1:]
            arrays.release_memory()
            inverse_order = np.empty(len(hashes), np.int32)
            inverse_order[_partition_hashes(hashes, num_buckets)[0]] = np.arange(
                len(hashes), dtype=np.int32
            )
            values = unpack(responses.sort_by("bucket"), answer_type)[0].take(
                inverse_order
            )
            return pa.table(
                {name: block[name] for name in passthrough_cols} | resolve(values)
            )

        message_schema = f"bucket int, _task int, _block int, {PARCEL_COLUMNS}"
        grouped_requests = _group_by_bucket(
            self._by_block(self._rows).applyInArrow(emit_requests, message_schema),
            num_buckets,
        )
        if lookup_df is None:
            responses_df = grouped_requests.applyInArrow(
                lambda requests: handle_requests(requests), message_schema
            )
        else:
            responses_df = grouped_requests.cogroup(
                _group_by_bucket(lookup_df, num_buckets)
            ).applyInArrow(
                lambda requests, lookup_table: handle_requests(requests, lookup_table),
                message_schema,
            )
        passthrough_schema = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self._kept
        )
        return (
            self._by_block(self._rows)
            .cogroup(self._by_block(responses_df))
            .applyInArrow(resolve_responses, f"{passthrough_schema}, {spec.columns}")
        )
