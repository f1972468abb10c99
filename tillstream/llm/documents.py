"""Shared document helpers for text encoding, document keys and filtering."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.arrays import compressed, release_memory, iter_slices
from tillstream.operators.joins import null_safe_join
from tillstream.workspace import checkpointed

# Maximum row count for broadcasting a table of a few fixed-width key columns.
BROADCAST_KEYS_SETTING = "spark.tillstream.broadcastKeys"
_BROADCAST_KEYS = 2_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20

# The text hash distinguishes documents with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_hash() -> Column:
    """Return the `text_hash` column of `DOCUMENT_KEY`."""
    return F.xxhash64(text_bytes()).alias("text_hash")


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    By default a batch of texts is up to 64 MiB, and several copies of it are held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def scan_texts(
    documents: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    *columns: str,
) -> DataFrame:
    """Apply a function to each partition's Arrow batches of `columns` and UTF-8 `text`."""
    _set_default_batch_size(documents.sparkSession)
    return documents.select(*columns, text_bytes().alias("text")).mapInArrow(
        function, schema
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply a function returning one result per UTF-8 text as an Arrow UDF, in cache-sized slices."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([function(chunk) for chunk in iter_slices(texts)])
        release_memory()
        return results

    _set_default_batch_size(SparkSession.active())
    return F.arrow_udf(apply, result_type)(text_bytes(text))


def packed_text() -> Column:
    """Compress a document's text at a higher ratio than shuffle compression achieves."""
    return map_texts(lambda texts: compressed(texts.to_pylist()), "binary")


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint fixed-width keys and add a broadcast hint if the row count is within the limit.

    A broadcast join avoids shuffling the texts. Above the limit, the join shuffles them.
    """
    keys = checkpointed(keys)
    limit = int(
        keys.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(_BROADCAST_KEYS))
    )
    return F.broadcast(keys) if keys.count() <= limit else keys


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return the `DOCUMENT_KEY` columns and the original row as the struct `document`."""
    return documents.select("doc_id", text_hash(), F.struct("*").alias("document"))


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose `DOCUMENT_KEY` appears in `rejected`, preserving all columns."""
    keys = materialize_keys(rejected.select(*DOCUMENT_KEY))
    return null_safe_join(
        with_document_key(documents), keys, DOCUMENT_KEY, "left_anti"
    ).select("document.*")
