"""Parquet storage for token ids, supporting single-document lookups and count-only reads.

The files contain `doc_id`, `n_tokens` and the array column `ids`, globally sorted by ascending
`doc_id`. Sorting makes row group statistics and page indexes selective, so a range of ids can be
read without decoding other pages.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.operators.ordering import BLOCK_COLUMN, with_running_sums

_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding and size settings for token ids.

    `dictionary` encoding suits token ids because a row group uses only part of the vocabulary.
    `delta` encoding avoids fetching a dictionary page before a data page. A page is the smallest
    unit a reader decodes and ends at `page_bytes` or `page_rows`; a document never spans pages.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding}"
            )

    def options(self) -> dict:
        """Return the Parquet writer options."""
        return {
            "compression": "zstd",
            "maxRecordsPerFile": 0,
            # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int | None = None,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize each text, append `eos_id`, and write the ids to `path`, which must not exist yet.

    A null or empty text produces only the EOS token. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by their tokens. Other columns are ignored. Empty input
    produces a readable, empty dataset.
    """
    encoded = bpe.encode(documents, tokenizer_path, eos_id, by_id=True)
    df = encoded.select(
        F.col("doc_id").cast("long"),
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
    )
    df.write.options(**layout.options()).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read `doc_id`, `n_tokens` and `ids`, adding the `shard` number and `row` index within it.

    If `id_range` (inclusive) is given, only the pages that overlap it are read. The `ids` column is
    pruned unless it is selected.
    """
    df = spark.read.schema(_SCHEMA).parquet(path)
    if id_range is not None:
        df = df.filter(F.col("doc_id").between(*id_range))
    shard = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return df.select(
        "*", shard.alias("shard"), F.col("_metadata.row_index").alias("row")
    )


def with_start_offsets(df: DataFrame) -> DataFrame:
    """Add `start`, the number of tokens before each document, to the output of `read_token_files`.

    Each shard is summed independently. This shuffles the rows, so drop or hash `ids` first.
    """
    shards = df.withColumn(BLOCK_COLUMN, F.col("shard"))
    running_totals = with_running_sums(shards, [], ["row"], start=F.col("n_tokens"))
    return running_totals.withColumn("start", F.col("start") - F.col("n_tokens")).drop(
        BLOCK_COLUMN
    )


def describe_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return `first_id`, `last_id`, `n_documents` and `n_tokens` for each `shard`."""
    return (
        read_token_files(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
