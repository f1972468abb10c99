"""Queries that run the corpus operators on a data directory's tables with production parameters.

Large outputs, such as token ids, are returned as digests so that results can be compared across
runs or implementations.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import files
from tillstream.llm import bpe
from tillstream.llm.arrays import flat
from tillstream.llm.chats import format_chats
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.jaccard import JaccardJoin
from tillstream.llm.language import fit_languages, identify_languages
from tillstream.llm.language_model import fit_language_model, score_documents
from tillstream.llm.token_files import (
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from tillstream.llm.tokenizer import tokenizer_file
from tillstream.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from tillstream.sources.tables import get_table_path
from tillstream.workspace import resolve_output_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Spark's minimum file split size, and the minimum input size that justifies a task here.
_MIN_SCAN_BYTES = 4 * 2**20
_MIN_WORK_BYTES = 2**19


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table.

    A table of a few megabytes is often a single row group, and so a single task, yet takes many
    seconds to process. Such tables are repartitioned across the cores; larger ones are not shuffled.
    """
    path = get_table_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    size_bytes = files.size_in_bytes(spark, path)
    num_partitions = min(cores, size_bytes // _MIN_WORK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= cores * _MIN_SCAN_BYTES
        else df
    )


def _is_held_out(num_folds: int, test_fold: int) -> Column:
    """Flag documents in the test fold. Documents with a null id are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(test_fold).alias("held_out")


def _checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian uint32."""
    ids, offsets = flat(lists)
    return pa.array(
        [zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)]
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the `labels` table, holding out one fifth."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    return fit_toxicity(read_corpus_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    score = toxicity_score(train_toxicity_model(spark, data_dir)).alias("score")
    scored = read_corpus_table(spark, data_dir).select(
        "doc_id", _is_held_out(5, 0), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode every document, returning token counts and digests."""
    path = tokenizer_file(VOCABULARY)
    encoded = bpe.encode(read_corpus_table(spark, data_dir), path, with_bytes=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    ids_sha256 = F.sha2("id_bytes", 256).alias("ids_sha256")
    decoded = bpe.decode(encoded, path, keep=["doc_id", n_tokens, ids_sha256])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return (
        JaccardJoin(read_corpus_table(spark, data_dir)).components().drop("text_hash")
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations that are not a prefix of another conversation."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    profiles = fit_languages(documents.filter(~_is_held_out(3, 1)))
    predictions = identify_languages(documents, profiles)
    return predictions.select("doc_id", _is_held_out(3, 1), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("text_hash")


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids to files, then read them back to index each document's start offset."""
    token_dir = f"{resolve_output_dir(spark, output)}/tokens"
    write_token_files(
        read_corpus_table(spark, data_dir),
        token_dir,
        tokenizer_file(VOCABULARY),
        END_ID,
    )
    checksum = F.arrow_udf(_checksums, "bigint")("ids")
    index_df = (
        read_token_files(spark, token_dir).withColumn("ids_crc32", checksum).drop("ids")
    )
    return with_start_offsets(index_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on six sevenths of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    model = fit_language_model(documents.filter(~_is_held_out(7, 2)))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = ["doc_id", _is_held_out(7, 2), "n_tokens", "n_known", train_tokens]
    return score_documents(documents, model).select(
        *columns, "base_score", "score", "perplexity"
    )
