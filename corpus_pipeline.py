"""Filter, deduplicate and tokenize raw documents for model training.

The pipeline removes toxic documents, exact duplicates, near duplicates and benchmark-contaminated
documents, in that order, then encodes the rest. Each stage is materialized to shared storage and
read back by the next, so losing an executor requires recomputing at most part of one stage.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the labels
and the benchmark. Filter stages preserve all input columns, regardless of their names. Null and
empty texts are treated as equal, so one is retained and encodes to zero tokens. Duplicate rows are
reduced to one. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.jaccard import drop_near_duplicates
from tillstream.llm.queries import VOCABULARY, train_toxicity_model, read_corpus_table
from tillstream.llm.tokenizer import tokenizer_file
from tillstream.llm.toxicity import drop_toxic
from tillstream.session import build_session
from tillstream.workspace import materialize_to_parquet


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the highest id in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words belong to benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents, returning `doc_id`, `n_tokens`, `ids` and the decoded text's SHA-256."""
    path = tokenizer_file(VOCABULARY)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    # Materialize the ids before decoding so each task needs one Python worker at a time, not two.
    decoded = bpe.decode(
        materialize_to_parquet(bpe.encode(docs, path)),
        path,
        keep=["doc_id", n_tokens, "ids"],
    )
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or from spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with documents, labels, benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
