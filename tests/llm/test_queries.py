"""Tests comparing the queries and pipeline with reference implementations on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, assert_same_table
from tillstream import sql_specs
from tillstream.llm import queries
from tillstream.llm.tokenizer import tokenizer_file
from tillstream.workspace import materialize_to_parquet


def read_rows(tables_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows(sample_tables):
    return sorted(read_rows(sample_tables, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def items(sample_tables):
    return read_rows(sample_tables, "benchmark", "item_id", "text")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(queries.VOCABULARY))


def test_token_digests_match_tokenizers_library(spark, sample_tables, rows, tokenizer):
    encoded = [
        encoding.ids for encoding in tokenizer.encode_batch([text for _, text in rows])
    ]
    offsets = accumulate((len(ids) + 1 for ids in encoded), initial=0)
    expected_round_trips, expected_index = [], []
    for (doc_id, _), ids, offset in zip(rows, encoded, offsets):
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        token_bytes = np.array([*ids, queries.END_ID], "<u4").tobytes()
        expected_round_trips.append(
            (doc_id, len(ids), sha256(token_bytes[:-4]), sha256(decoded))
        )
        expected_index.append((doc_id, offset, len(ids) + 1, zlib.crc32(token_bytes)))
    assert_same_rows(queries.bpe_round_trip(spark, sample_tables), expected_round_trips)
    assert_same_rows(queries.token_file_index(spark, sample_tables), expected_index)


def test_exact_duplicate_groups_match_sql_spec(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_tables}/documents.parquet")
        )
        expected = connection.sql(
            sql_specs.build_statement("exact_duplicate_groups")
        ).to_arrow_table()
    assert_same_table(queries.exact_duplicate_groups(spark, sample_tables), expected)


def test_contamination_matches_brute_force(spark, sample_tables, rows, items):
    expected = [
        (
            doc_id,
            n,
            len(matches),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()),
            is_contaminated,
        )
        for doc_id, n, matches, item_ids, is_contaminated in brute_force.contamination(
            rows, items
        )
    ]
    assert_same_rows(queries.benchmark_contamination(spark, sample_tables), expected)


def test_language_model_beats_add_one_baseline_on_held_out_documents(
    spark, sample_tables, rows
):
    scores_df = materialize_to_parquet(
        queries.language_model_scores(spark, sample_tables)
    )
    training_rows = [row for row in rows if assign_fold(row[0], 7) != 2]
    baseline_df = scores_df.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_same_rows(baseline_df, brute_force.add_one_scores(rows, training_rows))
    gain = F.sum(F.col("score") - F.col("base_score"))
    held_out_df = scores_df.filter("held_out")
    held_out_count, gain, train_tokens = held_out_df.agg(
        F.count("*"), gain, F.max("train_tokens")
    ).first()
    assert held_out_count == len(rows) - len(training_rows) and gain > 0
    assert train_tokens == sum(
        len(brute_force.split_on_whitespace(text)) + 1 for _, text in training_rows
    )


def test_language_identification_is_accurate_on_held_out_documents(
    spark, sample_tables
):
    labels = dict(read_rows(sample_tables, "documents", "doc_id", "lang"))
    predictions = (
        queries.predicted_languages(spark, sample_tables).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        doc_id for doc_id in labels if assign_fold(doc_id, 3) == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.98


def test_held_out_toxicity_predictions_have_high_recall_and_few_false_positives(
    spark, data_dir
):
    tables_dir = str(data_dir / "sf0.1")
    labels = dict(read_rows(tables_dir, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, tables_dir).filter("held_out").collect()
    assert all(assign_fold(row.doc_id, 5) == 0 for row in scores)
    clean_predictions, toxic_predictions = (
        [row.predicted for row in scores if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.9 and np.mean(clean_predictions) < 0.01


def test_every_conversation_is_a_prefix_of_a_maximal_chat(spark, sample_tables):
    transcripts = {}
    for conv_id, _, role, text in sorted(
        read_rows(sample_tables, "conversations", "conv_id", "turn", "role", "text")
    ):
        transcripts[conv_id] = (
            f"{transcripts.get(conv_id, '')}<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    rendered = dict(
        queries.maximal_chats(spark, sample_tables).select("conv_id", "text").collect()
    )
    assert rendered.items() <= transcripts.items()
    assert all(
        any(text.startswith(transcript) for text in rendered.values())
        for transcript in transcripts.values()
    )


def test_pipeline_matches_reference_implementation(
    spark, sample_tables, rows, items, tokenizer
):
    toxic = (
        queries.toxicity_scores(spark, sample_tables).filter("predicted = 1").collect()
    )
    toxic = {row.doc_id for row in toxic}
    non_toxic = [row for row in rows if row[0] not in toxic]
    exact_deduped = list(
        {
            brute_force.ascii_lower(text): (doc_id, text) for doc_id, text in non_toxic
        }.values()
    )
    components = brute_force.jaccard_components(exact_deduped)
    fuzzy_deduped = [
        row
        for row, (doc_id, _, min_doc_id) in zip(exact_deduped, components)
        if doc_id == min_doc_id
    ]
    contamination = brute_force.contamination(fuzzy_deduped, items)
    decontaminated = [
        row for row, result in zip(fuzzy_deduped, contamination) if not result[-1]
    ]
    assert (
        len(rows)
        > len(non_toxic)
        > len(exact_deduped)
        > len(fuzzy_deduped)
        > len(decontaminated)
    )

    result_df = corpus_pipeline.run(spark, sample_tables).select("doc_id", "ids")
    assert_same_rows(
        result_df,
        [(doc_id, tokenizer.encode(text).ids) for doc_id, text in decontaminated],
    )


@pytest.mark.parametrize(
    ("given", "staying"),
    [(EDGE_CASE_ROWS, 16), ([(None, None)] * 3, 1), ([], 0)],
    ids=["odd", "null", "empty"],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, data_dir, given, staying):
    tables_dir, docs_df = str(data_dir / "sf0.001"), documents(spark, given)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_to_parquet(stage(spark, docs_df, tables_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    texts = [brute_force.ascii_lower(row.text) for row in docs_df.collect()]
    assert len(set(texts)) == len(texts) == staying
    assert corpus_pipeline.bpe_encoding(spark, docs_df, tables_dir).count() == len(
        texts
    )
