"""Tests for the Bloom filter's one-sided error bounds and the language model's scoring formulas."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows
from tillstream.llm.bloom import LogFrequencyCode
from tillstream.llm.language_model import Smoothing, fit_language_model, score_documents

TRAINING_ROWS = [
    *((100 + seed, generate_text(seed % 90, 80)) for seed in range(150)),
    *EDGE_CASE_ROWS[:13],
]


def exact_scores(rows, order: int, codec: LogFrequencyCode) -> list[tuple]:
    """Compute reference scores using a dict of quantized counts instead of the Bloom filter."""

    def padded_ngrams(text, size):
        tokens = (
            ["<begin> "] * size + brute_force.split_on_whitespace(text) + ["<end> "]
        )
        return brute_force.ngrams(tokens, size)

    sizes = range(1, order + 1)
    raw_counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for size in sizes
        for ngram in padded_ngrams(text, size)
    )
    unigram_denominator = sum(
        n + 1 for ngram, n in raw_counts.items() if len(ngram) == 1
    ) - len(TRAINING_ROWS)
    counts = Counter(
        dict(
            zip(
                raw_counts,
                codec.count_at(codec.level_of(np.array(list(raw_counts.values())))),
            )
        )
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        prior_weight = (
            Smoothing().strength * (counts[ngram[:-1]] + 1) ** Smoothing().growth
        )
        return (counts[ngram] + prior_weight * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior_weight
        )

    return [
        (
            doc_id,
            sum(
                math.log10(probability(ngram))
                for ngram in padded_ngrams(text, order)[1:]
            ),
        )
        for doc_id, text in rows
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    codec = LogFrequencyCode()
    rng = np.random.default_rng(0)
    keys = np.arange(50_000)
    counts = rng.zipf(2.0, 50_000)
    bloom_filter = codec.write(keys, counts)
    errors = codec.read(bloom_filter, keys) - codec.level_of(counts)
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert (codec.read(bloom_filter, keys + 50_000) > 0).mean() < 0.02
    assert (
        np.abs(np.log(codec.count_at(codec.level_of(counts)) / counts)).max()
        < np.log(1.5) / 2
    )
    assert bloom_filter.nbytes < 4 * len(keys)


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(2, 2**30), (3, 0)])
def test_scores_match_reference_with_oversized_bloom_filter(
    crowded, order, broadcast_bytes
):
    codec = LogFrequencyCode(bits_per_entry=2000)
    rows = [*TRAINING_ROWS[::7], *EDGE_CASE_ROWS]
    model = fit_language_model(documents(crowded, TRAINING_ROWS), order, codec)
    assert model.buckets > 1
    scores = score_documents(
        documents(crowded, rows), model, broadcast_bytes=broadcast_bytes
    )
    scores = scores.toArrow()
    base_scores = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(base_scores, brute_force.add_one_scores(rows, TRAINING_ROWS))
    assert_same_rows(
        scores.select(["doc_id", "score"]), exact_scores(rows, order, codec)
    )


def test_scores_reflect_word_order_with_and_without_broadcast(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 4) for seed in range(50)]
    texts = [" ".join(rng.choices(phrases, k=25)) for _ in range(201)]
    model = fit_language_model(documents(spark, list(enumerate(texts[1:]))))
    held_out_df = documents(
        spark, [(1, texts[0]), (2, " ".join(rng.sample(texts[0].split(), 100)))]
    )
    original, shuffled = score_documents(held_out_df, model).orderBy("doc_id").collect()
    assert math.isclose(original.base_score, shuffled.base_score)
    assert 10 * original.perplexity < shuffled.perplexity
    assert_same_rows(
        score_documents(held_out_df, model, broadcast_bytes=0), [original, shuffled]
    )


def test_scores_are_independent_of_parallelism(spark, monkeypatch):
    training_df = documents(
        spark, [(seed, generate_text(seed, 2000)) for seed in range(100)]
    )
    held_out_df = documents(spark, [(1, generate_text(100, 2000))])
    scores = []
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = fit_language_model(training_df.repartition(cores))
        scores.append(score_documents(held_out_df, model).collect())
    assert_same_rows(*scores)


def test_model_fit_on_empty_corpus_assigns_probability_one(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    scores_df = score_documents(documents(spark, [(1, "a b")]), model)
    assert_same_rows(scores_df, [(1, 0.0, 3, 0, 0.0, 1.0)])
