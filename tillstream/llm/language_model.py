"""Text scoring with a word n-gram model backed by a log-frequency Bloom filter.

Tokenization lowercases ASCII letters, splits on ASCII whitespace and appends an end-of-sequence
(EOS) token. All training n-grams are counted, with no pruning. The filter has one segment per hash
bucket, sized to its contents, so the error rate stays constant as the corpus grows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.blocks import (
    Blocks,
    LookupSpec,
    LookupRequest,
    block_count,
    assign_buckets,
    corpus_bytes,
    count_keys,
    hash_within_bucket,
)
from tillstream.llm.bloom import LogFrequencyCode
from tillstream.llm.documents import map_texts
from tillstream.llm.parcels import PARCEL_COLUMNS, pack, unpack
from tillstream.llm.words import hash_strings, ngram_hashes, split_words
from tillstream.workspace import materialize_to_parquet

_BEGIN_HASH = 0x243F6A8885A308D3
_END_HASH = 0x13198A2E03707344
_EMPTY_SEGMENT = bytes(8)

# The filter's false positives depend on the bucket count, so it must not vary with cluster size.
_ASSUMED_CORES = 8


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating with the lower-order model: `P = (c + m * P_lower) / (n + m)`.

    `n` is the context count and `c` is the count of the context followed by this token. In
    Witten-Bell smoothing, `m` is the number of distinct tokens that follow the context. The filter
    stores only counts, so `m` is estimated by Heaps' law as `strength * (n + 1) ** growth`.
    """

    strength: float = 10.0
    growth: float = 0.6


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: Bloom filter `segments` and exact `vocabulary`, with one row per bucket."""

    order: int
    code: LogFrequencyCode
    buckets: int
    segments: DataFrame
    vocabulary: DataFrame
    filter_bytes: int
    train_tokens: int
    distinct_tokens: int


def _distinct_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode tokens as (distinct tokens, indices, per-text offsets). EOS is b""."""
    tokens, counts = [], []
    for chunk in arrays.iter_slices(texts):
        words = split_words(chunk)
        sizes = np.insert(words.ends - words.starts, words.offsets[1:], 0)
        token_bytes = words.data[words.data != ord(" ")]
        tokens.append(arrays.binary_array(token_bytes, arrays.sizes_to_offsets(sizes)))
        counts.append(np.diff(words.offsets) + 1)
    return *arrays.distinct(pa.chunked_array(tokens)), arrays.sizes_to_offsets(
        np.concatenate(counts)
    )


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hashes, with one row per n-gram size, and the per-text offsets.

    A text's columns hold the n-grams ending at its start marker and then at each of its tokens.
    """
    grams, counts = [], []
    markers = np.array([_END_HASH, *[_BEGIN_HASH] * order], np.uint64)
    for chunk in arrays.iter_slices(texts):
        words = split_words(chunk)
        marker_positions = np.repeat(words.offsets, len(markers))
        padded = np.insert(
            words.hashes(), marker_positions, np.tile(markers, len(words.offsets))
        )
        counts.append(np.diff(words.offsets) + 2)
        starts = words.offsets[:-1] + len(markers) * np.arange(len(chunk)) + order
        ends = arrays.concat_ranges(starts, counts[-1])
        grams.append(
            [
                ngram_hashes(padded, size)[ends - size + 1]
                for size in range(1, order + 1)
            ]
        )
    return np.concatenate(grams, axis=1), arrays.sizes_to_offsets(
        np.concatenate(counts)
    )


def fit_language_model(
    documents: DataFrame, order: int = 2, code: LogFrequencyCode = LogFrequencyCode()
) -> NgramModel:
    """Fit a model by counting all tokens and all n-grams of up to `order` tokens.

    Counts are pre-aggregated before the shuffle, so frequent words cause no skew. A null or empty
    text contributes only its EOS token, and duplicate rows are counted each time. For a given block
    size, the same texts produce the same model on any cluster.
    """
    num_buckets = block_count(
        documents.sparkSession, corpus_bytes(documents), _ASSUMED_CORES
    )

    def count_tokens(texts: pa.Array):
        tokens, indices, _ = _distinct_tokens(texts)
        return tokens, hash_strings(tokens), np.bincount(indices)

    def build_vocabulary_row(tokens: pa.Array, counts: np.ndarray) -> dict:
        totals = {
            "counts": [counts],
            "total": [counts.sum()],
            "n_distinct": [len(counts)],
        }
        return pack(tokens, np.array([0, len(tokens)])) | totals

    def count_ngrams(texts: pa.Array):
        hashes, counts = np.unique(_ngrams(texts, order)[0], return_counts=True)
        return (
            pa.array(hash_within_bucket(hashes, num_buckets), pa.uint32()),
            hashes,
            counts,
        )

    def build_segment_row(keys: pa.Array, counts: np.ndarray) -> dict:
        cells = code.write(keys.to_numpy(), counts)
        return {"cells": [cells.tobytes()], "n_bytes": [cells.nbytes]}

    schema = f"{PARCEL_COLUMNS}, counts array<bigint>, total bigint, n_distinct bigint"
    vocabulary = count_keys(
        documents, num_buckets, count_tokens, pa.binary(), build_vocabulary_row, schema
    )
    schema = "cells binary, n_bytes bigint"
    segments = count_keys(
        documents, num_buckets, count_ngrams, pa.uint32(), build_segment_row, schema
    )
    vocabulary, segments = materialize_to_parquet(vocabulary), materialize_to_parquet(
        segments
    )
    totals = vocabulary.agg(F.sum("total"), F.sum("n_distinct")).first()
    sizes = [size or 0 for size in (*segments.agg(F.sum("n_bytes")).first(), *totals)]
    return NgramModel(order, code, num_buckets, segments, vocabulary, *sizes)


def _build_scorer(model: NgramModel, smoothing: Smoothing) -> Callable:
    """Build a function that maps filter levels for `_ngrams` to each text's log10 probability."""
    code = model.code
    denominator = model.train_tokens + model.distinct_tokens + 1

    def compute_log_probabilities(
        levels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        counts = code.count_at(levels[0])
        probability = np.minimum((counts + 1) / denominator, 1)
        for ngram_levels in levels[1:]:
            context_counts = np.roll(counts, 1)
            # Cap each count by those of its sub-n-grams, which corrects many filter overestimates.
            counts = np.minimum(
                code.count_at(ngram_levels), np.minimum(context_counts, counts)
            )
            backoff_weight = (
                smoothing.strength * (context_counts + 1) ** smoothing.growth
            )
            probability = (counts + backoff_weight * probability) / (
                context_counts + backoff_weight
            )
        probability[offsets[:-1]] = 1
        return arrays.list_sums(np.log10(probability), offsets)

    return compute_log_probabilities


def _probe_broadcast_filter(
    rows: DataFrame, model: NgramModel, scorer: Callable
) -> DataFrame:
    order = model.order
    code = model.code
    num_buckets = model.buckets
    # Buckets without a segment share the empty first cell.
    cells = np.zeros(model.filter_bytes // 8 + 1, np.uint64)
    end = 1
    starts = np.zeros(num_buckets, np.int64)
    sizes = np.ones(num_buckets, np.uint64)
    for bucket, segment in model.segments.select("bucket", "cells").toLocalIterator():
        starts[bucket], sizes[bucket] = end, len(segment) // 8
        end += len(segment) // 8
        cells[starts[bucket] : end] = np.frombuffer(segment, np.uint64)
    broadcast_filter = rows.sparkSession.sparkContext.broadcast((cells, starts, sizes))

    def score_texts(texts: pa.Array) -> pa.Array:
        cells, starts, sizes = broadcast_filter.value
        grams, offsets = _ngrams(texts, order)
        hashes, inverse = np.unique(grams, return_inverse=True)
        bucket = assign_buckets(hashes, num_buckets)
        keys = hash_within_bucket(hashes, num_buckets)
        levels = code.read(cells, keys, starts[bucket], sizes[bucket])
        return pa.array(scorer(levels[inverse].reshape(grams.shape), offsets))

    return rows.withColumn("score", map_texts(score_texts, "double"))


def _probe_partitioned_filter(
    rows: DataFrame, model: NgramModel, scorer: Callable
) -> DataFrame:
    order = model.order
    code = model.code
    num_buckets = model.buckets

    def build_request(texts: pa.Array) -> LookupRequest:
        grams, offsets = _ngrams(texts, order)
        hashes, inverse = np.unique(grams, return_inverse=True)

        def score_texts(levels: pa.Array) -> dict:
            levels = levels.to_numpy()[inverse].reshape(grams.shape)
            return {"text": texts.view(pa.string()), "score": scorer(levels, offsets)}

        keys = pa.array(hash_within_bucket(hashes, num_buckets), pa.uint32())
        return LookupRequest(keys, hashes, score_texts)

    def probe_segment(keys: pa.Array, segment: pa.Table) -> pa.Array:
        cells = segment["cells"][0].as_py() if len(segment) else _EMPTY_SEGMENT
        return pa.array(code.read(np.frombuffer(cells, np.uint64), keys.to_numpy()))

    lookup_spec = LookupSpec(
        build_request,
        probe_segment,
        pa.uint32(),
        pa.int16(),
        "text string, score double",
    )
    blocks = Blocks(rows, rows.drop("text").columns)
    return materialize_to_parquet(
        blocks.consult(lookup_spec, model.segments, num_buckets)
    )


def _with_base_scores(rows: DataFrame, model: NgramModel) -> DataFrame:
    denominator = model.train_tokens + model.distinct_tokens + 1

    def build_request(texts: pa.Array) -> LookupRequest:
        tokens, indices, offsets = _distinct_tokens(texts)

        def score_texts(counts: pa.Array) -> dict:
            counts = counts.to_numpy()
            return {
                "n_tokens": np.diff(offsets),
                "n_known": arrays.list_sums((counts > 0)[indices], offsets, np.int64),
                "base_score": arrays.list_sums(
                    np.log10((counts + 1) / denominator)[indices], offsets
                ),
            }

        return LookupRequest(tokens, hash_strings(tokens), score_texts)

    def look_up_counts(tokens: pa.Array, vocabulary: pa.Table) -> pa.Array:
        indices = pc.index_in(tokens, unpack(vocabulary, pa.binary())[0])
        return (
            vocabulary["counts"].combine_chunks().flatten().take(indices).fill_null(0)
        )

    schema = "n_tokens bigint, n_known bigint, base_score double"
    lookup_spec = LookupSpec(
        build_request, look_up_counts, pa.binary(), pa.int64(), schema
    )
    return Blocks(rows, rows.drop("text").columns).consult(
        lookup_spec, model.vocabulary, model.buckets
    )


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return `doc_id`, `score`, `n_tokens`, `n_known`, `base_score` and `perplexity` for each row.

    `score` is the text's log10 probability under the model. `base_score` is the same under an
    add-one smoothed unigram model with exact counts. `n_known` counts the tokens seen in training.

    A filter of up to `broadcast_bytes` is broadcast. A larger one stays partitioned and lookup keys
    are shuffled to its segments; the scores are identical. A null or empty text has only its EOS
    token. Every row is scored regardless of its id, and other columns are ignored. A model fitted
    on an empty corpus assigns probability 1 to every token.
    """
    can_broadcast = model.filter_bytes <= broadcast_bytes
    probe = _probe_broadcast_filter if can_broadcast else _probe_partitioned_filter
    scored = probe(
        documents.select("doc_id", "text"), model, _build_scorer(model, smoothing)
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return _with_base_scores(scored, model).withColumn("perplexity", perplexity)
