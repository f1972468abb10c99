"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003).

In every window of `w` consecutive word k-grams, the one with the minimum hash is a *fingerprint*.
Two texts that share `k + w - 1` consecutive words (the guarantee threshold) share such a window,
and therefore a fingerprint. Document and benchmark fingerprints are joined, and each match is
extended word by word in both directions. A fingerprint carries the few context words this needs,
so full texts are never shuffled and a hash collision cannot cause a false positive.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.documents import (
    DOCUMENT_KEY,
    map_texts,
    text_hash,
    exclude_documents,
)
from tillstream.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes, split_words
from tillstream.operators.columns import with_computed_columns
from tillstream.operators.joins import LookupTable
from tillstream.workspace import materialize_to_parquet

_NGRAM_LENGTH_RATIO = 0.6
_PREFILTER_BITS_PER_FINGERPRINT = 1024
_MAX_PREFILTER_BITS = 2**27
_FINGERPRINTS_SCHEMA = (
    "n_words bigint, prints array<struct<"
    "guarantee: int, fingerprint: bigint, position: bigint, before: binary, onward: binary>>"
)


def _sliding_reduce(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    count = max(len(values) - width + 1, 0)
    return reduce(function, (values[shift : shift + count] for shift in range(width)))


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes that detect every shared span of `threshold` words.

    If several k-grams tie for the minimum hash in a window, all are selected.
    """
    ngram_size = ceil(threshold * _NGRAM_LENGTH_RATIO)
    width = threshold - ngram_size + 1
    ngrams = ngram_hashes(np.pad(hashes, (0, threshold - 1)), ngram_size)
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    window_mins = np.where(
        remaining_words >= threshold, _sliding_reduce(np.minimum, ngrams, width), 0
    )
    is_selected = ngrams[: len(hashes)] == _sliding_reduce(
        np.maximum, np.pad(window_mins, (width - 1, 0)), width
    )
    positions = np.flatnonzero(is_selected)
    return positions, ngrams[positions]


def _extract_passages(
    words: Words, start_indices: np.ndarray, end_indices: np.ndarray
) -> pa.Array:
    byte_starts = words.starts[start_indices]
    sizes = np.where(
        start_indices < end_indices, words.ends[end_indices - 1] - byte_starts, 0
    )
    return arrays.binary_array(
        words.data[arrays.concat_ranges(byte_starts, sizes)],
        arrays.sizes_to_offsets(sizes),
    )


def _fingerprint_text(
    thresholds: Sequence[int], window: int, prefilter: Callable | None = None
) -> Column:
    """Compute a text's `n_words` and fingerprints (`prints`) with `before` and `onward` context."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        hashes = words.hashes()
        fingerprint_chunks = []
        text_index_chunks = []
        for threshold in thresholds:
            positions, fingerprints = winnow(hashes, words.offsets, threshold)
            if prefilter:
                is_candidate = prefilter(fingerprints)
                positions = positions[is_candidate]
                fingerprints = fingerprints[is_candidate]
            text_indices = words.offsets.searchsorted(positions, "right") - 1
            text_starts = words.offsets[text_indices]
            text_ends = words.offsets[text_indices + 1]
            max_span = min(window, 2 * threshold - 1)
            lookback = max_span - ceil(threshold * _NGRAM_LENGTH_RATIO)
            text_index_chunks.append(text_indices)
            fingerprint_chunks.append(
                arrays.struct_array(
                    guarantee=np.full(len(positions), threshold, np.int32),
                    fingerprint=fingerprints.view(np.int64),
                    position=positions - text_starts,
                    before=_extract_passages(
                        words, np.maximum(positions - lookback, text_starts), positions
                    ),
                    onward=_extract_passages(
                        words, positions, np.minimum(positions + max_span, text_ends)
                    ),
                )
            )
        text_indices = np.concatenate(text_index_chunks)
        sorted_by_text = pa.concat_arrays(fingerprint_chunks).take(
            np.argsort(text_indices, kind="stable")
        )
        offsets = arrays.sizes_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        )
        return arrays.struct_array(
            n_words=np.diff(words.offsets),
            prints=arrays.list_array(sorted_by_text, offsets),
        )

    return map_texts(compute_fingerprints, _FINGERPRINTS_SCHEMA).alias("winnowed")


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the benchmark items' fingerprints, with the minimum match length as `needed`.

    An item shorter than the window uses its length rounded down to a power of two as the guarantee
    threshold, so that the documents need only a few sets of fingerprints.
    """
    thresholds = sorted({window, *(2**power for power in range(window.bit_length()))})
    items = benchmark.select("item_id", _fingerprint_text(thresholds, window))
    min_match_length = F.least("winnowed.n_words", F.lit(window)).alias("needed")
    item_threshold = F.array_max(
        F.filter(F.lit(thresholds), lambda threshold: threshold <= F.col("needed"))
    )
    fingerprints = items.select(
        "item_id", min_match_length, F.inline("winnowed.prints")
    )
    fingerprints = (
        fingerprints.filter(F.col("guarantee") == item_threshold)
        .drop("position")
        .distinct()
    )
    return materialize_to_parquet(
        fingerprints.withColumnsRenamed(
            {"before": "item_before", "onward": "item_onward"}
        )
    )


def _build_prefilter(
    fingerprints: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership test for benchmark fingerprints, backed by a bitmap of at most 16 MiB.

    It has no false negatives and few false positives.
    """
    num_bits = min(
        _PREFILTER_BITS_PER_FINGERPRINT << count.bit_length(), _MAX_PREFILTER_BITS
    )
    blocks = (
        fingerprints.groupBy(
            F.shiftright(F.pmod("fingerprint", F.lit(num_bits)), 6).alias("cell")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.uint64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    broadcast_bitmap = fingerprints.sparkSession.sparkContext.broadcast(bitmap)
    return (
        lambda hashes: broadcast_bitmap.value[(hashes & num_bits - 1) >> 6]
        >> (hashes & 63)
        & 1
        == 1
    )


def _count_matching_words(
    left_col: str, right_col: str, backwards: bool = False
) -> Column:
    """Count the words in the common prefix of two passages, or the common suffix if `backwards`."""
    passages = (F.col(name).cast("string") for name in (left_col, right_col))
    word_lists = [
        F.regexp_extract_all(passage, F.lit("[^ ]+"), 0) for passage in passages
    ]
    if backwards:
        word_lists = [F.reverse(words) for words in word_lists]
    matches = F.zip_with(*word_lists, lambda left, right: left.eqNullSafe(right))
    return F.array_position(F.array_append(matches, False), False) - 1


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, one_word_in: int = 20
) -> DataFrame:
    """Flag documents that overlap with the benchmark.

    Returns `doc_id`, `text_hash`, `n_words`, `hit_words`, `item_ids` and `contaminated` per row.

    A to Z are lower-cased, and words are split on non-alphanumeric ASCII characters. A window is
    `window` consecutive words of a benchmark item (`item_id`, `text`), or all words of a shorter
    item. `hit_words` holds the zero-based positions of the document's words covered by a matching
    window, and `item_ids` holds the matched items; both are sorted. A document is contaminated if
    it has matches and they cover at least `1 / one_word_in` of its words.

    A null or empty text has no words: such a document is clean, and such an item has no window.
    Each document row is evaluated independently, regardless of its id. Items that share an id count
    as one; an item with a null id still matches but is not listed. Other columns are ignored. With
    an empty benchmark all documents are clean.
    """
    item_fingerprints = _fingerprint_benchmark(benchmark, window)
    threshold_counts = dict(item_fingerprints.groupBy("guarantee").count().collect())
    winnowed = _fingerprint_text(
        list(threshold_counts) or [window],
        window,
        _build_prefilter(item_fingerprints, sum(threshold_counts.values())),
    )
    rows = documents.select("doc_id", text_hash(), winnowed).select(
        *DOCUMENT_KEY, "winnowed.*"
    )
    rows = materialize_to_parquet(
        rows.withColumn("row", F.monotonically_increasing_id())
    )

    candidates = LookupTable(item_fingerprints, "guarantee", "fingerprint").join(
        rows.select("row", F.inline("prints"))
    )
    start = F.col("position") - _count_matching_words(
        "before", "item_before", backwards=True
    )
    end = F.col("position") + _count_matching_words("onward", "item_onward")
    span = F.struct(start.alias("first"), end.alias("end"))
    spans = with_computed_columns(candidates, span=span).filter(
        F.expr("span.end - span.first >= needed")
    )
    hit_positions = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span.first, span.end - 1)
    )
    matches = spans.groupBy("row").agg(
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    match_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    results = rows.join(matches, "row", "left").select(
        *DOCUMENT_KEY, "n_words", *match_columns
    )
    hit_count = F.size("hit_words").cast("long")
    is_contaminated = (hit_count > 0) & (hit_count * one_word_in >= F.col("n_words"))
    return results.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    results = find_contamination(documents, benchmark, **options)
    return exclude_documents(documents, results.filter("contaminated"))
