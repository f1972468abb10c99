"""Brute-force reference implementations of the operators over lists of (doc_id, text)."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def split_alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(tokens, size):
    """Return all n-grams of `size` tokens; a shorter, non-empty input yields a single n-gram."""
    count = max(len(tokens) - size + 1, bool(tokens))
    return [tuple(tokens[start : start + size]) for start in range(count)]


def jaccard_components(rows, shingle_size=5, threshold=Fraction(4, 5)):
    """Return (doc_id, n_shingles, component_id) rows using an all-pairs comparison."""
    shingle_sets = [
        set(ngrams(split_on_whitespace(text), shingle_size)) for _, text in rows
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def contamination(rows, benchmark_items, window_size=13):
    """Return (doc_id, n_words, hit_words, item_ids, contaminated) rows by exhaustive search."""
    item_ids_by_window = {}
    for item_id, text in benchmark_items:
        for window in ngrams(split_alphanumeric(text), window_size):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    result = []
    for doc_id, text in rows:
        tokens = split_alphanumeric(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := item_ids_by_window.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        result.append(
            (
                doc_id,
                len(tokens),
                sorted(hit_positions),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return result


def add_one_scores(rows, training_rows):
    """Return (doc_id, n_tokens, n_known, base_score) from exact counts with add-one smoothing."""
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_on_whitespace(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    result = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        result.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return result
