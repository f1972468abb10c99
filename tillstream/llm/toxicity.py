"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

This is NB-SVM (Wang and Manning, 2012) with a logistic loss, so that scores are probabilities. An
n-gram's *density* (length-normalized count) is multiplied by its log-count ratio between toxic and
clean texts. Regularization is therefore weak where naive Bayes is confident and strong elsewhere.
Length normalization prevents long texts from scoring as toxic because of chance matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.characters import CharacterNgrams
from tillstream.llm.documents import map_texts, scan_texts

# Density is occurrences per 1000 bytes, smoothed by adding 500 bytes to the text length.
_PER_BYTES, _ADDED_BYTES = 1000, 500
_MAX_DENSITY = 3

# Densities are summed as fixed-point integers so that results do not depend on task order.
_DENSITY_UNITS = 2**16

# Densities are quantized to these levels for training.
_DENSITY_STEPS = _MAX_DENSITY * np.linspace(0, 1, 256) ** 2

_SWEEPS = 60
_FULL_SWEEP_EVERY = 20


@dataclass(frozen=True)
class ToxicityModel:
    """The selected `features` of `grams`, with weights premultiplied by their log-count ratios."""

    grams: CharacterNgrams
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _DensityVectorizer:
    """Computes densities for all or selected features. The feature mask is built on first use."""

    def __init__(
        self, ngrams: CharacterNgrams, selected_features: np.ndarray | None = None
    ):
        self._grams = ngrams
        self._chosen = selected_features
        self._is_wanted = None

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero densities in COO format: text indices, feature indices and values."""
        width = self._grams.width
        if self._is_wanted is None:
            self._is_wanted = np.zeros(width + 1, bool)
            self._is_wanted[slice(width) if self._chosen is None else self._chosen] = (
                True
            )
        pairs = [np.empty(0, np.int64)]
        for features, offsets in self._grams.of(texts):
            idx = np.flatnonzero(self._is_wanted.take(features))
            pairs.append(
                arrays.parent_indices(idx.searchsorted(offsets)) * width + features[idx]
            )
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        rows = pairs >> self._grams.bits
        features = pairs & width - 1
        scales = _PER_BYTES / (np.diff(arrays.flat(texts)[1]) + _ADDED_BYTES)
        return rows, features, np.minimum(counts * scales[rows], _MAX_DENSITY)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def _class_totals(examples: DataFrame, ngrams: CharacterNgrams) -> DataFrame:
    """Sum the densities of each `feature` separately over `clean` and `toxic` texts."""
    vectorizer = _DensityVectorizer(ngrams)

    def sum_densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, ngrams.width), np.int64)
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for label in (0, 1):
                for texts in arrays.iter_slices(
                    batch["text"].filter(is_toxic == label)
                ):
                    _, features, densities = vectorizer.measure(texts)
                    np.add.at(
                        totals[label],
                        features,
                        (densities * _DENSITY_UNITS).astype(int),
                    )
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "clean": totals[0, seen], "toxic": totals[1, seen]}
        )

    return (
        scan_texts(
            examples,
            sum_densities,
            "feature bigint, clean bigint, toxic bigint",
            "toxic",
        )
        .groupBy("feature")
        .agg(
            *(
                (F.sum(label) / _DENSITY_UNITS).alias(label)
                for label in ("clean", "toxic")
            )
        )
    )


def _select_features(
    totals: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by chi-squared score, along with their log-count ratios."""
    table = totals.toArrow().sort_by("feature")
    features, clean, toxic = (column.to_numpy() for column in table.columns)
    chi_squared = (toxic * clean.sum() - clean * toxic.sum()) ** 2 / (clean + toxic + 1)
    top_indices = np.sort(np.argsort(-chi_squared, kind="stable")[:max_features])
    ratios = np.log((toxic + 1) / (toxic + 1).sum()) - np.log(
        (clean + 1) / (clean + 1).sum()
    )
    return features[top_indices], ratios[top_indices]


def _fit_weights(
    quantized: np.ndarray, labels: np.ndarray, ratios: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression by coordinate descent.

    `quantized` holds the quantized densities, with one row per feature.
    """
    intercept = np.log(labels.mean() / (1 - labels.mean()))
    margins = np.full(len(labels), intercept)
    weights = np.zeros(len(ratios))
    order = np.argsort(-np.abs(ratios), kind="stable")
    for sweep in range(_SWEEPS):
        for feature in order[(weights[order] != 0) | (sweep % _FULL_SWEEP_EVERY == 0)]:
            rows = np.flatnonzero(quantized[feature] > 0)
            values = _DENSITY_STEPS.take(quantized[feature, rows]) * ratios[feature]
            weight = weights[feature]
            scores = _sigmoid(margins[rows])
            gradient = (values * (scores - labels[rows])).sum() + l2 * weight
            hessian = (values**2 * scores * (1 - scores)).sum() + l2
            new_weight = weight - gradient / hessian
            new_weight = np.sign(new_weight) * max(abs(new_weight) - l1 / hessian, 0)
            # Clip the Newton step, since it is only accurate for small changes in the margins.
            max_step = 1 / max(abs(ratios[feature]), 1)
            weights[feature] = min(
                max(new_weight, weight - max_step), weight + max_step
            )
            margins[rows] += values * (weights[feature] - weight)
        scores = _sigmoid(margins)
        delta = np.clip(
            (labels - scores).sum() / ((scores * (1 - scores)).sum() + 1), -1, 1
        )
        margins = margins + delta
        intercept = intercept + delta
    return weights, float(intercept)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(sizes=(4, 5, 6), bits=22),
    max_examples: int = 30_000,
    max_features: int = 1024,
    l1: float = 0.1,
    l2: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity classifier on the documents labelled in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled ids are sampled by hash. N-grams are counted without shuffling
    the texts. The weights are then fitted in memory with `l1` and `l2` regularization, using one
    byte per example for each of the `max_features` most discriminative n-grams.

    Label rows containing nulls are ignored, and an id with multiple labels is toxic if any of them
    is. Unless both classes are present, the model returns a constant score: 1 if there were only
    toxic examples, otherwise 0.
    """
    examples = _sample_training_examples(documents, labels, max_examples)
    features, ratios = _select_features(_class_totals(examples, ngrams), max_features)
    vectorizer = _DensityVectorizer(ngrams, features)

    def quantize_densities(texts: pa.Array) -> pa.Array:
        rows, feature_ids, densities = vectorizer.measure(texts)
        quantized = np.zeros((len(texts), len(features)), np.uint8)
        quantized[rows, features.searchsorted(feature_ids)] = (
            _DENSITY_STEPS.searchsorted(densities)
        )
        return pa.array(map(bytes, quantized), pa.binary())

    # Deduplicate by id so that `max_examples` holds even when many documents share an id.
    table = (
        examples.select(
            "doc_id", "toxic", map_texts(quantize_densities, "binary").alias("steps")
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("steps").alias("steps"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = table["toxic"].to_numpy()
    if not is_toxic.any() or is_toxic.all():
        return ToxicityModel(
            ngrams, features[:0], ratios[:0], np.inf if is_toxic.any() else -np.inf
        )
    quantized = arrays.flat(table["steps"].combine_chunks())[0].reshape(
        len(table), len(features)
    )
    weights, intercept = _fit_weights(
        quantized.T.copy(), is_toxic.astype(float), ratios, l1, l2
    )
    is_nonzero = weights != 0
    return ToxicityModel(
        ngrams, features[is_nonzero], (weights * ratios)[is_nonzero], intercept
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is toxic. Null or empty texts use only the intercept."""
    vectorizer = _DensityVectorizer(model.grams, model.features)

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, features, densities = vectorizer.measure(texts)
        terms = densities * model.weights[model.features.searchsorted(features)]
        return pa.array(
            _sigmoid(np.bincount(rows, terms, len(texts)) + model.intercept)
        )

    return map_texts(score_batch, "double", text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. No shuffle is required."""
    return documents.filter(toxicity_score(model) < threshold)
