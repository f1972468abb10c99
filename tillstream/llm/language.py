"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import list_sums, iter_slices, struct_array
from tillstream.llm.characters import CharacterNgrams
from tillstream.llm.documents import map_texts, scan_texts

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log priors and feature log probabilities."""

    grams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    documents: DataFrame,
    grams: CharacterNgrams = CharacterNgrams(sizes=(1, 2, 3, 4), bits=17),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageProfiles:
    """Fit language profiles from `text` n-gram counts per `lang`, skipping rows with either null.

    Counts are pre-aggregated per task, so a dominant language does not skew the shuffle. The matrix
    takes 4 bytes per language and feature regardless of corpus size. To keep it small enough to
    broadcast, more than `max_languages` languages raise a ValueError.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = list(doc_counts)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(grams.width + 1, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    for features, _ in grams.of(texts):
                        np.add.at(totals[lang.as_py()], features, 1)
        for lang, counts in totals.items():
            nonzero = np.flatnonzero(counts[:-1])
            flat_indices = languages.index(lang) * grams.width + nonzero
            yield pa.record_batch({"cell": flat_indices, "count": counts[nonzero]})

    cell_counts = (
        scan_texts(labelled, count_features, "cell bigint, count bigint", "lang")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), grams.width), float(smoothing))
    counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageProfiles(grams, languages, np.log(priors), log_probabilities)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and its posterior probability `score`.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if `profiles`
    has no languages. Ties are broken alphabetically. Every row is scored from its text alone,
    without a shuffle.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not profiles.languages:
        return documents.select("doc_id", F.inline(F.array(undetermined)))

    grams = profiles.grams
    languages = profiles.languages
    log_priors = profiles.log_priors
    padded_weights = np.pad(profiles.log_probabilities, [(0, 0), (0, 1)])
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(padded_weights)

    def classify(texts: pa.Array) -> pa.Array:
        scores = np.tile(log_priors[:, None], len(texts))
        for features, offsets in grams.of(texts):
            for score, weights in zip(scores, broadcast_weights.value):
                score += list_sums(weights.take(features), offsets, np.float64)
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        predicted = pa.array(languages).take(scores.argmax(axis=0))
        return struct_array(lang_pred=predicted, score=posterior)

    prediction = map_texts(classify, "lang_pred string, score double")
    prediction = F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(
        undetermined
    )
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )
