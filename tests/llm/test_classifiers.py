"""Test the language and toxicity classifiers using synthetic languages and toxic words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, create_df, physical_plan
from tillstream.llm.characters import CharacterNgrams
from tillstream.llm.language import fit_languages, identify_languages
from tillstream.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score

LANGUAGE_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tr"),
    "bb": ("ka", "lo", "mü", "zw"),
    "cc": ("ka", "ол", "ми"),
}
TOXIC_WORDS = ("grobnak", "zuxwit", "plarfing")
SAMPLES_SCHEMA = "lang string, text string"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def features(extractor: CharacterNgrams, texts: list[str]) -> list[Counter]:
    feature_counts = [Counter() for _ in texts]
    for feature_ids, offsets in extractor.of(
        pa.array([text.encode() for text in texts])
    ):
        for counts, start, end in zip(feature_counts, offsets, offsets[1:]):
            counts.update(
                id_ for id_ in feature_ids[start:end].tolist() if id_ < extractor.width
            )
    return feature_counts


def test_ngram_counts_are_correct_for_any_text_length_and_batch():
    extractor = CharacterNgrams((1, 3, 5), bits=40)
    texts = ["", "aB", generate_text(0, 30_000), "", "É\n x"]
    for text, actual in zip(texts, features(extractor, texts)):
        padded = " ".join(["", *text.lower().split(), ""])
        windows = [
            (start, size)
            for size in extractor.sizes
            for start in range(len(padded) - size + 1)
        ]
        expected = Counter(padded[start : start + size] for start, size in windows)
        assert sorted(actual.values()) == sorted(expected.values())
        assert actual == features(extractor, [text])[0]


def test_posterior_matches_multinomial_naive_bayes(spark):
    rows = [("aa", "a"), ("aa", "a"), ("bb", "b b"), (None, "b"), ("cc", None)]
    profiles = fit_languages(
        create_df(spark, rows, SAMPLES_SCHEMA), CharacterNgrams((1,), 8), smoothing=1
    )
    joint_aa = 2 / 3 * (5 / 262) ** 2 * (3 / 262)
    joint_bb = 1 / 3 * (4 / 261) ** 2 * (1 / 261)
    (prediction,) = identify_languages(documents(spark, [(1, "A")]), profiles).collect()
    assert prediction.lang_pred == "aa" and math.isclose(
        prediction.score, joint_aa / (joint_aa + joint_bb), rel_tol=1e-5
    )


def test_identifies_language_of_unseen_texts_and_handles_edge_cases(crowded):
    samples = [
        (lang, generate_text(n, 20, LANGUAGE_SYLLABLES[lang]))
        for n in range(60)
        for lang in LANGUAGE_SYLLABLES
    ]
    profiles = fit_languages(
        create_df(crowded, samples[:90], SAMPLES_SCHEMA), max_languages=3
    )
    misleading_prefix_text = f"{generate_text(0, 500, LANGUAGE_SYLLABLES['aa'])} {generate_text(0, 40_000, LANGUAGE_SYLLABLES['bb'])}"
    holdout = [
        *samples[90:],
        ("bb", misleading_prefix_text),
        ("und", None),
        ("und", ""),
        ("und", "1 ?"),
    ]
    holdout_docs = documents(crowded, list(enumerate(text for _, text in holdout)))
    predictions = identify_languages(holdout_docs, profiles)
    assert_same_rows(predictions.drop("score"), enumerate(lang for lang, _ in holdout))
    assert "Exchange" not in physical_plan(predictions)
    edge_case_predictions = identify_languages(
        documents(crowded, EDGE_CASE_ROWS), profiles
    )
    assert edge_case_predictions.filter(F.col("score").between(0, 1)).count() == len(
        EDGE_CASE_ROWS
    )


def test_language_classifier_handles_no_samples_ties_and_too_many_languages(spark):
    def fit_and_predict(samples, **options):
        profiles = fit_languages(create_df(spark, samples, SAMPLES_SCHEMA), **options)
        assert identify_languages(documents(spark, []), profiles).isEmpty()
        return tuple(identify_languages(documents(spark, [(1, "a")]), profiles).first())

    assert fit_and_predict([]) == (1, "und", 0.0)
    assert fit_and_predict([("bb", "a"), ("aa", "a")]) == (1, "aa", 0.5)
    with pytest.raises(ValueError, match="more than 1"):
        fit_and_predict([("bb", "a"), ("aa", "a")], max_languages=1)


def generate_comments(count: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth text contains toxic words."""
    rng, rows = random.Random(count), []
    for doc_id in range(100, 100 + count):
        words = generate_text(rng.random(), rng.randint(10, 150)).split()
        words += rng.choices(TOXIC_WORDS, k=(2 + len(words) // 50) * (doc_id % 5 == 0))
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


def test_toxicity_filter_generalizes_to_unseen_texts(crowded):
    rows = generate_comments(600)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows[:400]]
    labels += [(100, 0), (101, None), (None, 1), (0, 0), (10**9, 1)]
    docs = documents(crowded, rows + EDGE_CASE_ROWS)
    model = fit_toxicity(
        docs,
        create_df(crowded, labels, LABELS_SCHEMA),
        max_examples=300,
        max_features=256,
    )
    assert len(model.features) <= 256 and np.isfinite(model.weights).all()

    toxic_suffix_text = (
        f"{generate_text(5, 30_000)} {' '.join(TOXIC_WORDS * 300).upper()}"
    )
    holdout_docs = documents(
        crowded, [*rows[400:], (5000, toxic_suffix_text), *EDGE_CASE_ROWS]
    )
    filtered = drop_toxic(holdout_docs, model)
    assert filtered.columns == holdout_docs.columns and "Exchange" not in physical_plan(
        filtered
    )
    clean_rows = [row for row in rows[400:] if row[0] % 5]
    assert_same_rows(filtered, documents(crowded, clean_rows + EDGE_CASE_ROWS))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0), ([(2, 0), (3, 1)], 0.5)],
)
def test_degenerate_training_data_yields_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, None), (3, "")])
    model = fit_toxicity(
        docs, create_df(spark, labels, LABELS_SCHEMA), CharacterNgrams((4,), 10)
    )
    assert_same_rows(docs.select(toxicity_score(model)), [(score,)] * 3)
    assert drop_toxic(documents(spark, []), model).isEmpty()
