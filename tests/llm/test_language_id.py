"""Tests for language identification: held-out accuracy, features, training and calibration."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from postmood.llm import language_id
from postmood.llm.ftrl import (
    FtrlSettings,
    FtrlLearner,
    SparseRows,
    fit_temperature,
    softmax,
)
from postmood.llm.language_id import (
    IdentifierSettings,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, collect_tuples

SETTINGS = IdentifierSettings(sample_per_language=150)


def labelled(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), (6, 3, 1), k=count)
    return [
        (n, generate_text(rng, rng.randint(2, 40), lang), lang)
        for n, lang in enumerate(languages)
    ]


TRAINING_ROWS = labelled(1, 600) + [
    (None, None, "zz"),
    (1, "42", "zz"),
    (1, "ka lo", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_identifier(documents(spark, TRAINING_ROWS), SETTINGS)


def test_identifies_language_of_held_out_texts(spark, model):
    rows = labelled(2, 300)
    predictions = sorted(
        collect_tuples(
            identify_languages(documents(spark, [row[:2] for row in rows]), model)
        )
    )
    assert model.languages == tuple(SYLLABLES)
    assert (
        fmean(row[2] == pred[1] for row, pred in zip(rows, predictions, strict=True))
        >= 0.99
    )
    assert 0.97 <= fmean(score for *_, score in predictions) <= 1


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(3)
    long_text = generate_text(rng, 300) + generate_text(rng, 100_000, "cc")
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    predictions = identify_languages(documents(spark, rows), model).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert_same_rows(undetermined, [(n, 0.0) for n in (0, 1, 2, 7)])
    assert [row.lang_pred for row in predictions if row.doc_id is None] == ["cc", "cc"]


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    refitted = fit_language_identifier(
        documents(spark, TRAINING_ROWS[::-1], partitions=5), SETTINGS
    )
    assert (
        np.array_equal(refitted.weights, model.weights)
        and refitted.temperature == model.temperature
    )


def test_handles_single_language_and_unlabelled_training_data(spark):
    for lang, expected in (("aa", ("aa", 1.0)), (None, ("und", 0.0))):
        docs_df = documents(spark, [(1, "ka", lang)])
        assert collect_tuples(
            identify_languages(docs_df, fit_language_identifier(docs_df))
        ) == [(1, *expected)]


def test_features_count_character_ngrams_per_text():
    texts = ["Abab é", "", "🙂🙂", "b"]
    rows = language_id._ngram_counts(pa.array(texts))
    for n, text in enumerate(texts):
        padded = f" {text.lower()}  "
        ngrams = Counter(
            padded[i : i + k] for i in range(len(text) + 1) for k in (1, 2, 3)
        )
        assert sorted(rows.between(n, n + 1).values) == sorted(ngrams.values())
        single_row = language_id._ngram_counts(pa.array([text]))
        assert np.array_equal(rows.between(n, n + 1).features, single_row.features)


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(4)
    learner = FtrlLearner(1003, 3, FtrlSettings(l1=1.5))
    for _ in range(300):
        labels = rng.integers(0, 3, 4)
        features = np.column_stack([labels, rng.integers(3, 1003, 4)]).ravel()
        learner.learn(SparseRows(np.arange(0, 9, 2), features, np.ones(8)), labels)
    weights = learner.weights()
    assert list(weights[:3].argmax(1)) == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 1.5, (5000, 4))
    labels = np.array(
        [rng.choice(4, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
