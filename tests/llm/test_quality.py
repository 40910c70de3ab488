"""Tests for text quality metrics and robust covariance estimation with injected outliers."""

import random
from collections import Counter

import numpy as np
import pytest

from postmood.llm.quality import drop_low_quality, evaluate_quality
from postmood.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    squared_distance,
)
from postmood.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split
from tests.support import assert_same_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(doc_id, text):
    words, text = split(text), text or ""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    lines = [line for line in text.split("\n") if split(line)]
    return (
        doc_id,
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_base_metrics_and_rules_match_reference(spark):
    rng = random.Random(1)
    unique = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a#\n \n \na#\na# \na#",
        "a b",
        "c a b c",
        generate_text(rng, 200_000, "cc"),
    ]
    texts += [
        " ".join(words) for words in (unique, unique[1:], unique[:45] + unique[:15])
    ]
    texts += [
        " ".join(unique[:44] + unique[:15]),
        " ".join(rng.choices("abcdef", k=90)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "other")]
    quality_df = evaluate_quality(documents(spark, rows))
    expected = [expected_base_metrics(*row) for row in rows]
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_detects_outliers_per_source(spark):
    rng = random.Random(2)

    def make_rows(count, source, transform=str):
        return [
            (transform(generate_text(rng, rng.randint(60, 300))), "aa", source)
            for _ in range(count)
        ]

    def format_as_table(text):
        return text.replace(" ", "| ")

    inliers = (
        make_rows(150, "news")
        + make_rows(40, "tables", format_as_table)
        + make_rows(40, None)
        + make_rows(3, "tiny")
    )
    outliers = (
        make_rows(15, "news", format_as_table)
        + make_rows(15, "news", str.upper)
        + make_rows(2, "tiny", str.upper)
    )
    rows = [
        (n % 100 or None, *row)
        for n, row in enumerate(inliers + outliers + [(None,), ("short",)])
    ]
    assert_same_rows(
        drop_low_quality(documents(spark, rows)), documents(spark, rows[: len(inliers)])
    )


def test_estimates_are_robust_to_20_percent_multivariate_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([5, -2], covariance, 4000)
    outliers = rng.normal([7, -4], 0.5, (1000, 2))
    rows = [("mixed", vector.tolist()) for vector in (*inliers, *outliers)]
    rows += [("constant", [1.0, 1.0])] * 50 + [("single", [0.0, 0.0])]
    vectors_df = create_small_df(spark, rows, "group string, vector array<double>")
    estimates_df = fit_estimates(vectors_df, [0.01, 0.01])

    mixed_estimate = estimates_df.filter("group = 'mixed'").first()
    whitening = np.reshape(mixed_estimate.whitening, (2, 2))
    fitted_covariance = np.linalg.inv(whitening.T @ whitening)
    assert mixed_estimate.centre == pytest.approx([5, -2], abs=0.1)
    assert fitted_covariance / fitted_covariance[0, 0] == pytest.approx(
        covariance, abs=0.05
    )
    is_outlier = squared_distance(2) > chi_square_quantile(0.999, 2)
    assert (
        990 <= vectors_df.join(estimates_df, "group").filter(is_outlier).count() <= 1010
    )
