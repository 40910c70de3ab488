"""Tests for the GRU language model and corpus counts against reference implementations."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from postmood.llm import gru
from postmood.llm.gru import END, Network, NetworkShape
from postmood.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from postmood.llm.word_counts import top_words
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text, split
from tests.support import assert_same_rows, collect_tuples

# Keep the vocabulary small so most words share a symbol and get their count from the join.
SETTINGS = ModelSettings(words=60, endings=64, shipped_words=200)


def expected_base_scores(training_rows, rows):
    counts = Counter(
        token for _, text in training_rows for token in [*split(text, True), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split(text, True), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            log10((c + 1) / total) for c in freqs
        )


@pytest.fixture
def network():
    shape = NetworkShape(symbols=12, hidden=3)
    return Network(
        shape, np.random.default_rng(1).normal(0, 0.7, len(Network(shape).weights))
    )


def compute_reference_score(network, symbols):
    state, total = np.zeros(network.shape.hidden), 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        x = network.embedding[previous] @ network.from_input + network.gate_bias[:, 0]
        h = state @ network.from_state
        update, reset = 1 / (1 + np.exp(-x[:2] - h[:2]))
        state = update * state + (1 - update) * np.tanh(x[2] + reset * h[2])
        class_id, member_id = divmod(symbol, network.shape.class_size)
        class_scores = np.exp(state @ network.to_class + network.class_bias)
        member_scores = np.exp(
            state @ network.to_member[class_id] + network.member_bias[class_id]
        )
        total += np.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
    return total


def test_hidden_state_carries_across_windows_within_each_document(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    sequences = [[*rng.integers(1, 12, length), END] for length in (5, 0, 90, 5, 31)]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    assert actual == pytest.approx(
        [compute_reference_score(network, seq) for seq in sequences]
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    window = (*rng.integers(0, 12, (2, 9, 4)), rng.normal(0, 0.5, (4, 3)))
    assert END in window[0]
    steps = 1e-6 * np.eye(len(network.weights))

    def compute_loss(step):
        return Network(network.shape, network.weights + step).backpropagate(*window)[0]

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6 for step in steps
    ]
    assert network.backpropagate(*window)[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def corpus(seed, count):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, 150, rng.choice(list(SYLLABLES)))) for n in range(count)
    ]


TRAINING_ROWS = corpus(4, 900) + [(None, text) for text in EDGE_CASE_TEXTS * 2]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS), SETTINGS)


def test_counts_and_base_scores_are_exact(spark, model):
    long_text = generate_text(random.Random(6), 30_000)
    rows = [*corpus(5, 20), *TRAINING_ROWS[-30:], (1, "never seen"), (2, long_text)]
    scored_rows = collect_tuples(score_documents(documents(spark, rows), model))
    assert_same_rows(
        [row[:4] for row in scored_rows], expected_base_scores(TRAINING_ROWS, rows)
    )
    assert model.n_tokens == sum(len(split(text)) + 1 for _, text in TRAINING_ROWS)
    assert all(-np.inf < row[4] < 0 for row in scored_rows)


def test_model_uses_context_to_outperform_unigram_baseline(spark, model):
    rows = corpus(7, 60)
    words = " ".join(text for _, text in rows).split()
    random.Random(8).shuffle(words)
    shuffled_rows = [(-1, " ".join(words[n::60])) for n in range(60)]
    scored_df = score_documents(documents(spark, rows + shuffled_rows), model)
    gain_df = scored_df.selectExpr(
        "doc_id < 0 jumbled", "(score - base_score) / n_tokens gain"
    )
    gains = dict(collect_tuples(gain_df.groupBy("jumbled").avg("gain")))
    assert gains[False] > 0.25 > 0 > gains[True]


def test_top_words_ranks_by_count_and_breaks_ties_by_word(model):
    ranked = sorted(
        collect_tuples(model.word_counts), key=lambda row: (-row[1], row[0])
    )
    for size in (1, 300, len(ranked) + 1):
        assert collect_tuples(top_words(model.word_counts, size)) == ranked[:size]


def test_model_trained_on_empty_input_scores_documents(spark):
    model = train_language_model(documents(spark, []), SETTINGS)
    [row] = collect_tuples(score_documents(documents(spark, [(1, "a b")]), model))
    assert row == (1, 3, 0, 0.0, pytest.approx(3 * log10(1 / 65)))
