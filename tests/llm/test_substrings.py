"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import pytest

from postmood.llm import shared_grams, substrings
from postmood.llm.substrings import build_unitigs, remove_repeated_passages
from postmood.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    assign_shuffled_ids,
    split,
)
from tests.support import assert_same_rows


def expected_cuts(rows, k):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = split(text)
        windows = [
            tuple(words[start : start + k]) for start in range(len(words) - k + 1)
        ]
        removed = {
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(k)
        }
        remaining_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), remaining_text.decode()))
        seen.update(windows)
    return results


@pytest.mark.parametrize(("k", "partitions"), [(1, 100), (13, 2)])
def test_removes_windows_seen_in_earlier_documents(spark, monkeypatch, k, partitions):
    monkeypatch.setattr(shared_grams, "MAX_PARTITIONS", partitions)
    monkeypatch.setattr(shared_grams, "TEXT_BYTES_PER_BUCKET", 600_000)
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    article = generate_text(rng, 700)
    book = generate_text(rng, 180_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        book,
        make_near_duplicate(rng, book, 9),
        passage * 3,
        passage.upper(),
    ]
    texts += [make_near_duplicate(rng, article, rng.randint(0, 20)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, 20)}{' '.join(passage.split()[:n])} end{n}"
        for n in range(10, 60)
    ]
    # A two-word vocabulary produces a highly branched graph with many cycles.
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(30)]
    rows = assign_shuffled_ids(rng, texts)
    actual_df = remove_repeated_passages(documents(spark, rows), k)
    assert_same_rows(actual_df.drop("removed"), expected_cuts(rows, k))


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b y b c"),
        (2, "q r s t u v"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), 2).select(
            "doc_id", "removed", "text"
        ),
        [
            *[(doc_id, [], "a b c") for doc_id in (None, 1, 1)],
            (2, [{"start": 1, "stop": 3}, {"start": 4, "stop": 6}], "x y"),
            (2, [], "q r s t u v"),
        ],
    )


def test_unitigs_split_at_walk_boundaries(spark):
    walks = [(7, 0, 0, 10), (7, 0, 0, 10), (7, 0, 4, 12), (7, 0, 20, 25)]
    unitigs_df = build_unitigs(
        create_small_df(
            spark, walks, "source_id long, section int, start int, stop int"
        )
    )
    assert_same_rows(
        unitigs_df.select("start", "stop", "n_walks"),
        [(0, 4, 2), (4, 10, 3), (10, 12, 1), (20, 25, 1)],
    )


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    monkeypatch.setattr(substrings, "window_hashes", lambda hashes, k: hashes * 0)
    rows = [(1, "a b c"), (2, "d e f"), (3, "a b x")]
    actual_df = remove_repeated_passages(documents(spark, rows), 2)
    assert_same_rows(actual_df.select("doc_id", "text"), [*rows[:2], (3, "x")])
