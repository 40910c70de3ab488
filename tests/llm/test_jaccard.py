"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from postmood.llm import jaccard, prefixes, shared_grams
from postmood.llm.components import connected_components
from postmood.llm.staging import workspace
from postmood.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    assign_shuffled_ids,
    split,
)
from tests.support import assert_same_rows, collect_tuples


def shingles(text, width):
    words = split(text, lower=True)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_components(rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]
    roots = find_component_roots(sets, edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in sets.items()
    ]


@pytest.fixture(scope="module")
def rows():
    """Near-duplicate groups around the threshold, a chain of edits and a shared passage."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS * 2]
    for length, copies, max_edits in (
        (8, 30, 1),
        (60, 290, 3),
        (150, 40, 6),
        (3000, 4, 70),
    ):
        original = generate_text(rng, length)
        texts += [
            make_near_duplicate(rng, original, rng.randint(1, max_edits))
            for _ in range(copies)
        ]
    texts.append(generate_text(rng, 100))
    for _ in range(40):
        texts.append(make_near_duplicate(rng, texts[-1], 1))
    # A cluster with no hub: each variant omits different words, and only some pairs match.
    base_words = generate_text(rng, 90).split()
    texts += [
        " ".join(base_words[:i] + base_words[i + n :])
        for i in range(4, 84)
        for n in (1, 2, 3)
    ]
    passage = generate_text(rng, 80)
    texts += [
        f"{generate_text(rng, rng.randint(3, 16))} {passage.upper()}" for _ in range(60)
    ]
    return assign_shuffled_ids(rng, texts)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8)])
def test_components_match_brute_force(spark, rows, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "TILE_SETS", 50)
    monkeypatch.setattr(shared_grams, "TEXT_BYTES_PER_BUCKET", 100_000)
    actual_df = jaccard.similarity_components(documents(spark, rows), width, threshold)
    assert_same_rows(actual_df, expected_components(rows, width, threshold))


def test_finds_all_similar_pairs_of_distinct_sets(spark, rows):
    edges_df, members_df = jaccard.find_similar_pairs(documents(spark, rows), 4, 0.85)
    set_ids = {shingles(text, 4): doc_id for doc_id, text in sorted(rows, reverse=True)}
    assert_same_rows(
        edges_df,
        [
            (*sorted((set_ids[x], set_ids[y])), len(x & y) / len(x | y))
            for x, y in combinations(set_ids, 2)
            if meets_jaccard_threshold(x, y, 0.85)
        ],
    )
    expected_members = [
        (n, set_ids[shingles(text, 4)] if split(text) else n) for n, text in rows
    ]
    assert_same_rows(members_df.drop("n_shingles"), expected_members)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(17, 20), Fraction(1)])
def test_similar_sets_share_signature_for_any_token_frequencies(threshold):
    rng = np.random.default_rng(2)
    for _ in range(1500):
        n_shared = int(rng.choice([1, 2, 5, 17, 30, 64, 200]))
        n_unshared = int(n_shared / threshold) - n_shared
        tokens = rng.integers(0, 2**64, n_shared + n_unshared, np.uint64)
        counts = rng.choice(rng.choice([2, 20, 300, 5000, 10**7], 3), len(tokens))
        overlap_start = rng.integers(0, n_unshared + 1)
        left, right = slice(0, overlap_start + n_shared), slice(overlap_start, None)
        sizes = len(tokens[left]), len(tokens[right])
        x, y = (
            dict(zip(*prefixes.signatures(tokens[span], counts[span], size, threshold)))
            for span, size in zip((left, right), sizes)
        )
        assert any(
            x[key] >= sizes[1] and y[key] >= sizes[0] for key in x.keys() & y.keys()
        )


def test_frequent_token_combinations_yield_fewer_candidates_than_single_tokens():
    rng = np.random.default_rng(3)
    universe = rng.integers(0, 2**64, 4000, np.uint64)
    sets = [rng.choice(universe, 100, replace=False) for _ in range(300)]

    def count_candidates(frequency):
        keys = (
            prefixes.signatures(tokens, np.full(100, frequency), 100, Fraction(4, 5))
            for tokens in sets
        )
        return sum(
            n * (n - 1) for n in Counter(np.concatenate([k for k, _ in keys])).values()
        )

    assert count_candidates(2) > 4 * count_candidates(100) > 16 * count_candidates(1000)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_kept(spark):
    letters = "a b c d e f g h i j k l m n o p q r s t".split()
    original, at_threshold, below_threshold = (
        " ".join(part) for part in (letters, letters[:17], letters[4:])
    )
    rows = [
        (1, original),
        (1, original),
        (1, None),
        (2, at_threshold),
        (3, below_threshold),
        (None, original),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df, 1, 0.85)
    assert_same_rows(deduplicated_df, docs_df.filter("doc_id IS DISTINCT FROM 2"))


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(900, n) for n in range(800, 1000)] * 2]
    with workspace(spark, "test") as scratch:
        actual = collect_tuples(
            connected_components(
                create_small_df(spark, edges, "a long, b long"), scratch
            )
        )
    assert_same_rows(
        actual, [(n, 0) for n in range(1, 200)] + [(n, 800) for n in range(801, 1000)]
    )
