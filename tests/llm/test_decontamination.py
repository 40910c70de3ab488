"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from postmood.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from postmood.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def normalise_and_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_hits(rows, items, width=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = normalise_and_tokenize(text)
        for start in range(max(len(words) - width + 1, min(len(words), 1))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = normalise_and_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**7, 0], ids=["broadcast", "shuffled"]
)
def test_hits_match_brute_force_search(spark, max_broadcast_bytes):
    rng = random.Random(1)
    question = generate_text(rng, 40)
    other_text = generate_text(rng, 10, "bb")
    items = [
        (10, question),
        (9, question),
        (9, other_text),
        (9, other_text),
        (2, "Two-words"),
        (3, "É"),
    ]
    items += [(4, None), (5, "?!"), (None, "one"), (6, "loop " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        question.upper().replace(" ", " _ "),
        other_text.upper(),
        other_text * 2,
    ]
    texts += [
        f"{generate_text(rng, 9)}{make_near_duplicate(rng, question, n)} {generate_text(rng, 9)}"
        for n in range(9)
    ]
    texts += [" ".join(question.split()[:n]) for n in (9, 10)] + [
        generate_text(rng, 50_000) + question
    ]
    rows = [*enumerate(texts), (None, question), (0, other_text)]
    docs_df = documents(spark, rows + rows[-3:])
    result_df = find_contamination(
        docs_df, benchmark(spark, items), 10, max_broadcast_bytes
    )
    assert_same_rows(result_df.drop("key"), expected_hits(rows, items))
    plan = get_physical_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert ("SortMergeJoin" in plan) == (max_broadcast_bytes == 0)


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, "red green blue")])
    rows = [
        (1, "> Say: Red, GREEN blue! Then\nred green blue"),
        (1, "red  green"),
        (None, None),
    ]
    docs_df = documents(spark, rows + rows)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), documents(spark, rows[1:] * 2)
    )
    cleaned_rows = [(1, "> Say: Then\n"), *rows[1:]]
    assert_same_rows(
        cut_contaminated_spans(docs_df, benchmark_df),
        documents(spark, cleaned_rows * 2),
    )


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(result_df.drop("key"), [(1, 2, [], [])])
