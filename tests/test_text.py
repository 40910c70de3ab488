"""Tests for text cleaning, stop word removal and lemmatization."""

import re

import pytest
from pyspark.sql import functions as F

from postmood.functions.arrays import count_terms
from postmood.functions.text import clean_text, hashtags, text_words, tokenize
from postmood.operators.words import build_lemma_table, stop_list
from postmood.plans.text import trace_preparation
from postmood.session import create_small_df
from postmood.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import assert_same_rows, evaluate, collect_tuples

CLEANING_CASES = {
    "one\xa0two": "one two",
    "see https://x.example/z\xa0next": "see next",
    "@josé_x hi": "hi",
    "awwww cute": "a cute",
    "a@b.example ok": "aexample ok",
    "Tea &amp; 2 cakes": "tea amp cakes",
    "well-known": "wellknown",
    "http only": "http only",
    "h2ttpkit stays": "httpkit stays",
    "@http://x.example left": "xexample left",
    "\u212aİt\x1fzero\u200bwidth": "kit zerowidth",
    "123 !!!": "",
    None: "",
}


def test_clean_text(spark):
    assert evaluate(spark, clean_text("text"), CLEANING_CASES) == list(
        CLEANING_CASES.values()
    )


def test_preprocessing_stages_match_python_reference(spark, odd_dir):
    stop_words = {
        "the",
        "a",
        "of",
        "not",
        "would",
        "wo",
        "it",
        "need",
        "u",
        "cat",
        "very",
    }
    lemmas = {
        "cats": "cat",
        "mice": "mic",
        "wolves": "wolf",
        "boxes": "box",
        "women": "woman",
    }
    lemmas |= {
        "cities": "city",
        "axes": "axis",
        "glasses": "glass",
        "us": "u",
        "needs": "need",
    }
    expected = []
    for post_id, *_, content in odd_tables.TABLES["raw_posts"]:
        stages = [(content or "").lower()]
        stages.append(re.sub(r"(http|www)\S+|@\w+", "", stages[-1]))
        stages.append("".join(c for c in stages[-1] if not c.isdecimal()))
        stages.append("".join(c for c in stages[-1] if "a" <= c <= "z" or c.isspace()))
        words = stages[-1].split()
        filtered_words = [word for word in words if word not in stop_words]
        terms = [lemmas.get(word, word) for word in filtered_words]
        expected.append(
            (post_id, *stages, *map(" ".join, (words, filtered_words, terms)))
        )
    assert_same_rows(trace_preparation(spark, odd_dir), expected)


def test_tokenize_splits_on_ascii_whitespace_only(spark):
    texts = ["A  b\tc\x0bd ", "x\xa0y", "", None]
    assert evaluate(spark, tokenize("text"), texts) == [
        ["a", "b", "c", "d"],
        ["x\xa0y"],
        [],
        [],
    ]


def test_hashtags(spark):
    texts = ["#Rain a#b ##c # #rain #é_1!", None]
    assert evaluate(spark, hashtags("text"), texts) == [["rain", "b", "c", "é_1"], []]


def test_count_terms(spark):
    term_counts = evaluate(spark, count_terms(tokenize("text")), ["b a b c b", ""])
    assert [[tuple(entry.values()) for entry in counts] for counts in term_counts] == [
        [("a", 1), ("b", 3), ("c", 1)],
        [],
    ]


def test_only_base_contractions_are_split_and_only_once(spark):
    entries = [
        (" WON'T ", "base"),
        ("he'd've", "base"),
        ("'s", "base"),
        ("news's", "extra"),
    ]
    stop_words_df = stop_list(create_small_df(spark, entries, SCHEMAS["stop_words"]))
    assert {word for (word,) in collect_tuples(stop_words_df)} == {
        "wo",
        "n't",
        "he'd",
        "'ve",
        "'s",
        "news's",
    }


@pytest.mark.parametrize(
    ("nouns", "word", "lemma"),
    [
        ([("ax", None), ("axe", None)], "axes", "ax"),
        ([("ax", None), ("axis", ["axes"])], "axes", "axis"),
        ([("bb", ["xyz"]), ("aa", ["xyz"])], "xyz", "aa"),
        ([("omen", None), ("oman", None)], "omen", "omen"),
        ([("data", None), ("datum", ["data"])], "data", "data"),
        ([("bu", None), ("bus", None)], "buses", "bus"),
    ],
)
def test_lemma_selection(spark, nouns, word, lemma):
    lemmas = dict(
        collect_tuples(
            build_lemma_table(create_small_df(spark, nouns, SCHEMAS["nouns"]))
        )
    )
    assert lemmas.get(word, word) == lemma


def test_lemma_matching_stop_word_is_retained(spark, preparer):
    posts_df = create_small_df(spark, [("Cat cats dog dog",)], "text string")
    assert preparer.terms(text_words(F.col("text")))(posts_df).first().terms == [
        "cat",
        "dog",
        "dog",
    ]
