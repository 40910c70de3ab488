"""Tests for URL parsing, rule matching, hostname segmentation and naive Bayes classification."""

import random
from itertools import pairwise, product
from math import log, prod

import pytest
from pyspark.sql import functions as F

from postmood.llm.host_words import Segmenter, fit_segmenter
from postmood.llm.queries import URL_RULES
from postmood.llm.url_filter import (
    Rule,
    fit_url_classifier,
    has_suspect_host,
    classify_urls,
    tokenize_urls,
)
from postmood.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://A.Éx.COM/En/?x#y", "a.Éx.com", "/En/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com/en/1#top", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("a/b?c://net/fr/\nx://y", "net", "/fr/\nx://y", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("x://" + "a" * 20_000, "a" * 20_000, "", None, "allow"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )


def test_parses_urls_and_applies_rules(spark):
    urls_df = tokenize_urls(
        pages(spark, [(None, case[0]) for case in CASES * 2]), Segmenter({"a": 1})
    )
    classified_df = classify_urls(
        urls_df, URL_RULES, fit_url_classifier(urls_df, has_suspect_host())
    )
    actual_df = classified_df.select("host", "path", "rule", "verdict")
    assert_same_rows(actual_df, [case[1:] for case in CASES * 2])


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    urls_df = tokenize_urls(pages(spark, [(1, "x://a.b/c/")]), Segmenter({}))
    rules = (
        Rule("allow", "a.b", "/"),
        Rule("block", "b", "/c/"),
        Rule("allow", "b", "/c/"),
    )
    classified_df = classify_urls(
        urls_df, rules, fit_url_classifier(urls_df, F.lit(False))
    )
    assert_same_rows(classified_df.select("rule", "verdict"), [("b/c/", "block")])


def test_segmenter_returns_most_probable_split():
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abc", k=1 + n % 4)): rng.randint(1, 900) for n in range(25)
    }
    segmenter = Segmenter(counts)
    total = sum(counts.values()) + 2

    def log_probability(words):
        return sum(log(counts.get(word, 10.0 ** -len(word)) / total) for word in words)

    for _ in range(60):
        name = "".join(rng.choices("abcx", (3, 3, 3, 1), k=9))
        splits = (
            [
                name[a:b]
                for a, b in pairwise(
                    [0, *(n for n in range(1, 9) if is_boundary[n - 1]), 9]
                )
            ]
            for is_boundary in product((False, True), repeat=8)
        )
        actual = segmenter.split(name)
        assert "".join(actual) == name
        assert log_probability(actual) == pytest.approx(
            max(map(log_probability, splits))
        )


def test_blocks_unseen_hosts_using_words_cooccurring_with_suspect_words(spark):
    texts_df = create_small_df(
        spark, [("Free bonus, garden NEWS: daily win.",), (None,)], "text string"
    )
    segmenter = fit_segmenter(texts_df, F.col("text"), ["casino"])
    hosts = ["freecasinobonus.test/win"] * 3 + ["dailygardennews.test/free"] * 7
    training_df = tokenize_urls(
        pages(spark, [(1, f"http://{host}") for host in hosts]), segmenter
    )
    unseen_rows = [(1, "http://bonusqqqfree.test/"), (2, "http://gardennews.test/")]
    classifier = fit_url_classifier(training_df, has_suspect_host())
    classified_df = classify_urls(
        tokenize_urls(pages(spark, unseen_rows), segmenter), [], classifier
    )
    spam, benign = sorted(classified_df.collect())
    assert spam.host_words == ["bonus", "qqq", "free", "test"]
    assert (spam.verdict, benign.verdict) == ("block", "allow")
    block_score = 0.3 * (3.1 / 15.9) ** 3
    allow_score = 0.7 * prod(count / 35.9 for count in (0.1, 0.1, 7.1))
    assert spam.block_probability == pytest.approx(
        block_score / (block_score + allow_score)
    )
