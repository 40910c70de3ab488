"""Tests for lexicon scoring against hand-computed sums and a Python reference implementation."""

import math
import time

import pytest

from postmood.functions.phrase_rules import DAMPENER_PHRASES, IDIOMS
from postmood.functions.text import clean_text, text_words
from postmood.functions.valence import sentiment_category
from postmood.operators.sentiment import Lexicon
from postmood.plans.sentiment import score_sentiment_full_rules, score_with_own_phrases
from postmood.session import create_small_df
from postmood.sources.resources import load_lexicon
from postmood.sources.tables import SCHEMAS, read_table
from postmood.sources.word_files import build_english_modifiers
from tests import odd_tables
from tests.support import assert_same_rows, collect_tuples

WORD_RULE_SUMS = {
    "": 0,
    "NICE!!!": 1.9,
    "very nice": 1.9 + 0.293,
    "very much awful": -2.9 - 0.293 * 0.95,
    "very much too awful": -2.9 - 0.293 * 0.9,
    "very much too far awful": -2.9,
    "not tidy": 1.7 * -0.74,
    "very not tidy": 1.7 * -0.74 - 0.293 * 0.95,
    "no awful": -1.2 - 2.9,
    "nice but awful but tidy": 0.5 * 1.9 + 1.5 * (-2.9 + 1.7),
    "nice yet awful but tidy": 0.5 * 1.9 + 1.2 * (-2.9 + 1.7),
    "it was this awful": -2.9 * 1.25,
    "was this awful": -2.9,
    "not nice and then some nice": 1.9 * -0.74 + 1.9,
}

FULL_RULE_SUMS = {
    "very nice": 1.9 + 0.293,
    "not a b c nice": 1.9 * -0.74,
    "never so nice": (1.9 + 0.293) * 1.5,
    "never so much nice": (1.9 + 0.293 * 0.95) * 1.25,
    "least nice": 1.9 * -0.74,
    "at least nice": 1.9,
    "kind": 2.4,
    "kind of": 0,
    "it is sort of nice": 1.9 - 0.293,
    "it was the bomb": 3,
    "the bomb": -2.2,
    "it was one kiss of death": -1.5 - 1.5,
    "fairly nice": 1.9,
    "not nice and then some nice": 2 * 1.9 * -0.74,
    "nice but nice": 1.9 * (0.5 + 1.5),
}


def normalize_score(valence_sum):
    return round(valence_sum / math.sqrt(valence_sum * valence_sum + 15), 4)


@pytest.mark.parametrize(
    ("full_rules", "sums"), [(False, WORD_RULE_SUMS), (True, FULL_RULE_SUMS)]
)
def test_scores_match_hand_computed_sums(spark, odd_dir, full_rules, sums):
    score = load_lexicon(spark, odd_dir, full_rules).score(text_words("text"))
    scored_df = score(create_small_df(spark, [(text,) for text in sums], "text string"))
    assert dict(collect_tuples(scored_df.drop("category"))) == {
        text: normalize_score(s) for text, s in sums.items()
    }


def test_full_rules_reproduce_existing_corpus_scores(spark):
    # Synthetic posts, each with the score existing corpora store for that combination of rules.
    expected_scores = {
        "we love the harbour": 0.6369,
        "the soup was very good": 0.4927,
        "a really long war": -0.6344,
        "they did not help": -0.3089,
        "say no to war": -0.7269,
        "we hope against fear but it is very terrible": -0.7175,
        "we shall win and end this war": -0.2083,
        "this war will stop the support": -0.6249,
        "WAR!!!": -0.5994,
        "STRONG!": 0.4767,
    }
    valences = {
        "love": 3.2,
        "good": 1.9,
        "war": -2.9,
        "help": 1.7,
        "no": -1.2,
        "hope": 2.2,
    }
    valences |= {"fear": -2.1, "terrible": -2.4, "win": 2.8, "stop": -1.7}
    valences |= {"support": 1.5, "strong": 2.1}
    rows = [(0, *entry) for entry in valences.items()]
    lexicon_df = create_small_df(spark, rows, SCHEMAS["valence_lexicon"])
    score = Lexicon(lexicon_df, build_english_modifiers(spark), full_rules=True).score(
        text_words("text")
    )
    scored_df = score(
        create_small_df(spark, [(text,) for text in expected_scores], "text string")
    )
    assert dict(collect_tuples(scored_df.drop("category"))) == expected_scores


def test_full_rules_run_in_linear_time_on_long_post(spark, odd_dir):
    score = load_lexicon(spark, odd_dir, full_rules=True).score(text_words("text"))
    post_df = create_small_df(
        spark, [("ban " * 100_000 + "nice " * 100_000,)], "text string"
    )
    start_time = time.monotonic()
    assert score(post_df).first().sentiment == 1
    # Searching for each word's first occurrence would take minutes.
    assert time.monotonic() - start_time < 20


def test_positive_and_negative_thresholds_are_inclusive(spark):
    scores_df = create_small_df(
        spark, [(-0.5,), (-0.4999,), (0.4999,), (0.5,), (None,)], "score double"
    )
    categories = [
        name
        for (name,) in collect_tuples(
            scores_df.select(sentiment_category(scores_df.score))
        )
    ]
    assert categories == ["Negative", "Neutral", "Neutral", "Positive", None]


VALENCES = {word: valence for _, word, valence in odd_tables.VALENCE_LEXICON}
WEIGHTS = {(word, kind): weight for word, kind, weight in odd_tables.WORD_MODIFIERS}


def compute_full_rule_valence(context, valences, idioms):
    """Return a lexicon word's adjusted valence; ``context`` maps relative offsets to words."""

    def phrase_at(*offsets):
        return " ".join(context.get(offset, "?") for offset in offsets)

    if (context[0], "booster") in WEIGHTS or phrase_at(0, 1) == "kind of":
        return 0
    valence = valences[context[0]]
    for lookback, decay in ((-1, 1), (-2, 0.95), (-3, 0.9)):
        if lookback not in context or context[lookback] in valences:
            continue
        valence += WEIGHTS.get((context[lookback], "booster"), 0) * math.copysign(
            decay, valence or 1
        )
        has_never_so = phrase_at(lookback, lookback + 1) in ("never so", "never this")
        if lookback == -2 and has_never_so:
            valence *= 1.5
        elif lookback == -3 and (has_never_so or context[-1] in ("so", "this")):
            valence *= 1.25
        else:
            valence *= WEIGHTS.get((context[lookback], "negator"), 1)
        if lookback == -3:
            for span in (
                (-3, -2),
                (-3, -2, -1),
                (-2, -1),
                (-2, -1, 0),
                (-1, 0),
                (0, 1),
                (0, 1, 2),
            ):
                valence = idioms.get(phrase_at(*span), valence)
            valence -= 0.293 * (
                phrase_at(-3, -2) in DAMPENER_PHRASES
                or phrase_at(-2, -1) in DAMPENER_PHRASES
            )
    if context.get(-1) == "least" and context.get(-2) not in ("at", "very"):
        valence *= -0.74
    return valence


@pytest.mark.parametrize(
    ("query", "table", "phrases"),
    [
        (score_sentiment_full_rules, "raw_posts", {}),
        (score_with_own_phrases, "phrase_posts", dict(odd_tables.PHRASE_LEXICON)),
    ],
)
def test_full_rules_match_python_reference(spark, odd_dir, query, table, phrases):
    valences = VALENCES | phrases
    idioms = IDIOMS | phrases
    posts_df = read_table(spark, odd_dir, table).select(
        "post_id", clean_text("content")
    )
    expected = []
    for post_id, cleaned_text in collect_tuples(posts_df):
        words = [word for word in cleaned_text.split() if len(word) > 1]
        contrast_index = next(
            (n for n, word in enumerate(words) if (word, "contrast") in WEIGHTS), None
        )
        valence_sum = 0
        for n, word in enumerate(words):
            if word in valences:
                first_index = words.index(word)
                window = range(
                    max(first_index - 3, 0), min(first_index + 3, len(words))
                )
                context = {index - first_index: words[index] for index in window}
                valence = compute_full_rule_valence(context, valences, idioms)
                if contrast_index is not None and n != contrast_index:
                    valence *= (
                        0.5
                        if n < contrast_index
                        else WEIGHTS[words[contrast_index], "contrast"]
                    )
                valence_sum += valence
        expected.append((post_id, normalize_score(valence_sum)))
    assert_same_rows(query(spark, odd_dir).drop("category"), expected)
