"""Scoring and labelling of posts with a valence lexicon."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.arrays import evaluate_once
from postmood.functions.phrase_rules import (
    IDIOMS,
    phrase_adjusted_valences,
    drop_single_letter_words,
)
from postmood.functions.text import join_tokens, text_words
from postmood.functions.valence import (
    adjusted_valences,
    sentiment_category,
    sentiment_score,
)
from postmood.operators.lookup import Step, WordTable
from postmood.operators.words import TermPreprocessor

ROLES = ("valence", "booster", "negator", "emphasis", "contrast")


def get_latest_valences(valence_lexicon: DataFrame) -> DataFrame:
    """Return the latest ``valence`` for each ``word``, by ``entry_id``."""
    return valence_lexicon.groupBy("word").agg(
        F.max_by("valence", "entry_id").alias("valence")
    )


class Lexicon:
    """A lookup of word valences and modifiers for sentiment scoring.

    With ``full_rules``, posts are scored by the rules in ``postmood.functions.phrase_rules``,
    which also apply the valences of two- and three-word ``idioms``.
    """

    def __init__(
        self,
        valence_lexicon: DataFrame,
        word_modifiers: DataFrame,
        full_rules: bool = False,
        idioms: Mapping[str, float] = IDIOMS,
    ):
        valences_df = get_latest_valences(valence_lexicon).selectExpr(
            "word", "'valence' as kind", "valence as weight"
        )
        role_weights = F.struct(
            *[
                F.expr(f"max(weight) filter (where kind = '{role}') as {role}")
                for role in ROLES
            ]
        )
        self._table = WordTable(
            valences_df.unionByName(word_modifiers)
            .groupBy("word")
            .agg(role_weights.alias("value"))
        )
        self._full_rules = full_rules
        self._idioms = idioms

    def valences(self, words: Column) -> Step:
        """Return a step that adds ``valences``: ``(word_no, word, adjusted)`` per scored word."""

        def build_valences(tokens: Column, weights: Column) -> Column:
            def to_struct(entry: Column) -> Column:
                return F.struct(
                    (entry["index"] + 1).alias("word_no"),
                    tokens[entry["index"]].alias("word"),
                    entry["adjusted"].alias("adjusted"),
                )

            return F.transform(self._adjust(tokens, weights), to_struct)

        return self._table.step(self._counted(words), build_valences, "valences")

    def score(self, words: Column) -> Step:
        """Return a step that adds ``sentiment`` and ``category``. ``words`` includes stop words."""
        add_sentiment = self._table.step(
            self._counted(words),
            lambda tokens, weights: sentiment_score(self._adjust(tokens, weights)),
            "sentiment",
        )
        category = sentiment_category(F.col("sentiment"))
        return lambda df: add_sentiment(df).withColumn("category", category)

    def _counted(self, words: Column) -> Column:
        return drop_single_letter_words(words) if self._full_rules else words

    def _adjust(self, words: Column, weights: Column) -> Column:
        if self._full_rules:
            return phrase_adjusted_valences(words, weights, self._idioms)
        return adjusted_valences(weights)


def make_labelling_step(
    preprocessor: TermPreprocessor, lexicon: Lexicon, text_col: str
) -> Step:
    """Return a step that adds ``tokens``, ``sentiment`` and ``category`` from a raw text column."""
    words = evaluate_once(text_words(text_col)).alias("words")
    add_terms = preprocessor.terms(F.col("words"))
    add_score = lexicon.score(F.col("words"))
    tokens = join_tokens("terms").alias("tokens")

    def add_labels(df: DataFrame) -> DataFrame:
        labelled_df = df.select("*", words).transform(add_terms).transform(add_score)
        return labelled_df.select(*df.columns, tokens, "sentiment", "category")

    return add_labels
