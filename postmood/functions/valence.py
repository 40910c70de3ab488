"""Compute a post's sentiment score and category from word valences.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis
of Social Media Text" (ICWSM 2014). They operate on a post's *ratings*: an array with one element
per word. An element is null if the word is neither a sentiment word nor a modifier; otherwise it is
a struct of nullable doubles: ``valence``, ``booster``, ``negator``, ``emphasis`` and ``contrast``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmood.functions.arrays import let

NEGATIVE, NEUTRAL, POSITIVE = CATEGORIES = ("Negative", "Neutral", "Positive")
CATEGORY_THRESHOLD = 0.5

# Fraction of a booster's weight applied to words one, two and three positions after it.
BOOSTER_DECAY_FACTORS = (1.0, 0.95, 0.9)
# Multiplier for valences that precede a contrast word such as "but".
BEFORE_CONTRAST_FACTOR = 0.5
# Alpha in x / sqrt(x^2 + alpha), which normalizes a valence sum to the range -1 to 1.
SCORE_SMOOTHING = 15.0


def apply_booster(valence: Column, booster: Column, decay: float) -> Column:
    """Add the decayed booster weight in the direction of the valence. A null booster is a no-op."""
    signed_decay = F.when(valence < 0, -decay).otherwise(decay)
    return valence + F.coalesce(booster * signed_decay, F.lit(0.0))


def scale(value: Column, factor: Column) -> Column:
    """Multiply ``value`` by ``factor``, treating a null factor as 1."""
    return value * F.coalesce(factor, F.lit(1.0))


def word_valences(ratings: Column, valence_fn: Callable[[Column], Column]) -> Column:
    """Return the ``index`` and ``adjusted`` valence of each word that has a valence.

    ``valence_fn`` maps an array of word indexes to their context-adjusted valences. These are then
    scaled down before the post's first contrast word and scaled up after it.
    """

    def filter_by_role(role: str, indexes: Column) -> Column:
        return F.filter(indexes, lambda index: ratings[index][role].isNotNull())

    def adjust(valence_indexes: Column, pivot: Column) -> Column:
        def apply_contrast(index: Column, valence: Column) -> Column:
            after_factor = ratings[pivot]["contrast"]
            factor = F.when(index < pivot, BEFORE_CONTRAST_FACTOR).when(
                index > pivot, after_factor
            )
            return F.struct(
                index.alias("index"), scale(valence, factor).alias("adjusted")
            )

        return F.zip_with(valence_indexes, valence_fn(valence_indexes), apply_contrast)

    def adjust_all(indexes: Column) -> Column:
        return let(
            F.get(filter_by_role("contrast", indexes), 0),
            lambda pivot: let(
                filter_by_role("valence", indexes), lambda idxs: adjust(idxs, pivot)
            ),
        )

    # Ratings are sparse, so find the non-null indexes first and skip the rest in later passes.
    rated_indexes = F.transform(
        ratings, lambda rating, index: F.when(rating.isNotNull(), index)
    )
    return let(F.array_compact(rated_indexes), adjust_all)


def adjusted_valences(ratings: Column) -> Column:
    """Compute ``word_valences`` using the booster, negation, emphasis and contrast rules."""

    def apply_modifiers(index: Column) -> Column:
        value = ratings[index]["valence"]
        for distance, decay in enumerate(BOOSTER_DECAY_FACTORS, start=1):
            preceding = F.get(ratings, index - distance)
            value = scale(
                apply_booster(value, preceding["booster"], decay), preceding["negator"]
            )
        emphasis = F.get(ratings, index - 1)["emphasis"]
        return scale(value, F.when(index >= len(BOOSTER_DECAY_FACTORS), emphasis))

    return word_valences(ratings, lambda indexes: F.transform(indexes, apply_modifiers))


def sentiment_score(valences: Column) -> Column:
    """Sum a post's ``word_valences`` and normalize to [-1, 1], rounded to four decimals."""
    return let(
        F.aggregate(valences["adjusted"], F.lit(0.0), lambda acc, x: acc + x),
        lambda total: F.round(total / F.sqrt(total * total + SCORE_SMOOTHING), 4),
    )


def sentiment_category(score: Column, threshold: float = CATEGORY_THRESHOLD) -> Column:
    """Map a score to Negative (<= -threshold), Positive (>= threshold) or Neutral; keep nulls."""
    return (
        F.when(score <= -threshold, NEGATIVE)
        .when(score >= threshold, POSITIVE)
        .when(score.isNotNull(), NEUTRAL)
    )


def category_counts(
    category: Column, categories: tuple[str, ...] = CATEGORIES
) -> list[Column]:
    """Return one count aggregate per category, such as ``negative_count``."""
    return [
        F.count_if(category == name).alias(f"{name.lower()}_count")
        for name in categories
    ]
