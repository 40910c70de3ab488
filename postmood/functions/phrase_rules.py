"""Full valence rule set: the word-level rules in ``valence`` plus phrases and special cases.

Use these rules when new labels must be consistent with corpora labelled by the VADER analyser.
In addition to the word-level rules:

- boosters, and "kind" in "kind of", have no valence of their own;
- a word that has a valence does not also boost or negate its neighbours;
- "never so" and "never this" intensify rather than negate;
- an idiom overrides the valence of a sentiment word within or immediately after it;
- a two-word dampener such as "sort of" lowers the valence;
- "least" negates, except in "at least" and "very least";
- a repeated word reuses the valence of its first occurrence.

Single letters are not words under these rules; ``drop_single_letter_words`` removes them.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmood.functions.arrays import let
from postmood.functions.valence import (
    BOOSTER_DECAY_FACTORS,
    apply_booster,
    word_valences,
    scale,
)

# Valence overrides by idiom.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}
# Candidate idiom spans, as inclusive offsets from the sentiment word. The first match is used.
IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))

# Two-word dampeners and the weight they add to a valence.
DAMPENER_PHRASES = ("just enough", "kind of", "sort of")
DAMPENER_WEIGHT = -0.293

# Multipliers for patterns such as "never so good" and "least good".
NEVER_SO_FACTOR = 1.5
LEAST_FACTOR = -0.74


def drop_single_letter_words(words: Column) -> Column:
    """Keep only words longer than one character."""
    return F.filter(words, lambda word: F.length(word) > 1)


def phrase_adjusted_valences(
    words: Column, ratings: Column, idioms: Mapping[str, float] = IDIOMS
) -> Column:
    """Compute ``word_valences`` using the full rule set.

    Sorting groups the occurrences of each word, so runtime is nearly linear in post length and
    the rules are evaluated once per distinct word.
    """

    def compute_valences(indexes: Column) -> Column:
        pairs = F.transform(
            indexes, lambda i: F.struct(words[i].alias("word"), i.alias("at"))
        )
        return let(F.sort_array(pairs), score_occurrences)

    def score_occurrences(sorted_pairs: Column) -> Column:
        def mark_run_start(pair: Column, index: Column) -> Column:
            return F.when(
                ~pair["word"].eqNullSafe(F.get(sorted_pairs, index - 1)["word"]), index
            )

        def score_runs(run_starts: Column) -> Column:
            def score_run(start: Column, run_index: Column) -> Column:
                valence = let(
                    sorted_pairs[start]["at"],
                    lambda i: _WordContext(words, ratings, i, idioms).valence(),
                )
                end = F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_pairs))
                return F.array_repeat(valence, end - start)

            return F.flatten(F.transform(run_starts, score_run))

        valences = let(
            F.array_compact(F.transform(sorted_pairs, mark_run_start)), score_runs
        )
        indexed_valences = F.zip_with(
            sorted_pairs["at"],
            valences,
            lambda i, v: F.struct(i.alias("at"), v.alias("value")),
        )
        return F.sort_array(indexed_valences)["value"]

    return word_valences(ratings, compute_valences)


class _WordContext:
    """Context window of words and ratings around a sentiment word, keyed by relative offset."""

    def __init__(
        self, words: Column, ratings: Column, index: Column, idioms: Mapping[str, float]
    ):
        self.word = {offset: F.get(words, index + offset) for offset in range(-3, 3)}
        self.rating = {
            offset: F.get(ratings, index + offset) for offset in range(-3, 1)
        }
        self._idioms = F.map_from_arrays(
            F.lit(list(idioms)), F.lit(list(idioms.values()))
        )

    def valence(self) -> Column:
        value = self.rating[0]["valence"]
        for offset, decay in zip((-1, -2, -3), BOOSTER_DECAY_FACTORS, strict=True):
            can_modify = self._may_modify(offset)
            value = apply_booster(
                value, F.when(can_modify, self.rating[offset]["booster"]), decay
            )
            value = scale(value, F.when(can_modify, self._factor(offset)))

        phrases_apply = self._may_modify(-3)
        has_dampener = self._phrase(-3, -2).isin(*DAMPENER_PHRASES) | self._phrase(
            -2, -1
        ).isin(*DAMPENER_PHRASES)
        value = F.coalesce(F.when(phrases_apply, self._idiom()), value)
        value = value + F.when(phrases_apply & has_dampener, DAMPENER_WEIGHT).otherwise(
            0.0
        )
        value = scale(value, F.when(self._follows_least(), LEAST_FACTOR))

        is_modifier = self.rating[0]["booster"].isNotNull() | (
            self._phrase(0, 1) == "kind of"
        )
        return F.when(is_modifier, 0.0).otherwise(value)

    def _may_modify(self, offset: int) -> Column:
        return self.word[offset].isNotNull() & self.rating[offset]["valence"].isNull()

    def _factor(self, offset: int) -> Column:
        """Return the negation factor at ``offset``, or the emphasis factor that overrides it."""
        negation = self.rating[offset]["negator"]
        prev_emphasis = self.rating[-1]["emphasis"]
        is_never = self.word[offset] == "never"
        if offset == -2:
            return F.when(
                is_never & prev_emphasis.isNotNull(), NEVER_SO_FACTOR
            ).otherwise(negation)
        if offset == -3:
            return F.coalesce(
                prev_emphasis, F.when(is_never, self.rating[-2]["emphasis"]), negation
            )
        return negation

    def _follows_least(self) -> Column:
        has_qualifier = F.coalesce(self.word[-2].isin("at", "very"), F.lit(False))
        return (self.word[-1] == "least") & self._may_modify(-1) & ~has_qualifier

    def _idiom(self) -> Column:
        return F.coalesce(*[self._idioms[self._phrase(*span)] for span in IDIOM_SPANS])

    def _phrase(self, first: int, last: int) -> Column:
        return F.concat_ws(
            " ", *[self.word[offset] for offset in range(first, last + 1)]
        )
