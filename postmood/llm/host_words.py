"""Segment concatenated names, such as ``freecasinobonus``, into their most probable words."""

from collections.abc import Iterable, Mapping
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import workspace
from postmood.llm.word_counts import top_words

MAX_WORD_LENGTH = 24
VOCABULARY_SIZE = 100_000
# An out-of-vocabulary word starts at the lowest word probability and is 10x less likely per letter.
_UNKNOWN_LETTER_COST = log(10)


class Segmenter:
    """A word segmenter that uses Viterbi search over a unigram language model."""

    def __init__(self, counts: Mapping[str, int]):
        self._unknown_cost = log(sum(counts.values()) + 2)
        self._costs = {
            word: self._unknown_cost - log(count) for word, count in counts.items()
        }
        self._longest = max(map(len, counts), default=0)

    def split(self, name: str) -> list[str]:
        """Split ``name`` into words, keeping each out-of-vocabulary span as a single token."""
        # For each prefix, the cost of its best segmentation and the start index of its last word.
        best = [(0.0, 0)]
        unknown_cost, unknown_start = inf, 0
        for end in range(1, len(name) + 1):
            new_unknown_span = best[-1][0] + self._unknown_cost, end - 1
            unknown_cost, unknown_start = min(
                (unknown_cost, unknown_start), new_unknown_span
            )
            unknown_cost += _UNKNOWN_LETTER_COST
            known_candidates = (
                (best[start][0] + self._costs.get(name[start:end], inf), start)
                for start in range(max(end - self._longest, 0), end)
            )
            best.append(min([(unknown_cost, unknown_start), *known_candidates]))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def fit_segmenter(
    df: DataFrame,
    text: Column,
    known_words: Iterable[str] = (),
    vocab_size: int = VOCABULARY_SIZE,
) -> Segmenter:
    """Fit a segmenter on the ``vocab_size`` most frequent runs of ASCII letters in ``text``.

    ``known_words`` are added with at least the mean count, so that they are recognised even if they
    do not appear in the corpus.
    """
    words_df = df.select(
        F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z]+"), 0)).alias("word")
    )
    words_df = words_df.filter(F.octet_length("word") <= MAX_WORD_LENGTH)
    with workspace(df.sparkSession, "host-words") as staging:
        counts_df = staging.store(
            words_df.groupBy(F.lower("word").alias("word")).count()
        )
        counts = {
            row["word"]: row["count"]
            for row in top_words(counts_df, vocab_size).to_pylist()
        }
    mean_count = max(sum(counts.values()) // max(len(counts), 1), 1)
    return Segmenter(
        counts | {word: max(counts.get(word, 0), mean_count) for word in known_words}
    )
