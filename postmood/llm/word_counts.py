"""Select a fixed-size vocabulary from an arbitrarily large table of word counts."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import workspace


def top_words(counts: DataFrame, vocab_size: int) -> pa.Table:
    """Return the top ``vocab_size`` rows of a staged table by descending ``count``, then ``word``.

    A histogram first gives a minimum count to filter on, so tasks do not each send a full top list.
    """
    histogram = counts.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()
    histogram.sort(reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    min_bits = next(
        (
            bucket.bits
            for bucket, total in zip(histogram, running_totals)
            if total >= vocab_size
        ),
        1,
    )
    candidates = counts.filter(F.col("count") >= 2 ** (min_bits - 1)).orderBy(
        F.desc("count"), "word"
    )
    with workspace(counts.sparkSession, "frequent-words") as staging:
        vocabulary = staging.store(candidates.limit(vocab_size)).toArrow()
    return vocabulary.sort_by([("count", "descending"), ("word", "ascending")])
