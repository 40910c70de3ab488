"""Quality filtering of documents whose statistics are outliers for their language and source.

Two fixed rules apply first: a minimum length and a maximum repetition ratio. Each document that
passes is represented by a feature vector of transformed statistics, and is rejected if that vector
is too far from its group's estimate. The estimate is robust, so low-quality text cannot skew it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.batches import (
    Words,
    split_by_text_size,
    lengths_to_offsets,
    segment_sums,
    utf8_bytes,
)
from postmood.llm.documents import map_texts, row_key, sanitize_text
from postmood.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    broadcast_estimates_if_small,
    squared_distance,
)
from postmood.llm.staging import broadcast_if_small, keep

COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_marks": b".,;:!?",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
}
COUNTS = (
    "n_words",
    "word_chars",
    *COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Feature expressions and their minimum standard deviations. The log and square-root transforms
# approximately stabilize the variance of each rate. A document may have very few lines, so the
# duplicate-line ratio is shrunk towards 0.
FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_marks / n_words)": 0.06,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / (n_lines + 4)))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
_BYTES_PER_DIGEST = 96


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection.

    ``support`` is the fraction of a group used to fit its estimate. ``tail`` is the probability
    that normally distributed data exceeds the distance threshold. A source with fewer than
    ``min_group`` documents in a language falls back to the language-level estimate. If the language
    also has too few, outlier detection is skipped.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    tail: float = 1e-5
    min_group: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics and quality flags for each document.

    ``docs`` must have ``doc_id``, ``text``, ``lang`` and ``source`` columns. Words are split on
    ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that repeats within the document.
    ``base_failed`` flags rows that fail a fixed rule, ``distance`` is the Mahalanobis distance of
    the remaining rows, and ``kept`` flags rows that pass all checks. ``key`` identifies the row.

    Null text has no words and fails. A null language or source is grouped like any other value.
    Duplicate rows and rows with a null id are all counted and returned.
    """
    counts_df = keep(_compute_text_counts(docs), "text-statistics")
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    features_df = counts_df.withColumn("base_failed", base_failed).withColumn(
        "vector", F.when(~base_failed, F.array(*map(F.expr, FEATURE_SCALE_FLOORS)))
    )
    group_keys = [_digest("key.lang", "key.source"), _digest("key.lang")]
    vectors = features_df.filter(~base_failed).select(
        "vector", F.explode(F.array(*group_keys)).alias("group")
    )
    n_features = len(FEATURE_SCALE_FLOORS)
    estimates = fit_estimates(
        vectors, list(FEATURE_SCALE_FLOORS.values()), rules.support
    )
    estimates = broadcast_estimates_if_small(
        estimates.filter(F.col("n_rows") >= rules.min_group), n_features
    )

    features_df = features_df.withColumn("distance", F.lit(None).cast("double"))
    for group_key in group_keys:
        features_df = (
            features_df.withColumn("group", group_key)
            .join(estimates, "group", "left")
            .withColumn(
                "distance", F.coalesce("distance", F.sqrt(squared_distance(n_features)))
            )
            .select(features_df.columns)
        )
    is_outlier = F.coalesce("distance", F.lit(0)) ** 2 > chi_square_quantile(
        1 - rules.tail, n_features
    )
    return features_df.select(
        "key.doc_id",
        "key",
        *COUNTS,
        "base_failed",
        "distance",
        (~base_failed & ~is_outlier).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    rejected = (
        evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select(_digest("key").alias("key"))
    )
    rejected = broadcast_if_small(keep(rejected, "rejected"), _BYTES_PER_DIGEST)
    return docs.join(
        rejected, _digest(row_key("lang", "source")) == rejected["key"], "left_anti"
    )


def _digest(*columns: Column | str) -> Column:
    """Hash columns into a fixed-size key, regardless of language and source name length."""
    return F.md5(F.to_json(F.array(*columns)))


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        row_key("lang", "source").alias("key"), sanitize_text().alias("text")
    )
    schema = texts.select("key").schema.toDDL() + "".join(
        f", {name} long" for name in COUNTS
    )
    return map_texts(texts, _count_batches, schema)


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        words = Words.of(batch["text"])
        vocab_bytes, offsets = utf8_bytes(words.vocabulary)
        counts = {
            "n_words": words.lengths,
            "word_chars": words.sums(segment_sums(vocab_bytes & 0xC0 != 0x80, offsets)),
        }
        for name, characters in COUNTED_CHARACTERS.items():
            byte_mask = np.isin(np.arange(256), list(characters))
            counts[name] = words.sums(segment_sums(byte_mask[vocab_bytes], offsets))
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        lines_per_doc = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        counts["n_lines"] = [len(lines) for lines in lines_per_doc]
        counts["n_dup_lines"] = [
            len(lines) - len(set(lines)) for lines in lines_per_doc
        ]
        counts["n_repeat_words"] = _count_repeated_words(words)
        yield pa.record_batch({"key": batch["key"]} | counts)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by a repeated trigram in each document.

    Collision-free n-gram ids are built one word at a time, and unique n-grams are pruned early.
    """
    starts = words.window_starts(3)
    ngram_ids = words.owners()[starts]
    for offset in range(3):
        ngram_keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, lengths_to_offsets(words.lengths))
