"""Language identification using TF-IDF weighted character n-grams.

N-grams of one to three characters are hashed into a fixed number of features. Document frequencies
are computed over all labelled texts. The ``ftrl`` classifier is trained on a bounded sample of
those texts, and its probabilities are calibrated on a held-out split of that sample.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.llm.batches import (
    split_by_text_size,
    lengths_to_offsets,
    find_runs,
    segment_sums,
)
from postmood.llm.documents import select_id_and_text, map_texts, sanitize_text
from postmood.llm.ftrl import (
    FtrlSettings,
    FtrlLearner,
    SparseRows,
    fit_temperature,
    softmax,
)
from postmood.llm.staging import workspace

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS

# Limit batch size so text and feature indices pack into 32 bits and the n-grams fit in CPU cache.
_MAX_BATCH_TEXTS = 1 << (31 - FEATURE_BITS)
_BATCH_BYTES = 128 * 1024
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class IdentifierSettings:
    """Training settings for the language classifier.

    Up to ``sample_per_language`` distinct texts per language are sampled by hash. Every
    ``calibrate_every``-th text is held out for temperature scaling. A single task trains on the
    rest for ``epochs`` epochs, in mini-batches of ``batch_size``.
    """

    sample_per_language: int = 4000
    calibrate_every: int = 5
    epochs: int = 2
    batch_size: int = 8
    ftrl: FtrlSettings = FtrlSettings()


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``weights`` has one row per feature and one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        return _tf_idf(texts, self.idf).times(self.weights) / self.temperature


def fit_language_identifier(
    docs: DataFrame, settings: IdentifierSettings = IdentifierSettings()
) -> LanguageIdentifier:
    """Fit a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    The model is independent of row order and partitioning.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    n_distinct_texts = F.count_distinct(F.xxhash64("text"))
    text_counts = dict(labelled_docs.groupBy("lang").agg(n_distinct_texts).collect())
    languages = tuple(sorted(text_counts))
    idf = _inverse_document_frequencies(labelled_docs)
    if not languages:
        return LanguageIdentifier(languages, idf, np.zeros((FEATURES, 0), np.float32))

    with workspace(docs.sparkSession, "language-sample") as staging:
        sample = staging.store(
            _sample_per_language(
                labelled_docs, text_counts, settings.sample_per_language
            )
        )
        is_holdout = F.col("rank") % settings.calibrate_every == 0
        weights = _fit_weights(
            sample.filter(~is_holdout), idf, len(languages), settings
        )
        model = LanguageIdentifier(languages, idf, weights)
        return replace(model, temperature=_calibrate(sample.filter(is_holdout), model))


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict the language of each row from its text alone, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and its probability as ``score``. Texts that are null or have
    no letters get ``und`` with a score of 0, as do all texts if the model has no languages. Ties
    are broken by language name in ascending order.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_partition(batches):
        for batch in _split_batches(batches):
            label_ids = np.full(batch.num_rows, -1)
            scores = np.zeros(batch.num_rows)
            if model.languages:
                has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
                probabilities = softmax(
                    model.margins(batch["text"]).astype(np.float64)
                )[has_letter]
                label_ids[has_letter], scores[has_letter] = probabilities.argmax(
                    1
                ), probabilities.max(1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[label_ids],
                    "score": scores,
                }
            )

    texts = select_id_and_text(docs).withColumn("has_letter", _has_letter())
    return map_texts(
        texts, predict_partition, "doc_id long, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _split_batches(batches):
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        for start in range(0, batch.num_rows, _MAX_BATCH_TEXTS):
            yield batch.slice(start, _MAX_BATCH_TEXTS)


def _ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-gram features of each text after lowercasing and padding with spaces."""
    padded = [
        f" {text}{' ' * (MAX_NGRAM_LENGTH - 1)}"
        for text in pc.utf8_lower(texts).to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    n_positions = len(code_points) - MAX_NGRAM_LENGTH + 1

    keys = np.empty((MAX_NGRAM_LENGTH, n_positions), np.uint32)
    hash_state = np.zeros(n_positions, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hash_state ^= code_points[shift : shift + n_positions]
        hash_state *= _MULTIPLIER
        hash_state ^= hash_state >> 15
        np.right_shift(hash_state * _MULTIPLIER, 32 - FEATURE_BITS, out=keys[shift])
    keys |= row_prefixes[:-1].repeat(lengths)[:n_positions]
    # N-grams that start in trailing padding get a sentinel key that sorts last and is dropped.
    keys[
        :, lengths_to_offsets(lengths)[1:-1, None] - np.arange(1, MAX_NGRAM_LENGTH)
    ] = row_prefixes[-1]
    keys = np.sort(keys, axis=None)
    starts, counts = find_runs(keys[: np.searchsorted(keys, row_prefixes[-1])])
    distinct_keys = keys[starts]
    return SparseRows(
        np.searchsorted(distinct_keys, row_prefixes),
        distinct_keys & (FEATURES - 1),
        counts,
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear (log) term frequencies."""
    offsets, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    values /= np.sqrt(segment_sums(values * values, offsets)).repeat(np.diff(offsets))
    return SparseRows(offsets, features, values)


def _inverse_document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches):
        # The extra last entry holds the total document count.
        frequencies = np.zeros(FEATURES + 1, np.int64)
        for batch in _split_batches(batches):
            np.add.at(frequencies, _ngram_counts(batch["text"]).features, 1)
            frequencies[FEATURES] += batch.num_rows
        seen_features = np.flatnonzero(frequencies)
        yield pa.record_batch(
            {"feature": seen_features, "texts": frequencies[seen_features]}
        )

    partial_counts = map_texts(
        labelled_docs.select("text"), count_doc_frequencies, "feature long, texts long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    frequencies = np.zeros(FEATURES + 1)
    frequencies[features.to_numpy()] = doc_counts.to_numpy()
    return 1 + np.log(
        (1 + frequencies[FEATURES]) / (1 + frequencies[:FEATURES]), dtype=np.float32
    )


def _sample_per_language(
    labelled_docs: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking the lowest hashes."""
    languages = sorted(text_counts)
    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    # Prefilter to about twice the sample size so that no task has to rank an entire language.
    sample_fractions = F.lit(
        [(2 * sample_size + 50) / text_counts[language] for language in languages]
    )
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    return (
        labelled_docs.select(label.alias("label"), "text")
        .filter(uniform_hash < F.get(sample_fractions, F.col("label")))
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("label").orderBy(uniform_hash)),
        )
        .filter(F.col("rank") <= sample_size)
    )


def _fit_weights(
    sample: DataFrame, idf: np.ndarray, n_classes: int, settings: IdentifierSettings
) -> np.ndarray:
    def train_partition(batches):
        learner = FtrlLearner(FEATURES, n_classes, settings.ftrl)
        for batch in _split_batches(batches):
            vectors = _tf_idf(batch["text"], idf)
            labels = batch["label"].to_numpy()
            for start in range(0, len(labels), settings.batch_size):
                stop = start + settings.batch_size
                learner.learn(vectors.between(start, stop), labels[start:stop])
        weights = learner.weights().ravel()
        indices = np.flatnonzero(weights)
        yield pa.record_batch({"cell": indices, "weight": weights[indices]})

    training_rows = (
        sample.repartition(1)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))))
        .sortWithinPartitions("epoch", F.xxhash64("epoch", "label", "text"))
    )
    indices, values = (
        map_texts(training_rows, train_partition, "cell long, weight float")
        .toArrow()
        .columns
    )
    weights = np.zeros((FEATURES, n_classes), np.float32)
    weights.flat[indices.to_numpy()] = values.to_numpy()
    return weights


def _calibrate(holdout: DataFrame, model: LanguageIdentifier) -> float:
    def compute_margins(batches):
        for batch in _split_batches(batches):
            yield pa.record_batch(
                {"label": batch["label"], "margins": list(model.margins(batch["text"]))}
            )

    table = map_texts(
        holdout, compute_margins, "label int, margins array<float>"
    ).toArrow()
    margins = (
        pc.list_flatten(table["margins"]).to_numpy().reshape(-1, len(model.languages))
    )
    return fit_temperature(margins, table["label"].to_numpy())
