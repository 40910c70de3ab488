"""Document scoring with a recurrent language model trained on the corpus itself.

Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with an end token. The
``gru`` network predicts *symbols*: the end token, one symbol for each of the most frequent words,
and a suffix hash bucket for every other word. A word's probability within its bucket comes from
add-one smoothed training counts. Those counts grow with the corpus and stay in a distributed table,
so the model assigns a probability to every word while collecting only bounded tables to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.batches import (
    MEGABYTE,
    Words,
    split_by_text_size,
    combine_hashes,
    lengths_to_offsets,
    utf8_bytes,
)
from postmood.llm.documents import select_id_and_text, map_texts, sanitize_text
from postmood.llm.gru import END, Network, NetworkShape, Trainer
from postmood.llm.staging import keep
from postmood.llm.word_counts import top_words

_BATCH_BYTES = 8 * MEGABYTE
_SUFFIX_BYTES = 3
_MAX_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class ModelSettings:
    """Model dimensions and training schedule. The defaults favour throughput over perplexity.

    The top ``words`` words get dedicated symbols, and the rest share ``endings`` suffix buckets.
    Counts for the top ``shipped_words`` words are sent to every task to avoid skewed join keys;
    this does not affect results. The training texts are split into ``phases`` of doubling size. In
    each phase, every task trains on its partition using ``lanes`` parallel sequences and windows of
    ``window`` steps, and the weights are then averaged across tasks.
    """

    words: int = 3071
    endings: int = 1024
    shipped_words: int = 131_072
    hidden: int = 16
    phases: int = 3
    lanes: int = 512
    window: int = 16
    rate: float = 0.15
    seed: int = 7


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent training words in rank order, with their counts."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    endings: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. Out-of-vocabulary words have a count of 0."""
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        suffix_symbols = self.own_symbols + _suffix_buckets(words, self.endings)
        symbols = 1 + np.where(rank < self.own_symbols, rank, suffix_symbols).astype(
            np.int32
        )
        return symbols, np.append(self.counts, 0)[rank]


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and training counts. ``word_counts`` has the ``count`` of every ``word``."""

    shape: NetworkShape
    weights: np.ndarray
    vocabulary: Vocabulary
    symbol_masses: np.ndarray
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count all tokens in ``docs`` and train for one epoch on every row, treating null as empty.

    Empty input gives a uniform distribution over symbols. Counts are exact, but the weights vary
    slightly with partitioning.
    """
    texts = docs.select(sanitize_text().alias("text"))
    counts = keep(_word_counts(texts, settings.endings), "word-counts")
    broadcastable_counts = counts.filter(
        F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    )
    frequent_words = top_words(
        broadcastable_counts, max(settings.words, settings.shipped_words)
    )
    dedicated_words = frequent_words[: settings.words]
    vocabulary = Vocabulary(
        frequent_words["word"].combine_chunks(),
        frequent_words["count"].to_numpy(),
        len(dedicated_words),
        settings.endings,
    )

    bucket_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
    bucket_ids, token_counts, distinct_counts = (
        column.to_numpy() for column in bucket_stats.columns
    )
    # Apply add-one smoothing, reserving one extra count per suffix bucket for unseen words.
    word_masses = dedicated_words["count"].to_numpy() + 1
    bucket_masses = np.ones(settings.endings, np.int64)
    bucket_masses[bucket_ids] += token_counts + distinct_counts
    np.subtract.at(bucket_masses, dedicated_words["ending"].to_numpy(), word_masses)
    n_documents = texts.count()
    symbol_masses = np.concatenate([[n_documents + 1], word_masses, bucket_masses])

    network = Network.from_counts(symbol_masses, settings.hidden, settings.seed)
    shard_id = F.pmod(F.xxhash64("text"), F.lit(2**settings.phases - 1)) + 1
    for phase in range(settings.phases):
        phase_texts = texts.filter(shard_id.between(2**phase, 2 ** (phase + 1) - 1))
        network = _train_phase(
            phase_texts, network, vocabulary, settings, settings.rate / (phase + 1)
        )
    return LanguageModel(
        network.shape,
        network.weights,
        vocabulary,
        symbol_masses,
        counts.select("word", "count"),
        n_documents,
        n_tokens=int(token_counts.sum()) + n_documents,
        n_distinct=int(distinct_counts.sum()) + (n_documents > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's log10 probability under the model and an add-one unigram baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and
    ``score`` for every row, including those with null or duplicate ids. A null text is scored as a
    single end token.
    """
    # Materialise the scores so that the generated row ids are stable across task retries.
    partial_scores = _score_without_rare_counts(select_id_and_text(docs), model)
    partial_scores = keep(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare_word_stats = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_mass"),
        )
    )
    rare_mass = F.coalesce("rare_mass", F.lit(0.0))
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("base_score") + rare_mass).alias("base_score"),
        (F.col("score") + rare_mass).alias("score"),
    )


def _word_counts(texts: DataFrame, n_buckets: int) -> DataFrame:
    def count_words(batches):
        for batch in split_by_text_size(batches, _BATCH_BYTES):
            words = Words.of(batch["text"], lower=True)
            yield pa.record_batch(
                {
                    "word": words.vocabulary,
                    "ending": _suffix_buckets(words.vocabulary, n_buckets),
                    "count": np.bincount(words.codes),
                }
            )

    partial_counts = map_texts(
        texts, count_words, "word string, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _train_phase(
    texts: DataFrame,
    network: Network,
    vocabulary: Vocabulary,
    settings: ModelSettings,
    learning_rate: float,
) -> Network:
    """Train one model replica per partition and average the replicas, weighted by token count."""
    shape, weights = network.shape, network.weights
    # Average one slice of the weights per core so that no task receives every replica in full.
    n_slices = min(texts.sparkSession.sparkContext.defaultParallelism, len(weights))

    def train_partition(batches):
        trainer = Trainer(
            Network(shape, weights), settings.lanes, settings.window, learning_rate
        )
        n_tokens = 0
        for batch in split_by_text_size(batches, _BATCH_BYTES):
            words = Words.of(batch["text"], lower=True)
            symbols = _append_end_symbols(
                vocabulary.look_up(words.vocabulary)[0], words
            )
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            slices = np.array_split(trainer.network.weights, n_slices)
            yield pa.record_batch(
                {
                    "slice": range(len(slices)),
                    "seen": [n_tokens] * len(slices),
                    "weights": slices,
                }
            )

    schema = "slice long, seen long, weights array<float>"
    averaged_weights = (
        map_texts(texts, train_partition, schema)
        .groupBy("slice")
        .applyInArrow(_average_weights, schema)
    )
    slices = averaged_weights.toArrow().sort_by("slice")["weights"]
    return (
        Network(shape, pc.list_flatten(slices).to_numpy()) if len(slices) else network
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum = n_tokens = 0
    for batch in batches:
        replica_weights = (
            batch["weights"].flatten().to_numpy().reshape(batch.num_rows, -1)
        )
        weighted_sum = weighted_sum + batch["seen"].to_numpy() @ replica_weights
        n_tokens += pc.sum(batch["seen"]).as_py()
    mean = (weighted_sum / n_tokens).astype(np.float32)
    yield pa.record_batch(
        {"slice": batch["slice"][:1], "seen": [n_tokens], "weights": [mean]}
    )


def _score_without_rare_counts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts, treating ``rare_words`` (words outside the in-memory vocabulary) as unseen."""
    shape = model.shape
    weights = model.weights
    vocabulary = model.vocabulary
    log_masses = np.log10(model.symbol_masses)
    is_end_known = model.n_documents > 0
    log_total = log10(model.n_tokens + model.n_distinct + 1)

    def score_partition(batches: Iterable[pa.RecordBatch]):
        network = Network(shape, weights)
        for batch in split_by_text_size(batches, _BATCH_BYTES):
            words = Words.of(batch["text"], lower=True)
            symbols, counts = vocabulary.look_up(words.vocabulary)
            n_tokens = words.lengths + 1
            n_in_vocab = words.sums(counts > 0)
            word_log_mass = words.sums(np.log10(counts + 1))
            symbol_log_probs = network.log_likelihoods(
                _append_end_symbols(symbols, words), n_tokens
            ) / log(10)
            rare_words = words.vocabulary.take(words.codes[(counts == 0)[words.codes]])
            rare_offsets = lengths_to_offsets(words.lengths - n_in_vocab).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": n_in_vocab + is_end_known,
                    "base_score": word_log_mass
                    + log_masses[END]
                    - n_tokens * log_total,
                    "score": symbol_log_probs
                    + word_log_mass
                    - words.sums(log_masses[symbols]),
                    "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
                }
            )

    return map_texts(
        texts,
        score_partition,
        """doc_id long, n_tokens long, n_known long, base_score double, score double,
        rare_words array<string>""",
    )


def _append_end_symbols(symbols: np.ndarray, words: Words) -> np.ndarray:
    return np.insert(symbols[words.codes], lengths_to_offsets(words.lengths)[1:], END)


def _suffix_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    suffix_positions = (
        np.maximum(offsets[1:] - i, offsets[:-1]) for i in range(1, _SUFFIX_BYTES + 1)
    )
    return (
        combine_hashes(
            data[positions].astype(np.uint64) for positions in suffix_positions
        )
        % n_buckets
    ).astype(np.int32)
