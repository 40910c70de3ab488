"""Benchmark the scoring stream's latency on files of known size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.valence import category_counts
from postmood.jobs.chunking import (
    BATCH_SIZES,
    write_batch_samples,
    write_contiguous_chunks,
)
from postmood.operators.classify import Scorer
from postmood.operators.latency import STAGES
from postmood.operators.sampling import CHUNKS
from postmood.session import create_small_df
from postmood.sources.corpus import staged_corpus, stream_corpus
from postmood.sources.delimited import Paths
from postmood.sources.folders import temporary_folder
from postmood.sources.resources import load_scorer
from postmood.streaming.runner import UNTIL_DRAINED, Limits, run_stream
from postmood.streaming.scoring import BatchTiming, TimedScorer

_CHUNK_METRIC_COLUMNS = (
    "chunk_no",
    "row_count",
    "negative_count",
    "neutral_count",
    "positive_count",
)
_CHUNK_SCHEMA = """chunk_no int, row_count bigint, negative_count bigint, neutral_count bigint,
    positive_count bigint, batch_no bigint, total_latency_ms double, running_mean_ms double"""
_BATCH_SCHEMA = """batch_size int, batch_no bigint, row_count bigint, preprocessing_ms double,
    prediction_ms double, total_ms double, trigger_ms bigint"""


def benchmark_chunks(
    corpus: DataFrame,
    scorer: Scorer,
    chunks: int = CHUNKS,
    limits: Limits = UNTIL_DRAINED,
) -> DataFrame:
    """Stream the full corpus in ``chunks`` batches and return a row with each chunk's latency."""
    spark = corpus.sparkSession
    timer = TimedScorer(
        scorer,
        F.min("chunk_no").alias("chunk_no"),
        *category_counts(F.col("predicted")),
    )
    with temporary_folder(spark, "chunks") as temp_dir:
        columns = write_contiguous_chunks(corpus, f"{temp_dir}/files", chunks).columns
        posts = stream_corpus(spark, f"{temp_dir}/files", columns).select(
            "chunk_no", "raw_data"
        )
        timings, _ = _run_timed_stream(posts, timer, temp_dir, limits)

    rows, elapsed_ms = [], 0.0
    for timing in timings:
        total_ms = timing.latencies[-1]
        elapsed_ms += total_ms
        metrics = [timing.figures[name] for name in _CHUNK_METRIC_COLUMNS]
        rows.append(
            (*metrics, timing.batch_no, total_ms, elapsed_ms / (timing.batch_no + 1))
        )
    return create_small_df(spark, rows, _CHUNK_SCHEMA)


def benchmark_batch_sizes(
    corpus: DataFrame,
    scorer: Scorer,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    batches: int = CHUNKS,
    limits: Limits = UNTIL_DRAINED,
) -> DataFrame:
    """Stream ``batches`` sampled files of each size and return one row of latencies per batch.

    ``trigger_ms`` is the full trigger duration reported by Spark, including file listing and
    checkpointing. Batch sizes run sequentially so that they do not compete for resources.
    """
    spark = corpus.sparkSession
    rows = []
    with temporary_folder(spark, "samples") as temp_dir:
        samples = write_batch_samples(corpus, f"{temp_dir}/files", batch_sizes, batches)
        columns = samples.drop("batch_size").columns
        for size in () if samples.isEmpty() else sorted(set(batch_sizes)):
            print(f"Batch size {size}")
            posts = stream_corpus(spark, f"{temp_dir}/files/batch_size={size}", columns)
            texts, timer = posts.select("raw_data"), TimedScorer(scorer)
            timings, trigger_ms = _run_timed_stream(
                texts, timer, f"{temp_dir}/{size}", limits
            )
            for timing in timings:
                batch_info = size, timing.batch_no, timing.figures["row_count"]
                rows.append(
                    (*batch_info, *timing.latencies, trigger_ms.get(timing.batch_no))
                )
    return create_small_df(spark, rows, _BATCH_SCHEMA)


def compute_mean_latencies(batches: DataFrame) -> DataFrame:
    """Aggregate the output of ``benchmark_batch_sizes`` into mean latencies per batch size."""
    return batches.groupBy("batch_size").agg(
        F.count("*").alias("batch_count"),
        F.sum("row_count").alias("row_count"),
        *[F.avg(f"{stage}_ms").alias(f"mean_{stage}_ms") for stage in STAGES],
    )


def benchmark_files(
    spark: SparkSession,
    models: str,
    word_lists: str,
    corpus_files: Paths,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    batches: int = CHUNKS,
) -> DataFrame:
    """Run ``benchmark_batch_sizes`` on corpus files using the current model."""
    scorer = load_scorer(spark, word_lists, models)
    with staged_corpus(spark, corpus_files) as corpus:
        return benchmark_batch_sizes(corpus, scorer, batch_sizes, batches)


def _run_timed_stream(
    posts: DataFrame, timer: TimedScorer, output_dir: str, limits: Limits
) -> tuple[list[BatchTiming], dict[int, int]]:
    timings = []
    trigger_ms = run_stream(
        posts,
        lambda df, batch_no: timings.append(timer.measure(df, batch_no)),
        output_dir,
        limits,
    )
    return timings, trigger_ms
