"""Scoring stream latency: timing log reports and benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from postmood.operators import latency
from postmood.sources.folders import materialize
from postmood.sources.resources import load_scorer
from postmood.sources.tables import read_table
from postmood.streaming.benchmark import (
    compute_mean_latencies,
    benchmark_batch_sizes,
    benchmark_chunks,
)


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latencies of each logged batch, from its last completed attempt."""
    return latency.finished_batches(read_table(spark, data_dir, "batch_timings"))


def running_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cumulative mean latencies after every logged batch."""
    return latency.running_means(batch_latency(spark, data_dir))


def latency_by_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean latencies and throughput per batch size across all logged runs."""
    return latency.summary_by_size(batch_latency(spark, data_dir))


def latency_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's per-batch overhead and per-row cost to help tune the batch size."""
    return latency.fit_latency_regressions(batch_latency(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail latency per batch size, to expose stalls that the mean hides."""
    return latency.percentiles_by_size(batch_latency(spark, data_dir))


def replay_chunks_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole corpus through the current model as 20 large batches, and time each."""
    corpus_df = read_table(spark, data_dir, "labelled_posts")
    return benchmark_chunks(corpus_df, load_scorer(spark, data_dir, data_dir))


def latency_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the scoring stream on 20 batches each of 1, 10, 50, 100, 200 and 500 sampled rows."""
    corpus_df = read_table(spark, data_dir, "labelled_posts")
    scorer = load_scorer(spark, data_dir, data_dir)
    latencies_df = benchmark_batch_sizes(corpus_df, scorer)
    return compute_mean_latencies(materialize(latencies_df, "batch-latencies"))
