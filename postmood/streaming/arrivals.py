"""Measure end-to-end prediction latency while files keep arriving at a running stream."""

import re
import time
from collections import deque

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from postmood.functions.valence import category_counts
from postmood.operators.lookup import Step
from postmood.operators.partitioning import spread
from postmood.session import create_small_df
from postmood.sources.corpus import read_corpus, stream_corpus, write_corpus_chunks
from postmood.sources.delimited import Paths
from postmood.sources.folders import FileSystemClient, temporary_folder
from postmood.sources.resources import load_predictor
from postmood.sources.results import AppendTable, BatchLog
from postmood.streaming.runner import Limits, run_stream

SECONDS_BETWEEN_FILES = 0.2

_PREDICTION_SCHEMA = """row_id bigint, file_id bigint, predicted string, probability double,
    batch_no bigint"""
_BATCH_TIMING_SCHEMA = "batch_no bigint, started_ms double, stored_ms double"


def measure_file_arrival_latency(
    spark: SparkSession,
    models: str,
    word_lists: str,
    feed_files: Paths,
    output_dir: str,
    pace: float = SECONDS_BETWEEN_FILES,
) -> DataFrame:
    """Run ``measure_arrival_latency`` on corpus files using the current model.

    The files must contain ``row_id`` and ``file_id``.
    """
    predict = load_predictor(spark, word_lists, models)
    return measure_arrival_latency(
        read_corpus(spark, feed_files), predict, output_dir, pace
    )


def measure_arrival_latency(
    feed: DataFrame, predict: Step, output_dir: str, pace: float = SECONDS_BETWEEN_FILES
) -> DataFrame:
    """Measure latency by sending a running stream one file per ``file_id`` every ``pace`` seconds.

    Deliveries never block on scoring, and each micro-batch reads all pending files. Predictions and
    batch timings are written to ``output_dir``, which must not exist. Returns one row per file with
    its counts, its delivery, start and commit times, its latency, and the row backlog just after
    its arrival.
    """
    spark = feed.sparkSession
    if FileSystemClient(spark, output_dir).exists(output_dir):
        raise FileExistsError(
            f"A measurement needs a new folder, and {output_dir} exists."
        )
    predictions = AppendTable(spark, f"{output_dir}/predictions", _PREDICTION_SCHEMA)
    batch_log = BatchLog(spark, f"{output_dir}/batches", _BATCH_TIMING_SCHEMA)
    remaining_rows = feed.count()

    with temporary_folder(spark, "waiting") as staging_dir, temporary_folder(
        spark, "inbox"
    ) as input_dir:
        write_corpus_chunks(
            feed.withColumn("turn", F.col("file_id")), staging_dir, ["turn"], "row_id"
        )
        scheduler = _FileDeliveryScheduler(
            FileSystemClient(spark, input_dir), staging_dir, input_dir, pace
        )

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            nonlocal remaining_rows
            started_ms, observation = scheduler.clock_ms(), Observation()
            scored = predict(spread(batch)).withColumn(
                "batch_no", F.lit(batch_no).cast("bigint")
            )
            predictions.append(
                scored.observe(observation, F.count("*").alias("rows")), batch_no
            )
            batch_log.record(batch_no, (batch_no, started_ms, scheduler.clock_ms()))
            remaining_rows -= observation.get["rows"]

        def deliver_and_check_done() -> bool:
            scheduler.deliver_due_files()
            return remaining_rows <= 0

        posts = stream_corpus(spark, input_dir, feed.columns, files_per_batch=None)
        run_stream(
            posts,
            process_batch,
            output_dir,
            Limits(follow=True),
            is_done=deliver_and_check_done,
        )

    deliveries = create_small_df(
        spark, scheduler.delivered, "file_id bigint, delivered_ms double"
    )
    counts = F.count("*").alias("row_count"), *category_counts(F.col("predicted"))
    file_stats = (
        predictions.read()
        .groupBy("file_id")
        .agg(*counts, F.max("batch_no").alias("batch_no"))
    )
    file_timings = file_stats.join(deliveries, "file_id").join(
        batch_log.read(), "batch_no"
    )
    return file_timings.join(_compute_backlog(file_timings), "delivered_ms").select(
        *file_stats.columns,
        "delivered_ms",
        "started_ms",
        "stored_ms",
        F.round(F.col("stored_ms") - F.col("delivered_ms"), 3).alias("latency_ms"),
        "backlog_rows",
    )


class _FileDeliveryScheduler:
    """Moves staged files to the input directory at a fixed rate, timed from the first delivery."""

    def __init__(
        self, fs: FileSystemClient, staging_dir: str, input_dir: str, pace: float
    ):
        paths = fs.matching(f"{staging_dir}/turn=*/part-*")
        file_ids = (int(re.search(r"/turn=(-?\d+)/[^/]*$", path)[1]) for path in paths)
        self.delivered: list[tuple[int, float]] = []
        self._waiting = deque(sorted(zip(file_ids, paths, strict=True)))
        self._files = fs
        self._inbox = input_dir
        self._pace_ms = 1000 * pace
        self._start = time.perf_counter()

    def clock_ms(self) -> float:
        return round(1000 * (time.perf_counter() - self._start), 3)

    def deliver_due_files(self) -> None:
        while self._waiting and self.clock_ms() >= self._next_due_ms():
            file_id, path = self._waiting.popleft()
            self.delivered.append((file_id, self.clock_ms()))
            self._files.rename(path, f"{self._inbox}/{file_id}.csv")

    def _next_due_ms(self) -> float:
        return (
            self.delivered[0][1] + len(self.delivered) * self._pace_ms
            if self.delivered
            else 0
        )


def _compute_backlog(file_timings: DataFrame) -> DataFrame:
    """Count the rows delivered but not yet committed, at each delivery or commit time."""
    deltas = file_timings.selectExpr(
        "stack(2, delivered_ms, row_count, stored_ms, -row_count) as (delivered_ms, change)"
    )
    running_total = F.sum(F.sum("change")).over(Window.orderBy("delivered_ms"))
    return deltas.groupBy("delivered_ms").agg(running_total.alias("backlog_rows"))
