"""Streaming scoring job: classify incoming posts and measure batch latency."""

import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postmood.functions.text import join_tokens
from postmood.operators.classify import Scorer
from postmood.operators.latency import STAGES
from postmood.operators.partitioning import spread
from postmood.session import computed, run_concurrently, execute, create_small_df
from postmood.sources.corpus import (
    CORPUS_COLUMNS,
    infer_corpus_columns,
    stream_corpus,
    stream_corpus_lines,
)
from postmood.sources.delimited import TSV, Dialect
from postmood.sources.folders import FileSystemClient
from postmood.sources.resources import load_scorer
from postmood.sources.results import AppendTable, BatchLog
from postmood.sources.tables import SCHEMAS
from postmood.streaming.runner import Limits, run_stream

Action = Callable[[DataFrame], object]

DEFAULT_LIMITS = Limits(seconds=600)
PREVIEW_ROWS = 20
LATENCY_COLUMNS = tuple(f"{stage}_latency_ms" for stage in STAGES)
_PREDICTION_SCHEMA = "tokens string, predicted string, probability double, run_no int"
_INBOX_POLL_SECONDS = 0.25


@dataclass(frozen=True)
class BatchTiming:
    """Execution times of one batch in milliseconds, with its observed metrics in ``figures``."""

    batch_no: int
    started_at: datetime
    preprocessing_ms: float
    prediction_ms: float
    figures: dict[str, int]

    @property
    def latencies(self) -> tuple[float, float, float]:
        total = round(self.preprocessing_ms + self.prediction_ms, 3)
        return self.preprocessing_ms, self.prediction_ms, total

    def log_row(self, run_no: int) -> tuple:
        """Build this batch's row for the timing log; see ``open_timing_log``."""
        preprocessed_at = self.started_at + timedelta(
            milliseconds=self.preprocessing_ms
        )
        predicted_at = preprocessed_at + timedelta(milliseconds=self.prediction_ms)
        row_count = self.figures["row_count"]
        return (
            run_no,
            self.batch_no,
            row_count,
            self.started_at,
            preprocessed_at,
            predicted_at,
            *self.latencies,
        )


class TimedScorer:
    """Scores batches stage by stage, so that timings cover execution and not just planning."""

    def __init__(self, scorer: Scorer, *metrics: Column):
        self._scorer = scorer
        self._figures = (F.count("*").alias("row_count"), *metrics)
        self._batches, self._sums = 0, [0.0] * len(STAGES)

    def measure(
        self,
        batch_df: DataFrame,
        batch_no: int,
        timed_action: Action = execute,
        untimed_actions: Sequence[Action] = (),
    ) -> BatchTiming:
        """Time a batch's preprocessing and prediction, triggering the latter with ``timed_action``.

        ``untimed_actions`` run concurrently on the predictions. The timer stops without waiting
        for them.
        """
        spark = batch_df.sparkSession
        observation = Observation()

        def preprocess() -> float:
            cache_stack.enter_context(
                computed(documents_df, adaptive=self._scorer.preparer.joins)
            )
            return time.perf_counter()

        def predict(predictions_df: DataFrame) -> float:
            timed_action(predictions_df)
            return time.perf_counter()

        def plan_actions() -> list[Callable]:
            predictions_df = self._scorer.classify(documents_df)
            untimed_calls = [
                partial(action, predictions_df) for action in untimed_actions
            ]
            return [
                partial(predict, predictions_df.observe(observation, *self._figures)),
                *untimed_calls,
            ]

        started_at = datetime.now(UTC).replace(tzinfo=None)
        start = time.perf_counter()
        documents_df = self._scorer.prepare(spread(batch_df)).drop("raw_data")
        with ExitStack() as cache_stack:
            # Planning the prediction stage is slow and does not need the preprocessed rows.
            preprocess_end, actions = run_concurrently(
                spark, [preprocess, plan_actions]
            )
            predict_end, *_ = run_concurrently(spark, actions)
        durations_ms = [
            round(seconds * 1000, 3)
            for seconds in (preprocess_end - start, predict_end - preprocess_end)
        ]
        timing = BatchTiming(batch_no, started_at, *durations_ms, observation.get)
        self._report(timing)
        return timing

    def _report(self, timing: BatchTiming) -> None:
        self._batches += 1
        self._sums = [
            sum(pair) for pair in zip(self._sums, timing.latencies, strict=True)
        ]
        stages = zip(STAGES, timing.latencies, self._sums, strict=True)
        report = ", ".join(
            f"{stage} {latency:.3f} ms (mean {total / self._batches:.3f})"
            for stage, latency, total in stages
        )
        print(f"Batch {timing.batch_no}, {timing.figures['row_count']} rows: {report}")


def score_folder(
    spark: SparkSession,
    models: str,
    word_lists: str,
    input_folder: str,
    output: str,
    files_per_batch: int = 1,
    limits: Limits = DEFAULT_LIMITS,
    *,
    timed: bool = True,
    damaged: bool = False,
    columns: Sequence[str] | None = None,
    dialect: Dialect = TSV,
) -> DataFrame:
    """Classify the corpus files that arrive in ``input_folder`` with the current model.

    By default, ``columns`` is inferred from the first file; with ``limits.follow``, the run waits
    for that file. A malformed file fails the stream unless ``damaged`` is set, which reads files
    line by line.
    """
    scorer = load_scorer(spark, word_lists, models)
    if damaged:
        posts = stream_corpus_lines(spark, input_folder, files_per_batch)
    else:
        if not columns:
            columns, limits = _await_columns(spark, input_folder, dialect, limits)
        posts = stream_corpus(spark, input_folder, columns, files_per_batch, dialect)
    job = score_and_time if timed else store_predictions
    return job(posts, scorer, output, limits)


def store_predictions(
    posts: DataFrame, scorer: Scorer, output: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Store one prediction per row of a stream, exactly once, and return all stored so far.

    Each batch is a single pass without caching. Rows keep their id columns and get ``tokens``,
    ``predicted``, ``probability`` and the ``run_no`` of the run that stored them.
    """
    table = _open_prediction_table(posts, output, _PREDICTION_SCHEMA)
    run_no = _register_run(posts.sparkSession, output)
    extra_columns = {"tokens": join_tokens("terms"), "run_no": F.lit(run_no)}

    def process_batch(batch_df: DataFrame, batch_no: int) -> bool:
        return table.append(
            scorer(spread(batch_df)).withColumns(extra_columns), batch_no
        )

    run_stream(_drop_labels(posts), process_batch, output, limits)
    return table.read()


def score_and_time(
    posts: DataFrame, scorer: Scorer, output: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Like ``store_predictions``, but also time each batch and preview it on the console.

    A batch is classified once, as it is stored, so its prediction latency includes that write. Its
    timings go to the timing log immediately, and its rows are returned with the three latencies.
    """
    spark = posts.sparkSession
    table = _open_prediction_table(
        posts, output, f"{_PREDICTION_SCHEMA}, batch_no bigint"
    )
    log = open_timing_log(spark, output)
    run_no = _register_run(spark, output)
    timed_scorer = TimedScorer(scorer)
    extra_columns = join_tokens("terms").alias("tokens"), F.lit(run_no).alias("run_no")
    add_features = scorer.classifier.features(F.col("terms"))
    preview_exprs = (
        "terms as words",
        "map_from_arrays(features.term, features.tfidf) as features",
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> bool:
        def write_predictions(predictions_df: DataFrame) -> None:
            table.append(
                predictions_df.select(
                    "*", *extra_columns, F.expr(f"{batch_no}L batch_no")
                ),
                batch_no,
            )

        def collect_preview(predictions_df: DataFrame) -> None:
            preview_df = add_features(predictions_df).selectExpr(
                *preview_exprs, "predicted"
            )
            # Take one extra row so that show() reports when the output is truncated.
            previews.append(_materialize_preview(preview_df, PREVIEW_ROWS + 1))

        if log.has(batch_no):
            return False
        # A batch interrupted between writing its rows and logging its timings is only timed again.
        is_new, previews = not table.has(batch_no), []
        timing = timed_scorer.measure(
            batch_df,
            batch_no,
            write_predictions if is_new else execute,
            [collect_preview],
        )
        log.record(batch_no, timing.log_row(run_no))
        latency_exprs = [
            f"{ms}D {name}" for name, ms in zip(LATENCY_COLUMNS, timing.latencies)
        ]
        previews[0].selectExpr("*", *latency_exprs).show(PREVIEW_ROWS)
        return is_new

    run_stream(_drop_labels(posts), process_batch, output, limits)
    latencies_df = log.read().select("batch_no", *LATENCY_COLUMNS)
    return table.read().join(latencies_df, "batch_no", "left").drop("batch_no")


def open_timing_log(spark: SparkSession, output: str) -> BatchLog:
    """Open the timing log in ``output``: a ``batch_timings`` table with added latency columns."""
    latency_ddl = "".join(f", {name} double" for name in LATENCY_COLUMNS)
    return BatchLog(spark, f"{output}/timings", SCHEMAS["batch_timings"] + latency_ddl)


def _await_columns(
    spark: SparkSession, input_folder: str, dialect: Dialect, limits: Limits
) -> tuple[Sequence[str], Limits]:
    """Wait for the first input file; return its columns and the limits minus the time waited."""
    fs = FileSystemClient(spark, input_folder)
    deadline = limits.deadline()
    while not fs.matching(f"{input_folder}/[^_.]*"):
        if not limits.follow or time.monotonic() >= deadline:
            return CORPUS_COLUMNS, replace(limits, batches=0)
        time.sleep(_INBOX_POLL_SECONDS)
    remaining_limits = replace(limits, seconds=deadline - time.monotonic())
    return infer_corpus_columns(spark, input_folder, dialect), remaining_limits


def _materialize_preview(df: DataFrame, count: int) -> DataFrame:
    """Collect the first ``count`` rows now, so that showing them later triggers no Spark job."""
    return create_small_df(df.sparkSession, df.take(count), df.schema.toDDL())


def _drop_labels(posts: DataFrame) -> DataFrame:
    return posts.drop("tokens", "sentiment", "category")


def _open_prediction_table(
    posts: DataFrame, output: str, prediction_schema: str
) -> AppendTable:
    fields = [
        *posts.drop(*CORPUS_COLUMNS).schema,
        *StructType.fromDDL(prediction_schema),
    ]
    return AppendTable(posts.sparkSession, f"{output}/predictions", StructType(fields))


def _register_run(spark: SparkSession, output: str) -> int:
    """Record a new run in ``output`` and return its 1-based run number."""
    fs = FileSystemClient(spark, output)
    run_no = len(fs.matching(f"{output}/runs/*")) + 1
    fs.touch(f"{output}/runs/{run_no}")
    return run_no
