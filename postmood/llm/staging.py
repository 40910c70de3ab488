"""Staging tables for an operator's intermediate results, and helpers for joining them."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.sources.folders import scratch_folder, temporary_folder

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
STORING_SWITCHES = (
    # Otherwise shuffle files stay on the executors until their plan is garbage-collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # Otherwise a skewed key is not split if an aggregation reuses the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
_settings_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}
_step_workspace: ContextVar["Workspace | None"] = ContextVar("step_space", default=None)


class Workspace:
    """Staging tables in shared scratch storage that truncate lineage and survive executor loss."""

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in count())

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet, with skew join handling and shuffle cleanup enabled."""
        spark, path = rows.sparkSession, next(self._paths)
        with _override_write_settings(spark):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a temporary workspace whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark, purpose) as folder:
        yield Workspace(folder)


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table that must outlive the operator call because its lazy result reads it.

    Inside ``run_steps``, the table is retained until the step's result is written.
    """
    staging = _step_workspace.get() or Workspace(
        scratch_folder(rows.sparkSession, purpose)
    )
    return staging.store(rows)


def run_steps(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]], purpose: str
) -> DataFrame:
    """Apply one or more steps in order, materializing each result as Parquet for the next.

    Once a result is written, the previous result and the step's staging tables are deleted. Scratch
    storage holds at most two results at a time. Only the last remains, or none if a step fails.
    """
    spark = rows.sparkSession
    *intermediate_steps, final_step = steps
    with ExitStack() as previous_stack:
        for step in intermediate_steps:
            with ExitStack() as current_stack:
                staging = current_stack.enter_context(workspace(spark, "step-result"))
                rows = _store_step(rows, step, staging.store)
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return _store_step(rows, final_step, lambda result: keep(result, purpose))


def prepare_aggregate_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to possibly skewed data on its grouping key.

    Spark splits a skewed partition only if both sides come directly from a shuffle. Without the
    hint, the join would reuse the aggregate's partitioning and send a hot key's rows to one task.
    """
    return aggregated.hint("rebalance")


def broadcast_if_small(staged_df: DataFrame, row_bytes: int) -> DataFrame:
    """Broadcast a staged table of bounded row size if it is small; otherwise let it shuffle."""
    return (
        F.broadcast(staged_df)
        if staged_df.count() * row_bytes <= MAX_BROADCAST_BYTES
        else staged_df
    )


def _store_step(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with workspace(rows.sparkSession, "step-tables") as staging:
        token = _step_workspace.set(staging)
        try:
            result = step(rows)
        finally:
            _step_workspace.reset(token)
        return store(result)


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    """Enable ``STORING_SWITCHES`` until the session's last concurrent writer finishes."""
    with _settings_lock:
        if not _active_writers[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in STORING_SWITCHES
            }
            for name in STORING_SWITCHES:
                spark.conf.set(name, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                for name, value in _original_settings.pop(spark).items():
                    spark.conf.set(name, value)
