"""Run a streaming query in micro-batches, with checkpointing and graceful shutdown."""

import math
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postmood.session import create_empty_df, session_settings
from postmood.sources.folders import FileSystemClient

# A handler returns False for a batch that an earlier run had already stored.
BatchHandler = Callable[[DataFrame, int], bool | None]

_POLL_SECONDS = 0.05

# Defaults for configs not set on the session. State is kept on disk, as it can outgrow memory.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted disk, Spark's default checkpoint file manager spawns several ``readlink`` processes
# per rename, and each batch renames three files. A plain rename is atomic there too.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Limits:
    """Stop conditions for a run. A later run with the same output resumes from its checkpoint.

    A run stops after ``seconds`` or after ``batches`` new batches, whichever comes first. It also
    stops once the files available at startup are processed, unless ``follow`` is set to watch the
    folder for new ones. An in-flight batch is finished and committed first.
    """

    seconds: float | None = None
    batches: int | None = None
    follow: bool = False

    def deadline(self) -> float:
        """Return the monotonic clock deadline for a run that starts now."""
        return math.inf if self.seconds is None else time.monotonic() + self.seconds


UNTIL_DRAINED = Limits()


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    limits: Limits = UNTIL_DRAINED,
    state_partitions: int | None = None,
    is_done: Callable[[], bool] = lambda: False,
) -> dict[int, int]:
    """Call ``handler(batch_df, batch_no)`` for each micro-batch, until ``limits`` stop the run.

    The checkpoint is kept in ``output``, next to the output tables. An interrupted batch is
    replayed with the same number and rows, so writes keyed by batch number are idempotent.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the
    first run. ``is_done`` is polled once the stream has started, as an additional stop condition.
    Returns the total duration of each recent batch in milliseconds.
    """
    spark = stream.sparkSession
    empty_df = create_empty_df(spark, stream.schema)
    limiter = _BatchLimiter(limits)
    stop_event = threading.Event()

    def on_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not limiter.admits(batch_no):
            stop_event.wait()
            _abort_batch(spark, query)
        # Spark passes batches in a cloned session, which lacks the loaded word tables.
        # The union rebinds the batch to the original session.
        if handler(empty_df.union(batch_df), batch_no) is not False:
            limiter.handled += 1

    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    if not limits.follow:
        writer = writer.trigger(availableNow=True)
    with (
        _stream_start_lock,
        session_settings(
            spark, _build_stream_settings(spark, output, state_partitions)
        ),
    ):
        query = writer.start(checkpointLocation=f"{output}/progress")
        # A file source opens its metadata log after start(), using this session's settings.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(_POLL_SECONDS)

    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if is_done():
                limiter.close()
            if limiter.may_stop(query):
                print(f"Stopping after {limiter.handled} batches.")
                break
    finally:
        stop_event.set()
        query.stop()
    return _get_committed_batch_durations(query)


def _get_committed_batch_durations(query: StreamingQuery) -> dict[int, int]:
    """Return recent batch durations. Spark reports progress after a commit, and also when idle."""
    batch_progress = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    return {
        progress.batchId: progress.durationMs["triggerExecution"]
        for progress in batch_progress
    }


def _abort_batch(spark: SparkSession, query: StreamingQuery) -> None:
    """Wait for the query to stop, then abort the current batch without committing it.

    Returning would commit it, and an error would fail the query. An interrupt stops it cleanly.
    """
    while query.isActive:
        time.sleep(_POLL_SECONDS)
    spark._jvm.Thread.currentThread().interrupt()
    spark._jvm.Thread.sleep(1)
    raise InterruptedError("The stream was stopped before this batch.")


class _BatchLimiter:
    """Admits batches until a limit is reached, and checks when the query can stop safely."""

    def __init__(self, limits: Limits):
        self.handled = 0
        self._deadline = limits.deadline()
        self._batches = limits.batches
        self._last_admitted = None
        self._turned_away = False
        self._lock = threading.Lock()

    def close(self) -> None:
        self._deadline = -math.inf

    def admits(self, batch_no: int) -> bool:
        with self._lock:
            self._turned_away = self._is_closed()
            if not self._turned_away:
                self._last_admitted = batch_no
            return not self._turned_away

    def may_stop(self, query: StreamingQuery) -> bool:
        with self._lock:
            if not self._is_closed():
                return False
            if self._turned_away or self._last_admitted is None:
                return True
        # An idle stream reports the number of the batch that it is waiting for.
        has_advanced = (
            progress := query.lastProgress
        ) and progress.batchId > self._last_admitted
        is_committed = (
            has_advanced or self._last_admitted in _get_committed_batch_durations(query)
        )
        # A batch that is stopped while being planned would get more files in the next run.
        return is_committed and query.status["message"].startswith("Waiting for data")

    def _is_closed(self) -> bool:
        return self.handled == self._batches or time.monotonic() >= self._deadline


def _build_stream_settings(
    spark: SparkSession, output: str, state_partitions: int | None
) -> dict[str, str]:
    """Build the settings for the session that a streaming query clones at startup."""
    is_mounted = FileSystemClient(spark, output).qualified(output).startswith("file:")
    defaults = _STREAM_DEFAULTS | (_MOUNTED_DISK_DEFAULTS if is_mounted else {})
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings
