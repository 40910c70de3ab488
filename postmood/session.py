"""SparkSession setup and utilities."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_session_conf_lock = threading.RLock()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to ``spark-submit`` or ``conf``."""
    builder = (
        SparkSession.builder.appName("postmood")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every column costs a dozen JVM calls per expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def execute(rows: DataFrame) -> None:
    """Force evaluation of every row and column by writing to the noop sink."""
    rows.write.format("noop").mode("overwrite").save()


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config. Holds a lock, so keep the ``with`` block short."""
    with _session_conf_lock:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def computed(rows: DataFrame, adaptive: bool = True) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the ``with`` block.

    With ``adaptive`` query execution (AQE), every query that reads the cache is replanned, and
    populating it takes more jobs. This only pays off for plans with joins or aggregations.
    """
    overrides = {} if adaptive else {"spark.sql.adaptive.enabled": "false"}
    with session_settings(rows.sparkSession, overrides):
        rows.persist()
    try:
        execute(rows)
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each task needs its own copy of Spark's thread-local properties, which hold its query id.
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
