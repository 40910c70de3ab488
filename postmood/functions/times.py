"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def to_utc_instant(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to ``timestamp``, the type required for watermarks."""
    return F.timestamp_micros(
        micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), ts)
    )
