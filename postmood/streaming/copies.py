"""Deduplicate a stream's rows across micro-batches.

Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated row would skew a
single task, and it silently drops late rows. This module instead keeps a count per fingerprint in
state, and each batch contains the updated counts alongside its rows. A row is new if all its
occurrences are in the current batch.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.session import computed

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class DeduplicatedBatch(NamedTuple):
    """One row per previously unseen fingerprint (``new``), and all rows not counted in state."""

    new: DataFrame
    uncounted: DataFrame


def with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a SHA-256 ``fingerprint`` of ``columns`` so that state holds 32 bytes, not full text."""
    row_json = F.to_json(F.struct(*columns), _MICROSECOND_TIMESTAMP_OPTIONS)
    return df.withColumn("fingerprint", F.unhex(F.sha2(row_json, 256)))


def with_running_counts(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Union the stream ``df`` with the running count of each distinct row in the stream ``keys``.

    ``keys`` must contain ``fingerprint`` and may include a watermarked event-time column to expire
    the counts.
    """
    counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("_so_far"))
    return df.unionByName(
        counts.select("fingerprint", "_so_far"), allowMissingColumns=True
    )


@contextmanager
def sorted_out(batch: DataFrame) -> Iterator[DeduplicatedBatch]:
    """Split a micro-batch from ``with_running_counts`` into new and uncounted rows.

    State is committed only when the batch is evaluated, so call this for replayed batches too.
    """
    with computed(batch):
        records = batch.filter("_so_far is null").drop("_so_far")
        counts = batch.filter("_so_far is not null").select("fingerprint", "_so_far")
        columns = records.drop("fingerprint").columns
        keyed, unkeyed = (
            records.filter(f"fingerprint is {cond}") for cond in ("not null", "null")
        )
        deduplicated = keyed.groupBy("fingerprint").agg(
            F.first(F.struct(*columns)).alias("row"), F.count("*").alias("_so_far")
        )
        yield DeduplicatedBatch(
            deduplicated.join(counts, ["fingerprint", "_so_far"], "left_semi").select(
                "row.*"
            ),
            keyed.join(counts, "fingerprint", "left_anti")
            .unionByName(unkeyed)
            .select(*columns),
        )
