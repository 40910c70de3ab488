"""Assign row numbers by file position, for files without an id column."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.sources.folders import materialized

_FILE_SPLIT_COLUMNS = ["file_path", "split_start"]


def with_file_split(df: DataFrame) -> DataFrame:
    """Add each row's source file path and split offset to a batch or streaming file scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


@contextmanager
def numbered_file_rows(df: DataFrame, id_col: str = "row_id") -> Iterator[DataFrame]:
    """Add ``line_no`` per ``file_path`` and a global row number ``id_col`` in file name order.

    Each task reads its split in order, so only the per-split row counts need sorting, regardless
    of file size. The aggregation and the join must see the same ids, so the scan is materialized
    for the duration of the ``with`` block.
    """
    with_ids = df.withColumn("scan_id", F.monotonically_increasing_id())
    with materialized(with_ids, "scan") as scan:
        split_stats = scan.groupBy(*_FILE_SPLIT_COLUMNS).agg(
            F.max("scan_id").alias("last_id"), F.count("*").alias("rows")
        )
        file_window = Window.partitionBy("file_path").orderBy("split_start")
        offsets = split_stats.select(
            *_FILE_SPLIT_COLUMNS,
            (F.sum("rows").over(file_window) - F.col("last_id")).alias("line_no"),
            (
                F.sum("rows").over(Window.orderBy(*_FILE_SPLIT_COLUMNS))
                - F.col("last_id")
            ).alias(id_col),
        )
        with materialized(offsets, "splits") as materialized_offsets:
            yield (
                scan.join(materialized_offsets, _FILE_SPLIT_COLUMNS)
                .withColumns(
                    {
                        name: F.col(name) + F.col("scan_id")
                        for name in ("line_no", id_col)
                    }
                )
                .drop("split_start", "scan_id")
            )
