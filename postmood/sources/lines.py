"""Read and write corpus files as lines keyed by ``file_path`` and ``line_no``.

Lines are numbered by position. A subset of a file, such as its quarantined lines, preserves the
original line numbers in the *numbered* format, which prefixes each line with its number and a tab.
Both formats are splittable across tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postmood.operators.partitioning import partition_per_key
from postmood.sources.positions import numbered_file_rows, with_file_split


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    numbered: bool = False,
) -> DataFrame:
    """Read files as ``line_text`` rows in batch or streaming mode, as input to ``located_lines``."""
    reader = reader.option("recursiveFileLookup", True)
    if not numbered:
        return with_file_split(reader.text(paths)).withColumnRenamed(
            "value", "line_text"
        )
    line_no, line_text = (F.split("value", "\t", 2)[i] for i in range(2))
    return reader.text(paths, lineSep="\n").select(
        "_metadata.file_path",
        line_no.cast("bigint").alias("line_no"),
        line_text.alias("line_text"),
    )


@contextmanager
def located_lines(source_df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``file_path``, ``line_no`` and ``line_text`` for a file scan or micro-batch.

    The result is scoped to the ``with`` block.
    """
    if "line_no" in source_df.columns:
        yield source_df
    else:
        with numbered_file_rows(source_df) as lines:
            yield lines.select("file_path", "line_no", "line_text")


def write_numbered_lines(lines: DataFrame, output_dir: str) -> None:
    """Append ``lines`` to ``output_dir`` in the numbered format, one file per ``file_id``."""
    (
        partition_per_key(lines, ["file_id"])
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", F.concat_ws("\t", "line_no", "line_text"))
        .write.partitionBy("file_id")
        .mode("append")
        .text(output_dir)
    )


def extract_file_id_from_path() -> Column:
    """Extract the ``file_id`` partition value from a path written by ``write_numbered_lines``."""
    return F.regexp_extract("file_path", r"/file_id=(-?\d+)/[^/]*$", 1).cast("bigint")
