"""Replay an archived table through a streaming job, for backfills and benchmarks."""

import math
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame

from postmood.operators.partitioning import estimated_bytes, estimate_parallelism
from postmood.sources.corpus import stream_corpus, write_corpus_chunks
from postmood.sources.folders import FileSystemClient, temporary_folder

REPLAY_BATCHES = 4
REPLAY_FILE_BYTES = 128 * 1024 * 1024
MAX_FILES_PER_CORE = 4
TABLE_BYTES_PER_STATE_PARTITION = 8 * 1024**3
# Object store modification times have one-second resolution.
_CLOCK_TICK_SECONDS = 1.1


@contextmanager
def replay_rows(
    df: DataFrame, order_by: Sequence[str] = (), batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Stream all rows of ``df`` in evenly sized batches, sequenced by ``order_by`` if given.

    A table that is large relative to the cluster is split into more than ``batches`` batches.
    """
    spark = df.sparkSession
    file_count = max(
        batches * estimate_parallelism(df, batches),
        estimated_bytes(df) // REPLAY_FILE_BYTES,
    )
    max_files_per_batch = MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_batch = min(math.ceil(file_count / batches), max_files_per_batch)
    with temporary_folder(spark, "replay") as input_folder:
        if order_by:
            with temporary_folder(spark, "ranges") as staging_folder:
                df.repartitionByRange(file_count, *order_by).write.parquet(
                    staging_folder, mode="append"
                )
                _publish_in_order(
                    FileSystemClient(spark, input_folder),
                    staging_folder,
                    input_folder,
                    files_per_batch,
                )
        else:
            df.repartition(file_count).write.parquet(input_folder, mode="append")
        reader = spark.readStream.schema(df.schema)
        yield reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_folder)


@contextmanager
def replay_files(
    df: DataFrame, order_by: str, files_per_batch: int = 1
) -> Iterator[DataFrame]:
    """Stream ``df`` through TSV files with headers, one file per ``file_id``."""
    with temporary_folder(df.sparkSession, "replay") as folder:
        write_corpus_chunks(df, folder, ["file_id"], order_by)
        columns = [*df.drop("file_id").columns, "file_id"]
        yield stream_corpus(df.sparkSession, folder, columns, files_per_batch)


def estimate_state_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed for one state store entry per row of a replayed table."""
    partitions_by_size = estimated_bytes(df) // TABLE_BYTES_PER_STATE_PARTITION
    return max(estimate_parallelism(df, REPLAY_BATCHES), partitions_by_size)


def _publish_in_order(
    fs: FileSystemClient, staging_folder: str, input_folder: str, files_per_batch: int
) -> None:
    """Move part files to ``input_folder`` batch by batch, as a file source reads the oldest first.

    Object stores ignore the modification times set here and use the time of the move, so their
    clock has to advance between batches.
    """
    part_files = sorted(
        fs.matching(f"{staging_folder}/part-*"),
        key=lambda path: int(re.search(r"/part-(\d+)[^/]*$", path)[1]),
    )
    first_mtime_seconds = int(time.time()) - len(part_files)
    for mtime_seconds, batch_files in enumerate(
        batched(part_files, files_per_batch), first_mtime_seconds
    ):
        for path in batch_files:
            target_path = f"{input_folder}/{path.rpartition('/')[2]}"
            fs.rename(path, target_path)
            fs.set_modified_millis(target_path, 1000 * mtime_seconds)
        if fs.modified_millis(target_path) != 1000 * mtime_seconds:
            time.sleep(_CLOCK_TICK_SECONDS)
