"""Utilities for Hadoop-compatible file systems and scratch space shared across the cluster."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OWNERSHIP_MARKER = "_WRITTEN_BY_POSTMOOD"

# Staging files left by an interrupted write, and outputs of a completed one: markers, part files,
# partition directories and the two directories of a saved MLlib model.
_STAGING_FILE_PATTERN = re.compile(r"_temporary|\.spark-staging-.*")
_OUTPUT_FILE_PATTERN = re.compile(
    rf"{OWNERSHIP_MARKER}|_SUCCESS|part-.*\.csv.*|\w+=.*|metadata|stages"
)


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not offer."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified_millis(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def set_modified_millis(self, path: str, millis: int) -> None:
        self._system.setTimes(self._path(path), millis, -1)

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}.")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which outlives the loss of any executor.

    Each application has one folder there, so what it leaves can be expired once it has ended.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postmood-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/postmood-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the ``with`` block exits."""
    temp_dir = scratch_folder(spark, prefix)
    fs = FileSystemClient(spark, temp_dir)
    hadoop_path = fs._path(temp_dir)
    fs._system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs._system.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, truncating its lineage."""
    return _read_back_parquet(df, scratch_folder(df.sparkSession, prefix))


@contextmanager
def materialized(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but deletes the table when the ``with`` block exits."""
    with temporary_folder(df.sparkSession, prefix) as temp_dir:
        yield _read_back_parquet(df, f"{temp_dir}/rows")


def validate_no_input_overlap(
    spark: SparkSession, output_dir: str, input_paths: Sequence[str | None]
) -> None:
    """Raise ``ValueError`` if overwriting ``output_dir`` would delete any of the input paths."""
    output_prefix = (
        FileSystemClient(spark, output_dir).qualified(output_dir).rstrip("/") + "/"
    )
    for path in filter(None, input_paths):
        if (FileSystemClient(spark, path).qualified(path) + "/").startswith(
            output_prefix
        ):
            raise ValueError(
                f"Writing to {output_dir} would overwrite the input {path}."
            )


@contextmanager
def replacing(spark: SparkSession, output_dir: str) -> Iterator[None]:
    """Check that ``output_dir`` is safe to overwrite, and add the ownership marker after the write.

    Ignoring staging files, an existing directory must be empty, or contain the marker and only
    recognized output files.
    """
    fs = FileSystemClient(spark, output_dir)
    marker_path = f"{output_dir}/{OWNERSHIP_MARKER}"
    if fs.is_file(output_dir):
        raise FileExistsError(
            f"Not overwriting a file: {output_dir} is not an earlier output."
        )
    has_marker = fs.exists(marker_path)
    for entry in fs.matching(f"{output_dir}/*"):
        name = entry.rpartition("/")[2]
        if not (
            _STAGING_FILE_PATTERN.fullmatch(name)
            or (has_marker and _OUTPUT_FILE_PATTERN.fullmatch(name))
        ):
            raise FileExistsError(
                f"Not overwriting {output_dir}: {entry} is not an earlier output."
            )
    yield
    fs.touch(marker_path)


def _read_back_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
