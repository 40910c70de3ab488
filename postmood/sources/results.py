"""Result tables on plain Parquet with atomic, idempotent writes.

Every write goes to a new directory, and readers only use directories with Spark's ``_SUCCESS``
marker. An interrupted write therefore leaves the table unchanged, and retrying a committed write is
a no-op. A table supports one writer at a time. Data is never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postmood.session import create_empty_df
from postmood.sources.folders import FileSystemClient


class AppendTable:
    """An append-only table of numbered parts. Streams use the batch number as the part number."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._folder = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = FileSystemClient(spark, path)

    def parts(self) -> dict[int, str]:
        """Return the directory of each committed part, keyed and ordered by part number."""
        return self._finished("*")

    def parts_after(self, part_no: int) -> dict[int, str]:
        """Return the committed parts after ``part_no`` without scanning the other parts."""
        later_parts = ",".join(
            str(number) for number in self._begun() if number > part_no
        )
        return self._finished("{" + later_parts + "}") if later_parts else {}

    def last_part(self) -> dict[int, str]:
        """Return the latest committed part, if any, without scanning earlier parts."""
        return next(
            filter(None, map(self._finished, sorted(self._begun(), reverse=True))), {}
        )

    def next_part(self) -> int:
        return max(self.last_part(), default=-1) + 1

    def has(self, part_no: int) -> bool:
        return bool(self._finished(part_no))

    def append(self, df: DataFrame, part_no: int) -> bool:
        """Write ``df`` as a part. Skip the write and return False if it is already committed."""
        if self.has(part_no):
            return False
        (
            df.select(*self._schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self._folder}/n{part_no}/{uuid.uuid4().hex}")
        )
        return True

    def read(self) -> DataFrame:
        return self.read_parts(list(self.parts().values()))

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _begun(self) -> list[int]:
        paths = self._files.matching(f"{self._folder}/n[0-9]*")
        return [int(path.rpartition("/n")[2]) for path in paths]

    def _finished(self, part_glob: int | str) -> dict[int, str]:
        """Return the committed parts whose number matches a glob pattern."""
        markers = self._files.matching(f"{self._folder}/n{part_glob}/*/_SUCCESS")
        paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return dict(sorted((int(path.split("/")[-2][1:]), path) for path in paths))


class BatchLog:
    """A log with one row per micro-batch, such as its timings. Writes do not run a Spark job."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = path
        self._schema = StructType.fromDDL(schema)
        self._files = FileSystemClient(spark, path)

    def has(self, batch_no: int) -> bool:
        return self._files.exists(f"{self._folder}/{batch_no}.json")

    def record(self, batch_no: int, row: Sequence[int | float | datetime]) -> None:
        """Write a batch's row to a temporary file that readers skip, then commit by renaming it."""
        fields = dict(zip(self._schema.names, row, strict=True))
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        self._files.write_text(
            temp_path, json.dumps(fields, default=datetime.isoformat)
        )
        self._files.rename(temp_path, f"{self._folder}/{batch_no}.json")

    def read(self) -> DataFrame:
        if not self._files.exists(self._folder):
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).json(self._folder, mode="FAILFAST")


class SnapshotTable:
    """A table that is fully replaced on each write. Suited to updates that affect most rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._versions = AppendTable(spark, path, schema)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from ``read()``."""
        self._versions.append(df, self._versions.next_part())

    def read(self) -> DataFrame:
        return self._versions.read_parts(list(self._versions.last_part().values()))


class UpsertTable:
    """A merge-on-read table with one row per key. Upsert cost depends only on the incoming rows.

    ``merge_fn`` reduces rows to one per key and must be commutative and associative, like sum or
    max. Upserts are stored as deltas and merged on read. They are periodically compacted into a
    new base snapshot, once they are large enough to justify rewriting the previous one.
    """

    FOLD_EVERY = 32
    FOLD_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._upserts = AppendTable(spark, f"{path}/upserts", schema)
        self._bases = AppendTable(spark, f"{path}/bases", schema)
        self._files = FileSystemClient(spark, path)
        self._combine = merge_fn

    def upsert(self, df: DataFrame, upsert_no: int | None = None) -> bool:
        """Upsert ``df``, or skip it and return False if ``upsert_no`` is already committed.

        Upsert numbers must increase monotonically.
        """
        if upsert_no is None:
            upsert_no = self._upserts.next_part()
        is_new = self._upserts.append(df, upsert_no)
        if (upsert_no + 1) % self.FOLD_EVERY == 0:
            self._fold()
        return is_new

    def read(self) -> DataFrame:
        base_paths, deltas = self._current_parts()
        return self._combine(self._upserts.read_parts([*base_paths, *deltas.values()]))

    def _fold(self) -> None:
        base_paths, deltas = self._current_parts()
        delta_bytes = sum(map(self._files.size, deltas.values()))
        if deltas and delta_bytes >= self.FOLD_SHARE * sum(
            map(self._files.size, base_paths)
        ):
            self._bases.append(self.read(), max(deltas))

    def _current_parts(self) -> tuple[list[str], dict[int, str]]:
        """Return the latest base snapshot, numbered by its last upsert, and all later upserts."""
        base = self._bases.last_part()
        return list(base.values()), self._upserts.parts_after(max(base, default=-1))
