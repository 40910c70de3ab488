"""Labelled corpus files: tab-separated text, tokens, score and category, with optional ids."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from postmood.operators import shards
from postmood.sources import delimited
from postmood.sources.delimited import MALFORMED, TSV, Dialect, Paths
from postmood.sources.folders import materialized, validate_no_input_overlap
from postmood.sources.positions import numbered_file_rows, with_file_split

CORPUS_COLUMNS = shards.FIELDS

# Columns that have a different name in the corpus file header.
_COLUMN_TO_HEADER = {"raw_data": "rawData", "category": "Category"}
_HEADER_TO_COLUMN = {header: column for column, header in _COLUMN_TO_HEADER.items()}

# Data types of the non-string columns.
_COLUMN_TYPES = {
    "sentiment": DoubleType(),
    "row_id": LongType(),
    "row_num": LongType(),
    "draw_no": LongType(),
    "post_id": LongType(),
    "file_id": LongType(),
    "line_no": LongType(),
    "record_count": LongType(),
    "chunk_no": IntegerType(),
    "batch_size": IntegerType(),
    "arrived_at": TimestampNTZType(),
    "posted_at": TimestampNTZType(),
}


def write_corpus(rows: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with corpus files."""
    delimited.write_delimited(rows.withColumnsRenamed(_COLUMN_TO_HEADER), output_dir)


def write_corpus_chunks(
    rows: DataFrame,
    output_dir: str,
    partition_columns: Sequence[str],
    order_by: str,
    partition_values: Sequence[tuple] | None = None,
) -> None:
    """Overwrite ``output_dir`` with partitioned corpus files using ``delimited.write_chunks``."""
    renamed_df = rows.withColumnsRenamed(_COLUMN_TO_HEADER)
    delimited.write_chunks(
        renamed_df, output_dir, partition_columns, order_by, partition_values
    )


def infer_corpus_columns(
    spark: SparkSession, paths: Paths, dialect: Dialect = TSV
) -> list[str]:
    """Infer column names from the header and partition directories of existing files."""
    header_names = delimited.read_delimited(spark, paths, dialect).columns
    return [_HEADER_TO_COLUMN.get(name, name) for name in header_names]


def read_corpus(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str] | None = None,
    dialect: Dialect = TSV,
) -> DataFrame:
    """Read corpus files into a DataFrame with fixed types. ``columns`` defaults to the header's."""
    schema = _build_file_schema(columns or infer_corpus_columns(spark, paths, dialect))
    return delimited.read_delimited(spark, paths, dialect, schema).withColumnsRenamed(
        _HEADER_TO_COLUMN
    )


@contextmanager
def staged_corpus(
    spark: SparkSession,
    paths: Paths,
    dialect: Dialect = TSV,
    quarantine_dir: str | None = None,
    columns: Sequence[str] | None = None,
) -> Iterator[DataFrame]:
    """Parse corpus files once into a staging table scoped to the ``with`` block.

    If the files have no ``row_id``, it is assigned by file name and position. Malformed records
    raise an error unless ``quarantine_dir`` is set, in which case that directory is overwritten
    with those records and their source file paths.
    """
    columns = columns or infer_corpus_columns(spark, paths, dialect)
    source_df = delimited.read_delimited(
        spark, paths, dialect, _build_file_schema(columns), bool(quarantine_dir)
    )
    source_df = with_file_split(source_df).withColumnsRenamed(_HEADER_TO_COLUMN)
    has_row_id = "row_id" in columns
    with (
        materialized(source_df, "corpus")
        if has_row_id
        else numbered_file_rows(source_df)
    ) as records:
        if quarantine_dir:
            validate_no_input_overlap(
                spark, quarantine_dir, delimited.to_path_list(paths)
            )
            malformed_df = records.filter(F.isnotnull(MALFORMED)).select(
                "file_path", MALFORMED
            )
            delimited.write_delimited(malformed_df, quarantine_dir)
            print(f"Quarantined {malformed_df.count()} malformed records.")
            records = records.filter(F.isnull(MALFORMED))
        output_columns = columns if has_row_id else ["row_id", *columns]
        yield records.select(*[f"`{name}`" for name in output_columns])


def stream_corpus(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = CORPUS_COLUMNS,
    files_per_batch: int | None = 1,
    dialect: Dialect = TSV,
) -> DataFrame:
    """Stream corpus files from ``input_dir`` with a fixed schema, oldest first.

    If ``files_per_batch`` is None, each micro-batch reads all available files.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(_build_file_schema(columns))
        .options(**delimited.get_reader_options(dialect), **rate_limit_options)
        .csv(input_dir)
        .withColumnsRenamed(_HEADER_TO_COLUMN)
    )


def stream_corpus_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Like ``stream_corpus``, but tolerates malformed files and emits one row per data line.

    Wrapped lines are repaired. For an unrepairable line, ``raw_data`` is the text before its
    first tab.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir
    )
    status = F.col("status")
    fallback_text = F.when(
        status == shards.QUARANTINED, F.substring_index("line_text", "\t", 1)
    )
    return (
        lines.toDF("line_text")
        .transform(shards.make_line_parser())
        .filter(status != shards.SKIPPED)
        .withColumn("raw_data", F.coalesce(fallback_text, "raw_data"))
        .select(*CORPUS_COLUMNS)
    )


def _build_file_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField(
                _COLUMN_TO_HEADER.get(name, name), _COLUMN_TYPES.get(name, StringType())
            )
            for name in columns
        ]
    )
