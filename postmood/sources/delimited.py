"""Lossless readers and writers for CSV and TSV files with headers.

Spark's defaults trim fields, split values at line breaks and conflate nulls with empty strings.
Here null is an empty field, an empty string is a pair of quotes, and quoted fields may span lines.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postmood.operators.partitioning import partition_per_key
from postmood.sources.folders import replacing

Dialect = dict[str, str]
Paths = str | Sequence[str]

# Raw exports escape quotes by doubling them (RFC 4180); corpus files escape them with a backslash.
CSV: Dialect = {"sep": ",", "escape": '"', "charToEscapeQuoteEscaping": '"'}
TSV: Dialect = {"sep": "\t", "escape": "\\", "charToEscapeQuoteEscaping": "\\"}

# Merge into a dialect when no field contains a line break, to make files splittable across tasks.
SINGLE_LINE: Dialect = {"multiLine": "false"}

# Corrupt record column: holds the raw text of each malformed record in a tolerant read.
MALFORMED = "malformed_record"
SHORT, WHOLE, LONG = "short", "whole", "long"

# Multiline files are not splittable and are each read by a single task, so cap their size.
MAX_ROWS_PER_FILE = 500_000

_INFERRED_TYPES = ("bigint", "double", "boolean", "date")
_LOSSLESS_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def get_reader_options(dialect: Dialect) -> dict[str, str]:
    """Return the CSV options for batch and streaming readers.

    Reads fail fast if a header or row does not match the schema. Continuing would silently lose
    rows, because an unmatched quote consumes the lines after it.
    """
    return {
        **_LOSSLESS_OPTIONS,
        "multiLine": "true",
        **dialect,
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Use a random sentinel that matches no real value, so only unquoted empty fields are null.
        "nullValue": uuid.uuid4().hex,
        "emptyValue": "",
    }


def read_delimited(
    spark: SparkSession,
    paths: Paths,
    dialect: Dialect = TSV,
    schema: StructType | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Read files or directories into one DataFrame. Without a schema, all columns are strings.

    A ``tolerant`` read uses PERMISSIVE mode to keep malformed records: missing or unparseable fields
    are null, extra fields are ignored, and an added ``MALFORMED`` column holds the raw record.
    """
    reader = spark.read.options(**get_reader_options(dialect))
    if tolerant:
        base_schema = schema or reader.csv(to_path_list(paths)).schema
        schema = StructType([*base_schema, StructField(MALFORMED, StringType())])
        reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED, columnPruning=False
        )
    return reader.csv(to_path_list(paths), schema=schema)


def classify_record_shape(expected_count: int, dialect: Dialect) -> Column:
    """Classify a record from a tolerant read as ``SHORT``, ``LONG`` or ``WHOLE`` by field count."""
    separator = dialect["sep"]
    quoted_content_pattern = (
        '[^"]++|""' if dialect["escape"] == '"' else r'[^"\\]++|\\.'
    )
    unquoted_text = F.regexp_replace(
        MALFORMED, f'(?s)(?<![^{separator}])"(?:{quoted_content_pattern})*+"?', ""
    )
    field_count = F.regexp_count(unquoted_text, F.lit(separator)) + 1
    return (
        F.when(F.isnull(MALFORMED), WHOLE)
        .when(field_count > expected_count, LONG)
        .otherwise(SHORT)
    )


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to the first type that round-trips all its values exactly.

    Unlike CSV schema inference, this is lossless: a column containing 007 stays a string.
    """
    if not columns:
        return df
    candidates = [(name, dtype) for name in columns for dtype in _INFERRED_TYPES]
    round_trip_checks = [
        F.expr(
            f"every(string(try_cast(`{name}` as {dtype})) <=> `{name}`) and count(`{name}`) > 0"
        )
        for name, dtype in candidates
    ]
    safe_casts = [
        cast
        for cast, is_lossless in zip(candidates, df.agg(*round_trip_checks).first())
        if is_lossless
    ]
    return df.withColumns(
        {name: F.col(f"`{name}`").cast(dtype) for name, dtype in safe_casts[::-1]}
    )


def read_raw_exports(
    spark: SparkSession, paths: Paths, dialect: Dialect = CSV, tolerant: bool = False
) -> DataFrame:
    """Read CSV exports of raw posts as strings. A ``content`` column is required."""
    posts = read_delimited(spark, paths, dialect, tolerant=tolerant)
    if "content" not in posts.columns:
        raise ValueError(
            f"{paths} has no 'content' column; its header names {posts.columns}."
        )
    return posts


def write_delimited(df: DataFrame, output_dir: str, dialect: Dialect = TSV) -> None:
    """Write files with headers, overwriting ``output_dir``, which must be new or a prior output."""
    options = {**_LOSSLESS_OPTIONS, **dialect, "maxRecordsPerFile": MAX_ROWS_PER_FILE}
    with replacing(df.sparkSession, output_dir):
        df.write.options(**options).csv(output_dir, mode="overwrite")


def write_chunks(
    df: DataFrame,
    output_dir: str,
    partition_columns: Sequence[str],
    order_by: str,
    partition_values: Sequence[tuple] | None = None,
) -> None:
    """Overwrite ``output_dir`` with one TSV file per partition, each written by its own task.

    Files include a header. Partition columns become directories such as ``chunk_no=3``, which
    readers restore through partition discovery. Pass ``partition_values`` if they are known.
    """
    with replacing(df.sparkSession, output_dir):
        (
            partition_per_key(df, partition_columns, partition_values)
            .sortWithinPartitions(*partition_columns, order_by)
            .write.partitionBy(*partition_columns)
            .options(
                **_LOSSLESS_OPTIONS,
                **TSV,
                partitionOverwriteMode="static",
                maxRecordsPerFile=0,
            )
            .csv(output_dir, mode="overwrite")
        )
