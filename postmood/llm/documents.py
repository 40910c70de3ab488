"""Shared helpers for document DataFrames, handling nulls, invalid UTF-8 and duplicate ids."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_BATCH_BYTES = 8_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to full texts, setting a small session batch size if none is configured.

    A task holds several off-heap copies of a batch, and Spark's default batch size is 64 MB.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)
    return df.mapInArrow(func, schema)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(*columns: str) -> Column:
    """Build a join key from id, text hash and ``columns``, to distinguish rows that share an id.

    Nulls inside a struct compare as equal, so rows with a null id can still be joined.
    """
    extra_cols = [F.col(name).cast("string").alias(name) for name in columns]
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
        *extra_cols,
    )


def columns_with_text(docs_df: DataFrame, text: Column) -> list[Column]:
    """Return the columns of ``docs_df`` with ``text`` replaced, unambiguous even after a join."""
    return [
        text.alias(name) if name == "text" else docs_df[f"`{name}`"]
        for name in docs_df.columns
    ]


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the lexicographically greatest text.

    In the common case of no duplicates, only the ids are shuffled.
    """
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    return valid_df.groupBy("doc_id").agg(F.max("text").alias("text"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the decimal ``doc_id`` hashes to ``fold`` by CRC-32. False for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
