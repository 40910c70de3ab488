"""Deterministic train/test splits, folds, samples and chunks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.chunks import balanced_chunk, contiguous_chunk
from postmood.functions.draws import random_bucket, uniform_draw
from postmood.operators.ordering import NumberedRows, number_rows

TRAIN_SHARE = 0.7
SPLIT_SEED = 100
SAMPLE_SEED = 42
FOLDS = 3
CHUNKS = 20
# Number of salt buckets used when numbering duplicates, so that they do not form a hot key.
PILES = 4096

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def with_content_key(
    rows: DataFrame, content: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Add a ``content_key`` for sampling rows identified only by their file ``position``.

    The key hashes the ``content`` columns and the row's number among its duplicates. The set of
    keys is thus independent of row order and file layout, and duplicates are sampled separately.
    """
    salted_key = ["_content", "_pile"]
    salted_df = rows.withColumns(
        {
            "_content": F.xxhash64(
                F.to_json(F.struct(*[f"`{name}`" for name in sorted(content)]))
            ),
            "_pile": F.pmod(F.xxhash64(*position), F.lit(PILES)),
        }
    )
    running_count = F.sum("count").over(Window.partitionBy("_content").orderBy("_pile"))
    bucket_offset = (running_count - F.col("count")).alias("_from")
    offsets_df = (
        salted_df.groupBy(*salted_key).count().select(*salted_key, bucket_offset)
    )
    dup_no = F.col("_from") + F.row_number().over(
        Window.partitionBy(*salted_key).orderBy(*position)
    )
    keyed_df = salted_df.join(offsets_df, salted_key).withColumn(
        "content_key", F.xxhash64("_content", dup_no)
    )
    return keyed_df.drop(*salted_key, "_from")


def with_split(
    rows: DataFrame,
    key: str = "row_id",
    train_ratio: float = TRAIN_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'test'. Rows with the same key get the same split."""
    is_train = uniform_draw("split", seed, key) < train_ratio
    return rows.withColumn("split", F.when(is_train, "train").otherwise("test"))


def with_folds(
    rows: DataFrame, folds: int = FOLDS, key: str = "row_id", seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``fold`` column from 1 to ``folds``, assigned independently of the train/test split."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}.")
    return rows.withColumn("fold", random_bucket(folds, "fold", seed, key))


def sample_exact(
    rows: DataFrame, size: int, key: str = "row_id", seed: int = SAMPLE_SEED
) -> NumberedRows:
    """Sample ``size`` rows (or all, if fewer) without replacement, numbered by ``draw_no``.

    The rows with the lowest random values are selected. Only rows below a threshold are sorted.
    The threshold almost always admits enough rows and is raised if it does not.
    """
    row_count = rows.count()
    size = min(size, row_count)
    random_df = rows.withColumn("_draw", uniform_draw("sample", seed, key))
    threshold = (size + 5 * math.sqrt(size) + 10) / max(row_count, 1)
    while True:
        ranked = number_rows(
            random_df.filter(F.col("_draw") < threshold), ["_draw", key], "draw_no"
        )
        if ranked.row_count >= size:
            return NumberedRows(
                ranked.rows.filter(F.col("draw_no") <= size).drop("_draw"), size
            )
        threshold *= 2


def split_contiguous(
    rows: DataFrame, chunks: int = CHUNKS, key: str = "row_id"
) -> NumberedRows:
    """Add ``row_num`` in key order and ``chunk_no``; the last chunk takes the remainder."""
    return _split_into_chunks(rows, chunks, key, contiguous_chunk)


def split_balanced(
    rows: DataFrame, chunks: int = CHUNKS, key: str = "row_id"
) -> NumberedRows:
    """Add ``row_num`` in key order and ``chunk_no``; chunk sizes differ by at most one."""
    return _split_into_chunks(rows, chunks, key, balanced_chunk)


def _split_into_chunks(
    rows: DataFrame,
    chunks: int,
    key: str,
    assign_chunk: Callable[[Column, int, int], Column],
) -> NumberedRows:
    if chunks < 1:
        raise ValueError(f"Rows cannot be cut into {chunks} chunks.")
    numbered_df, row_count = number_rows(rows, [key])
    chunk_no = assign_chunk(F.col("row_num"), row_count, chunks)
    return NumberedRows(numbered_df.withColumn("chunk_no", chunk_no), row_count)
