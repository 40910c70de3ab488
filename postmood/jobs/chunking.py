"""Split a corpus into chunk files for replay through the scoring stream."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.chunks import balanced_chunk
from postmood.operators.sampling import (
    CHUNKS,
    SAMPLE_SEED,
    sample_exact,
    split_contiguous,
)
from postmood.sources.corpus import (
    CORPUS_COLUMNS,
    read_corpus,
    staged_corpus,
    write_corpus_chunks,
)
from postmood.sources.delimited import (
    TSV,
    Dialect,
    Paths,
    to_path_list,
    with_inferred_types,
)
from postmood.sources.folders import validate_no_input_overlap

BATCH_SIZES = (1, 10, 50, 100, 200, 500)


def rechunk_files(
    spark: SparkSession,
    input_files: Paths,
    output_dir: str,
    num_chunks: int = CHUNKS,
    dialect: Dialect = TSV,
    quarantine: str | None = None,
) -> DataFrame:
    """Read delimited files as one table and split it into chunk files.

    Types are inferred for columns outside the corpus schema without altering their serialized text.
    If ``quarantine`` is set, malformed records are written there instead of failing the job.
    """
    validate_no_input_overlap(
        spark, output_dir, [*to_path_list(input_files), quarantine]
    )
    with staged_corpus(spark, input_files, dialect, quarantine) as df:
        extra_cols = [
            name for name, dtype in df.drop(*CORPUS_COLUMNS).dtypes if dtype == "string"
        ]
        return write_contiguous_chunks(
            with_inferred_types(df, extra_cols), output_dir, num_chunks
        )


def write_contiguous_chunks(
    df: DataFrame, output_dir: str, num_chunks: int = CHUNKS
) -> DataFrame:
    """Overwrite ``output_dir`` with contiguous ``row_id`` ranges and return the rows as read back.

    Each chunk is always written as one file by one task, so raise ``num_chunks`` for large corpora.
    """
    chunked_df = split_contiguous(df.drop("row_num", "chunk_no"), num_chunks).rows
    chunk_keys = [(chunk_no,) for chunk_no in range(1, num_chunks + 1)]
    write_corpus_chunks(chunked_df, output_dir, ["chunk_no"], "row_num", chunk_keys)
    stored_df = read_corpus(df.sparkSession, output_dir, chunked_df.columns)
    return stored_df.select(
        *[F.col(f"`{name}`").cast(dtype) for name, dtype in chunked_df.dtypes]
    )


def sample_files(
    spark: SparkSession,
    corpus_files: Paths,
    output_dir: str,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    num_chunks: int = CHUNKS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Read corpus files and sample them with ``write_batch_samples``."""
    validate_no_input_overlap(spark, output_dir, to_path_list(corpus_files))
    with staged_corpus(spark, corpus_files) as df:
        return write_batch_samples(df, output_dir, batch_sizes, num_chunks, seed)


def write_batch_samples(
    df: DataFrame,
    output_dir: str,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    num_chunks: int = CHUNKS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Overwrite ``output_dir`` with ``num_chunks`` files of each batch size, one folder per size.

    One sample is drawn for the largest batch size, and smaller sizes use a prefix of it. Files
    have fewer rows if the corpus is too small. Returns the rows as read back.
    """
    sample_df, sample_count = sample_exact(
        df.drop("draw_no", "batch_size", "chunk_no"),
        max(batch_sizes) * num_chunks,
        seed=seed,
    )
    draw_no = F.col("draw_no")

    def assign_chunk(batch_size: int) -> Column:
        row_count = min(batch_size * num_chunks, sample_count)
        chunk_key = F.struct(
            F.lit(batch_size).alias("batch_size"),
            balanced_chunk(draw_no, row_count, num_chunks).alias("chunk_no"),
        )
        return F.when(draw_no <= row_count, chunk_key)

    sizes = sorted(set(batch_sizes))
    chunked_df = sample_df.select(
        "*", F.inline(F.array_compact(F.array(*map(assign_chunk, sizes))))
    )
    chunk_keys = list(product(sizes, range(1, num_chunks + 1)))
    write_corpus_chunks(
        chunked_df, output_dir, ["batch_size", "chunk_no"], "draw_no", chunk_keys
    )
    return read_corpus(df.sparkSession, output_dir, chunked_df.columns)
