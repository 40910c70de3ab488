"""File format round trips and replay file generation for the scoring stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.jobs.chunking import rechunk_files, write_batch_samples
from postmood.operators.sampling import split_balanced
from postmood.sources.corpus import read_corpus, write_corpus
from postmood.sources.delimited import CSV, read_raw_exports, write_delimited
from postmood.sources.folders import scratch_folder, temporary_folder
from postmood.sources.tables import read_table, read_texts

MIN_EXPORT_FILES = 3


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw posts through CSV as strings, without dropping or splitting rows."""
    posts_df = read_texts(spark, data_dir, "raw_posts")
    if posts_df.rdd.getNumPartitions() < MIN_EXPORT_FILES:
        posts_df = posts_df.repartition(MIN_EXPORT_FILES)
    export_dir = scratch_folder(spark, "exports")
    write_delimited(posts_df, export_dir, CSV)
    return read_raw_exports(spark, export_dir).drop("posted_at", "collected_at")


def write_labelled_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled corpus to TSV and read it back unchanged."""
    corpus_df = read_texts(spark, data_dir, "labelled_posts")
    corpus_dir = scratch_folder(spark, "corpus")
    write_corpus(corpus_df, corpus_dir)
    return read_corpus(spark, corpus_dir, corpus_df.columns)


def rechunk_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the corpus as 20 files of contiguous rows and return each row's chunk assignment."""
    with temporary_folder(spark, "corpus") as corpus_dir:
        write_corpus(read_texts(spark, data_dir, "labelled_posts"), corpus_dir)
        chunks_df = rechunk_files(spark, corpus_dir, scratch_folder(spark, "chunks"))
    return chunks_df.select("row_id", "row_num", "chunk_no", "sentiment", "category")


def balanced_chunk_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row ranges that split the corpus into 20 balanced chunks for distributing work."""
    return (
        split_balanced(read_table(spark, data_dir, "labelled_posts"))
        .rows.groupBy("chunk_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_num").alias("first_row_num"),
            F.max("row_num").alias("last_row_num"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def sample_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 20 sample files per benchmark batch size and return the row assignments."""
    corpus_df = read_table(spark, data_dir, "labelled_posts")
    samples_df = write_batch_samples(corpus_df, scratch_folder(spark, "samples"))
    return samples_df.select("batch_size", "draw_no", "chunk_no", "row_id")
