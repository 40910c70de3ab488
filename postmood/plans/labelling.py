"""Queries that build, update and validate the labelled corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.draws import random_bucket
from postmood.functions.valence import CATEGORIES, sentiment_category
from postmood.jobs.labelling import (
    LABEL_COLUMNS,
    LabelledPosts,
    StoredCorpus,
    label_folder,
)
from postmood.operators.rows import newest_copies
from postmood.sources.corpus import CORPUS_COLUMNS
from postmood.sources.delimited import CSV, write_delimited
from postmood.sources.folders import scratch_folder, temporary_folder
from postmood.sources.resources import load_labeller
from postmood.sources.tables import read_table, read_texts

NUM_LOADS = 3


def label_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw posts to CSV and run the labelling job to produce corpus files."""
    with temporary_folder(spark, "exports") as export_dir:
        write_delimited(read_texts(spark, data_dir, "raw_posts"), export_dir, CSV)
        return label_folder(
            spark, export_dir, data_dir, scratch_folder(spark, "corpus")
        )


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's latest record and source row count, so reports do not double count."""
    return newest_copies(
        read_table(spark, data_dir, "raw_posts"), row_count=F.count("*")
    )


def label_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw posts in incremental loads and upsert them into a table with one row per post.

    Records are assigned to loads at random, so versions of a post can arrive out of order.
    """
    posts_df = read_table(spark, data_dir, "raw_posts")
    labeller = load_labeller(spark, data_dir)
    table = LabelledPosts(spark, scratch_folder(spark, "labelled"))
    load_bucket = random_bucket(
        NUM_LOADS, "load", 0, "post_id", "collected_at", "like_count"
    )
    for load_no in range(1, NUM_LOADS + 1):
        table.add_load(posts_df.filter(load_bucket == load_no), labeller)
    return table.read().select("post_id", "collected_at", *LABEL_COLUMNS)


def relabel_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel a stored copy of the corpus with the current word lists and flag changed labels."""
    corpus = StoredCorpus(spark, scratch_folder(spark, "corpus"))
    corpus.store(read_texts(spark, data_dir, "labelled_posts"))
    corpus.relabel(load_labeller(spark, data_dir, "raw_data"))
    return corpus.read().drop("raw_data")


def validate_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation failure: missing values, invalid scores or invalid labels."""
    sentiment = F.col("sentiment")
    category = F.col("category")
    in_range = sentiment.between(-1, 1)
    is_known = category.isin(*CATEGORIES)
    checks = {
        **{f"null_{name}": F.isnull(name) for name in CORPUS_COLUMNS},
        "blank_tokens": ~F.col("tokens").rlike(r"\S"),
        "score_out_of_range": ~in_range,
        "unknown_category": ~is_known,
        "category_mismatch": in_range
        & is_known
        & (category != sentiment_category(sentiment)),
    }
    violations = F.array(*[F.when(failed, name) for name, failed in checks.items()])
    return (
        read_table(spark, data_dir, "labelled_posts")
        .select("row_id", F.explode(violations).alias("problem"))
        .filter("problem is not null")
    )
