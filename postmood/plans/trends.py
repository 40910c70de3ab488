"""Sentiment by topic, day, author and hashtag. Posts are deduplicated to their latest version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.functions.arrays import evaluate_once
from postmood.functions.text import hashtags, join_tokens, text_words
from postmood.functions.valence import NEGATIVE, NEUTRAL, POSITIVE, category_counts
from postmood.operators.rows import newest_copies, top_per_group
from postmood.sources.resources import load_lexicon
from postmood.sources.tables import read_table

ROLLING_WINDOW_DAYS = 7
TOP_POLAR_POSTS = 10
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The inverse of the quantile sketch's rank error.
QUANTILE_ACCURACY = 1000


def sentiment_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily category counts, mean sentiment and a 7-day rolling mean for each topic."""
    daily_stats = (
        _score_latest_posts(spark, data_dir)
        .filter("posted_at is not null")
        .groupBy("topic", F.to_date("posted_at").alias("post_date"))
        .agg(
            *category_counts(F.col("category")),
            F.sum("sentiment").alias("total"),
            F.count("*").alias("posts"),
        )
    )
    rolling_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )
    mean_columns = {
        "mean_sentiment": F.col("total") / F.col("posts"),
        "week_mean_sentiment": F.sum("total").over(rolling_window)
        / F.sum("posts").over(rolling_window),
    }
    return daily_stats.withColumns(mean_columns).drop("total", "posts")


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment and distinct texts per author, to check if a few dominate the labels.

    Posts are pre-aggregated by text to avoid skew from high-volume authors. An author's exact
    median then needs only a count for each of the 20,001 possible scores.
    """
    text_hash = F.unhex(F.sha2(join_tokens("words"), 256))
    text_counts = (
        _score_latest_posts(spark, data_dir)
        .filter("author_id is not null")
        .groupBy("author_id", text_hash, "sentiment", "category")
        .agg(F.count("*").alias("posts"))
    )
    post_count = F.col("posts")
    return text_counts.groupBy("author_id").agg(
        F.sum(post_count).alias("post_count"),
        F.count("*").alias("distinct_texts"),
        *[
            F.sum(F.when(F.col("category") == category, post_count).otherwise(0)).alias(
                f"{category.lower()}_count"
            )
            for category in (NEGATIVE, POSITIVE)
        ],
        (F.sum(F.col("sentiment") * post_count) / F.sum(post_count)).alias(
            "mean_sentiment"
        ),
        F.percentile("sentiment", 0.5, post_count).alias("median_sentiment"),
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, author counts and sentiment by hashtag. Only scores posts with a '#'."""
    return (
        _score_latest_posts(spark, data_dir)
        .filter(F.col("content").contains("#"))
        .select("*", F.explode(hashtags("content")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("author_id").alias("author_count"),
            *category_counts(F.col("category"), (NEGATIVE, POSITIVE)),
            F.avg("sentiment").alias("mean_sentiment"),
        )
    )


def most_polar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's ten most negative and ten most positive posts, breaking ties by likes."""
    polar_posts = _score_latest_posts(spark, data_dir).filter(
        F.col("category") != NEUTRAL
    )
    order_by = F.abs("sentiment").desc(), F.desc_nulls_last("like_count"), "post_id"
    return top_per_group(
        polar_posts, ["topic", "category"], order_by, TOP_POLAR_POSTS
    ).select("topic", "category", "place", "post_id", "sentiment", "content")


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment quantiles per topic using mergeable quantile sketches."""
    approx_quantiles = F.percentile_approx(
        "sentiment", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    posts = _score_latest_posts(spark, data_dir)
    return posts.groupBy("topic").agg(
        F.count("*").alias("post_count"), *quantile_columns
    )


def _score_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each post with ``words``, ``sentiment`` and ``category``."""
    return (
        newest_copies(read_table(spark, data_dir, "raw_posts"))
        .select("*", evaluate_once(text_words("content")).alias("words"))
        .transform(load_lexicon(spark, data_dir).score(F.col("words")))
    )
