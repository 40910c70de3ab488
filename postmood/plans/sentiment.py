"""Lexicon-based sentiment scoring and diagnostics for raw posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import text_words
from postmood.functions.valence import category_counts, sentiment_category
from postmood.operators.sentiment import get_latest_valences
from postmood.sources.resources import load_lexicon, load_phrase_lexicon
from postmood.sources.tables import read_table, read_texts

SWEEP_THRESHOLDS = (0.05, 0.25, 0.5, 0.75)


def word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's word valences, adjusted for boosters, negation, emphasis and contrast."""
    add_valences = load_lexicon(spark, data_dir).valences(text_words("content"))
    posts = read_texts(spark, data_dir, "raw_posts")
    return add_valences(posts).select("post_id", F.inline("valences"))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw post's lexicon score (-1 to 1) and sentiment category."""
    score = load_lexicon(spark, data_dir).score(text_words("content"))
    posts = read_texts(spark, data_dir, "raw_posts")
    return score(posts).select("post_id", "sentiment", "category")


def score_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score like ``score_sentiment``, adding the idiom and special-case rules of older corpora."""
    score = load_lexicon(spark, data_dir, full_rules=True).score(text_words("content"))
    posts = read_texts(spark, data_dir, "raw_posts")
    return score(posts).select("post_id", "sentiment", "category")


def score_with_own_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score idiom-heavy posts with the full rule set plus user-defined idioms and words."""
    score = load_phrase_lexicon(spark, data_dir).score(text_words("content"))
    posts = read_texts(spark, data_dir, "phrase_posts")
    return score(posts).select("post_id", "sentiment", "category")


def category_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the distinct raw rows at several score thresholds."""
    score = load_lexicon(spark, data_dir).score(text_words("content"))
    distributions = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            *category_counts(sentiment_category(F.col("sentiment"), threshold)),
        )
        for threshold in SWEEP_THRESHOLDS
    ]
    return (
        score(read_table(spark, data_dir, "raw_posts").distinct())
        .agg(F.array(*distributions).alias("balances"))
        .select(F.inline("balances"))
    )


def lexicon_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occurrences, polarity reversals and total adjusted valence per lexicon word."""
    adjusted = F.col("adjusted")
    valence = F.col("valence")
    word_stats = (
        word_valences(spark, data_dir)
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(adjusted < 0).alias("below"),
            F.count_if(adjusted > 0).alias("above"),
            F.sum(adjusted).alias("total"),
        )
    )
    reversed_count = F.when(valence > 0, F.col("below")).when(
        valence < 0, F.col("above")
    )
    lexicon = get_latest_valences(read_table(spark, data_dir, "valence_lexicon"))
    return lexicon.join(word_stats, "word", "left").select(
        "word",
        "valence",
        F.zeroifnull("occurrences").alias("occurrences"),
        F.zeroifnull(reversed_count).alias("reversed_count"),
        F.zeroifnull("total").alias("total_adjusted"),
    )
