"""Text preprocessing: cleaning, tokenization, stop word removal and lemmatization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import text
from postmood.functions.arrays import evaluate_once
from postmood.operators.features import term_statistics
from postmood.operators.lookup import WordTable
from postmood.operators.words import build_lemma_table, stop_list
from postmood.sources.resources import load_preparer
from postmood.sources.tables import read_table, read_texts
from postmood.sources.word_files import build_english_stop_list


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw posts to lowercase ASCII words without URLs, mentions, digits or punctuation."""
    posts = read_texts(spark, data_dir, "raw_posts")
    return posts.select("post_id", text.clean_text("content").alias("cleaned"))


def build_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective stop list: base words with contractions split, plus domain words."""
    return stop_list(read_table(spark, data_dir, "stop_words"))


def default_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the default English and custom stop words, with the number of tokens each removes."""
    custom_words = read_table(spark, data_dir, "stop_words").filter("origin != 'base'")
    stop_words = (
        stop_list(build_english_stop_list(spark))
        .withColumn("is_default", F.lit(True))
        .join(stop_list(custom_words), "word", "full")
        .fillna({"is_default": False})
    )
    add_stop_words = WordTable(stop_words.selectExpr("word", "word as value")).step(
        text.text_words("content"), lambda _, matches: F.array_compact(matches), "terms"
    )
    removal_stats = term_statistics(
        add_stop_words(read_texts(spark, data_dir, "raw_posts"))
    )
    return stop_words.join(
        removal_stats, F.col("word") == F.col("term"), "left"
    ).select(
        "word",
        "is_default",
        F.zeroifnull("term_count").alias("removed_count"),
        F.zeroifnull("doc_freq").alias("row_count"),
    )


def derive_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the raw posts with its noun lemma and occurrence count."""
    word_counts = (
        read_texts(spark, data_dir, "raw_posts")
        .select(F.explode(text.text_words("content")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    return word_counts.join(
        build_lemma_table(read_table(spark, data_dir, "nouns")), "word", "left"
    ).select("word", F.coalesce("lemma", "word").alias("lemma"), "occurrences")


def prepare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess raw posts into model input: clean the text, remove stop words and lemmatize."""
    prepare = load_preparer(spark, data_dir).terms(text.text_words("content"))
    return prepare(read_texts(spark, data_dir, "raw_posts")).select(
        "post_id",
        text.join_tokens("terms").alias("tokens"),
        F.size("terms").alias("token_count"),
    )


def trace_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post after every preprocessing step, to show where a word was dropped."""
    preparer = load_preparer(spark, data_dir)
    steps = (
        read_texts(spark, data_dir, "raw_posts")
        .select("post_id", text.lowercase("content").alias("lowered"))
        .withColumn("without_links", text.strip_urls_mentions("lowered"))
        .withColumn("without_digits", text.strip_digits("without_links"))
        .withColumn("letters_only", text.strip_non_letters("without_digits"))
        .withColumn("cleaned", text.collapse_whitespace("letters_only"))
    )
    return (
        steps.select("*", evaluate_once(text.tokenize("cleaned")).alias("words"))
        .transform(preparer.without_stop_words(F.col("words"), "kept"))
        .transform(preparer.terms(F.col("words")))
        .select(
            *steps.columns,
            text.join_tokens("kept").alias("without_stop_words"),
            text.join_tokens("terms").alias("tokens"),
        )
    )


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct rows and posts with no words, tokens or lexicon matches per language."""
    stop_words = stop_list(read_table(spark, data_dir, "stop_words")).selectExpr(
        "word", "true as stop"
    )
    lexicon_words = read_table(spark, data_dir, "valence_lexicon").selectExpr(
        "word", "false as stop"
    )
    word_flags = F.expr("struct(any(stop) as stop, any(not stop) as rated) as value")
    add_coverage_flags = WordTable(
        stop_words.union(lexicon_words).groupBy("word").agg(word_flags)
    ).step(
        text.text_words("content"),
        lambda words, matches: F.struct(
            (F.size(words) == 0).alias("wordless"),
            F.forall(matches, lambda flags: flags["stop"].eqNullSafe(True)).alias(
                "tokenless"
            ),
            (~F.exists(matches, lambda flags: flags["rated"].eqNullSafe(True))).alias(
                "unrated"
            ),
        ),
        "gaps",
    )
    posts = read_table(spark, data_dir, "raw_posts")
    return (
        add_coverage_flags(posts.groupBy(*posts.columns).count())
        .groupBy("lang")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("post_id").alias("post_count"),
            F.count_if(F.isnull("content")).alias("null_count"),
            F.count_if("gaps.wordless").alias("wordless_count"),
            F.count_if("gaps.tokenless").alias("tokenless_count"),
            F.count_if("gaps.unrated").alias("unrated_count"),
        )
    )
