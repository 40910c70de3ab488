"""Feature extraction queries, and reports for sizing and monitoring the model's vocabulary."""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.functions.text import text_words, tokenize
from postmood.operators import features
from postmood.operators.coverage import sweep_vocabularies, term_drift
from postmood.operators.partitioning import task_group_key
from postmood.operators.rows import drop_incomplete, newest_copies, top_per_group
from postmood.session import run_concurrently
from postmood.sources.resources import load_classifier, load_preparer
from postmood.sources.tables import read_documents, read_table, read_texts

SWEEP_VOCAB_SIZES = (1_000, 5_000, 30_000)
SWEEP_MIN_DOCS = (1, 5, 20)
TOP_TERMS = 25

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# With this many counters, the sketch's error is below 0.03% of the total count, so at most
# MAX_FREQUENT_TERMS terms can have an estimated share that reaches MIN_FREQUENT_TERM_FRACTION.
FREQUENT_SKETCH_COUNTERS = 10_000
MIN_FREQUENT_TERM_FRACTION = 0.0015
MAX_FREQUENT_TERMS = 1_000


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the classes of the complete corpus rows by descending frequency."""
    return features.class_index(
        drop_incomplete(read_table(spark, data_dir, "labelled_posts"))
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 30,000 most frequent terms that occur in at least five documents."""
    term_stats = features.term_statistics(read_documents(spark, data_dir))
    vocabulary = features.select_vocabulary(term_stats)
    return vocabulary.select("term", "term_index", "term_count", "doc_freq")


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's inverse document frequency, which gives rare terms more weight."""
    term_stats = features.term_statistics(read_documents(spark, data_dir))
    return features.with_idf(term_stats, _count_documents(spark, data_dir)).drop(
        "term_count"
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format feature matrix: count and TF-IDF per document and vocabulary term."""
    documents = read_documents(spark, data_dir).select("row_id", "terms")
    vocabulary = features.select_vocabulary(features.term_statistics(documents))
    vocabulary = features.with_idf(vocabulary, _count_documents(spark, data_dir))
    return features.term_weights(documents, vocabulary)


def vocabulary_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature matrix size and token coverage for nine vocabulary settings."""
    param_grid = list(product(SWEEP_VOCAB_SIZES, SWEEP_MIN_DOCS))
    return sweep_vocabularies(read_documents(spark, data_dir), param_grid)


def top_terms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 vocabulary terms that best distinguish each class from the others."""
    term_stats = features.class_term_statistics(read_documents(spark, data_dir))
    term_ratios = (
        features.select_vocabulary(term_stats)
        .select("term", "doc_freq", F.explode("by_class").alias("category", "inside"))
        .selectExpr(
            "*",
            "inside.doc_freq as docs_inside",
            "doc_freq - docs_inside as docs_outside",
        )
        .withColumn("ratio", (F.col("docs_inside") + 1) / (F.col("docs_outside") + 1))
    )
    order_by = F.desc("ratio"), F.desc("docs_inside"), "term"
    return top_per_group(term_ratios, ["category"], order_by, TOP_TERMS).select(
        "category", "place", "term", "docs_inside", "docs_outside", "ratio"
    )


def stored_token_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms whose counts differ between stored (training) and recomputed (scoring) tokens."""
    extract_terms = load_preparer(spark, data_dir).terms(
        text_words("raw_data"), "fresh"
    )
    corpus = drop_incomplete(
        read_texts(spark, data_dir, "labelled_posts"), ["raw_data", "tokens"]
    )
    return term_drift(extract_terms(corpus.withColumn("stored", tokenize("tokens"))))


def out_of_vocabulary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's daily out-of-vocabulary rate. A rise signals a need to retrain."""
    preparer, classifier = run_concurrently(
        spark,
        [
            partial(loader, spark, data_dir)
            for loader in (load_preparer, load_classifier)
        ],
    )
    token_count = F.sum(F.size("terms"))
    oov_count = token_count - F.sum("known_count")
    return (
        newest_copies(read_table(spark, data_dir, "raw_posts"))
        .transform(preparer.terms(text_words("content")))
        .transform(classifier.known_count(F.col("terms")))
        .groupBy(F.to_date("posted_at").alias("post_date"))
        .agg(
            F.count("*").alias("post_count"),
            token_count.alias("token_count"),
            oov_count.alias("unknown_count"),
            F.try_divide(oov_count, token_count).alias("unknown_share"),
            F.count_if(F.col("known_count") == 0).alias("blind_count"),
        )
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct term counts using HyperLogLog sketches."""
    extract_terms = load_preparer(spark, data_dir).terms(text_words("content"))
    daily_sketches = (
        extract_terms(
            read_texts(spark, data_dir, "raw_posts").filter("posted_at is not null")
        )
        .select(
            F.to_date("posted_at").alias("post_date"),
            F.explode_outer("terms").alias("term"),
        )
        .groupBy("post_date", task_group_key())
        .agg(
            F.count("term").alias("tokens"),
            F.hll_sketch_agg("term", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .groupBy("post_date")
        .agg(
            F.sum("tokens").alias("token_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    # The unpartitioned window is safe: it holds one sketch per day, regardless of post volume.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("post_date"))
    return daily_sketches.select(
        "post_date",
        "token_count",
        F.hll_sketch_estimate("sketch").alias("day_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_terms"),
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each class's most frequent terms (stop word candidates) using fixed-size sketches."""
    sketch = F.expr(f"approx_top_k_accumulate(term, {FREQUENT_SKETCH_COUNTERS})")
    top_terms = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {MAX_FREQUENT_TERMS})"
    )
    return (
        read_documents(spark, data_dir)
        .select("category", F.explode("terms").alias("term"))
        .groupBy("category", task_group_key())
        .agg(sketch.alias("sketch"), F.count("*").alias("terms"))
        .groupBy("category")
        .agg(top_terms.alias("frequent"), F.sum("terms").alias("total_count"))
        .select(
            "category",
            F.inline("frequent").alias("term", "estimated_count"),
            "total_count",
        )
        .filter(
            F.col("estimated_count")
            >= MIN_FREQUENT_TERM_FRACTION * F.col("total_count")
        )
    )


def _count_documents(spark: SparkSession, data_dir: str) -> Column:
    return (
        drop_incomplete(read_table(spark, data_dir, "labelled_posts"))
        .agg(F.count("*"))
        .scalar()
    )
