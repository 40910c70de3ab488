"""Vocabulary, inverse document frequency and term counts.

A *document* is a row with a ``terms`` array. Per-document counts are computed within the row,
so only per-term totals are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.arrays import evaluate_once, count_terms
from postmood.functions.text import tokenize

VOCABULARY_SIZE = 30_000
MIN_DOCS = 5
# A vocabulary is broadcast and collected, which is safe up to this many terms.
MAX_VOCABULARY_SIZE = 1_000_000


def with_stored_terms(corpus: DataFrame) -> DataFrame:
    """Convert corpus rows to documents by splitting their stored ``tokens`` into ``terms``."""
    return corpus.select("*", evaluate_once(tokenize("tokens")).alias("terms"))


def class_index(corpus: DataFrame) -> DataFrame:
    """Return each ``category``, its ``row_count`` and a 0-based ``label``, most frequent first."""
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), "category"))
    return (
        corpus.groupBy("category")
        .agg(F.count("*").alias("row_count"))
        .select("category", (rank - 1).alias("label"), "row_count")
    )


def term_statistics(
    documents: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Count occurrences (``term_count``) and documents (``doc_freq``) per group and ``term``."""
    # Exploding each document twice, once deduplicated, is cheaper than counting within its row.
    term_lists = F.create_map(
        F.lit(False), "terms", F.lit(True), F.array_distinct("terms")
    )
    return (
        documents.select("*", F.explode(term_lists).alias("once", "listing"))
        .select("*", F.explode("listing").alias("term"))
        .groupBy(*group_cols, "term")
        .agg(
            F.count_if(~F.col("once")).alias("term_count"),
            F.count_if("once").alias("doc_freq"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )


def class_term_statistics(documents: DataFrame) -> DataFrame:
    """Return overall ``term_statistics`` with a ``by_class`` map of per-category statistics."""
    class_stats = F.struct("category", F.struct("term_count", "doc_freq"))
    return (
        term_statistics(documents, "category")
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(class_stats)).alias("by_class"),
            F.sum("term_count").alias("term_count"),
            F.sum("doc_freq").alias("doc_freq"),
        )
    )


def select_vocabulary(
    statistics: DataFrame, size: int = VOCABULARY_SIZE, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Select the ``size`` most frequent terms that occur in at least ``min_docs`` documents.

    Each term gets a ``term_index``. Ties are broken by term, so unlike MLlib's
    ``CountVectorizer`` the result is deterministic.
    """
    if size > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"A vocabulary holds at most {MAX_VOCABULARY_SIZE} terms, not {size}."
        )
    order_cols = F.desc("term_count"), F.asc("term")
    return (
        statistics.filter(F.col("doc_freq") >= min_docs)
        .orderBy(*order_cols)
        .limit(size)
        .withColumn("term_index", F.row_number().over(Window.orderBy(*order_cols)) - 1)
    )


def with_idf(
    statistics: DataFrame, document_count: Column | int, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Add the smoothed inverse document frequency ``idf``, which is 0 for rare terms."""
    doc_freq = F.col("doc_freq")
    idf = F.ln((document_count + 1) / (doc_freq + 1))
    return statistics.withColumn(
        "idf", F.when(doc_freq >= min_docs, idf).otherwise(0.0)
    )


def term_weights(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per vocabulary term in each document, with ``term_count`` and ``tfidf``.

    ``vocabulary`` comes from ``select_vocabulary``, which bounds its size, and must have ``idf``.
    """
    return (
        documents.select("*", F.inline(count_terms("terms")))
        .join(F.broadcast(vocabulary.select("term", "term_index", "idf")), "term")
        .select(
            *documents.drop("terms").columns,
            "term",
            "term_index",
            F.col("count").alias("term_count"),
            (F.col("count") * F.col("idf")).alias("tfidf"),
        )
    )
