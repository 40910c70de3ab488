"""Queries that apply each operator to a full table. Every query takes ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages`` and ``benchmark`` as ``<name>.parquet``. The queries
return digests of the texts and ids that the operators produce, so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.decontamination import find_contamination
from postmood.llm.documents import in_fold, sanitize_text
from postmood.llm.host_words import fit_segmenter
from postmood.llm.jaccard import similarity_components
from postmood.llm.language_id import fit_language_identifier, identify_languages
from postmood.llm.language_model import score_documents, train_language_model
from postmood.llm.line_templates import drop_recurring_lines
from postmood.llm.piece_model import PieceModel, read_piece_model
from postmood.llm.pieces import encode_documents
from postmood.llm.quality import evaluate_quality
from postmood.llm.revisits import page_records, resolve_revisits, write_deduplicated
from postmood.llm.substrings import remove_repeated_passages
from postmood.llm.url_filter import (
    ALLOW,
    BLOCK,
    SUSPECT_WORDS,
    Rule,
    fit_url_classifier,
    has_suspect_host,
    classify_urls,
    tokenize_urls,
)
from postmood.operators.partitioning import spread
from postmood.sources.folders import scratch_folder
from postmood.sources.tables import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for CPU-heavy work, partitioned across all cores even if it is one small file."""
    return spread(read_table(spark, data_dir, table_name))


def default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return similarity_components(
        read_texts(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and summarize the remaining text."""
    deduplicated = remove_repeated_passages(
        read_texts(spark, data_dir, "documents"), k=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_texts(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in ten or more distinct texts."""
    docs = read_table(spark, data_dir, "documents")
    n_nonblank_lines = F.regexp_count(sanitize_text(), F.lit(r"\S[^\n]*")).cast("long")
    cleaned = drop_recurring_lines(
        docs.select("doc_id", n_nonblank_lines.alias("n_lines"), "text")
    )
    return cleaned.withColumn("n_dropped", F.col("n_lines") - n_nonblank_lines)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is typical of its language and source."""
    return evaluate_quality(read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on four of five folds."""
    docs = read_texts(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, width=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with revisit records for duplicate payloads, then read the headers back."""
    archive_dir = scratch_folder(spark, "archives")
    write_deduplicated(
        page_records(read_texts(spark, data_dir, "pages")), archive_dir, min_bytes=1000
    )
    return resolve_revisits(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a token classifier.

    Word frequencies come from the page text. The table has no labels, so the classifier is trained
    on weak labels: whether the host contains a suspect word.
    """
    pages = read_texts(spark, data_dir, "pages")
    segmenter = fit_segmenter(
        pages, F.regexp_replace("html", "<[^<>]*>", " "), SUSPECT_WORDS
    )
    urls = tokenize_urls(pages, segmenter)
    return classify_urls(
        urls, URL_RULES, fit_url_classifier(urls, has_suspect_host())
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        F.array_join("host_words", " ").alias("host_words"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_texts(spark, data_dir, "documents")
    return encode_documents(docs, default_piece_model(), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _list_digest(column: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(column).cast("array<string>")), 256)
