"""Preprocess documents: quality filter, remove boilerplate, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve the columns of ``docs``,
including any extra columns. ``data_dir`` contains ``documents.parquet`` and ``benchmark.parquet``.
Every stage accepts empty input; see each operator for its handling of nulls and duplicate rows.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.decontamination import drop_contaminated
from postmood.llm.jaccard import drop_near_duplicates
from postmood.llm.line_templates import drop_recurring_lines
from postmood.llm.pieces import encode_documents
from postmood.llm.quality import drop_low_quality
from postmood.llm.queries import default_piece_model, read_table, read_texts
from postmood.llm.staging import run_steps
from postmood.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop recurring lines from all but their first document, and recompute ``n_chars``."""
    cleaned_df = drop_recurring_lines(docs, keep_first=True)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), width=10)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SentencePiece ``ids`` and the decoded text's SHA-256."""
    return encode_documents(docs, default_piece_model(), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def apply_stage(stage, docs: DataFrame) -> DataFrame:
        return stage(spark, docs, data_dir)

    steps = [partial(apply_stage, stage) for _, stage in STAGES]
    return run_steps(read_texts(spark, data_dir, "documents"), steps, "token-ids")


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean a corpus and write its token ids.")
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
