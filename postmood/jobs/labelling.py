"""Build and update the labelled corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import fill_missing_text
from postmood.operators.lookup import Step
from postmood.operators.rows import newest_copies
from postmood.sources.corpus import CORPUS_COLUMNS, read_corpus, write_corpus
from postmood.sources.delimited import (
    CSV,
    MALFORMED,
    Dialect,
    read_raw_exports,
    classify_record_shape,
    write_delimited,
)
from postmood.sources.folders import materialized, validate_no_input_overlap
from postmood.sources.resources import load_labeller
from postmood.sources.results import UpsertTable, SnapshotTable
from postmood.sources.tables import SCHEMAS

PREVIEW_ROWS = 20
LABEL_COLUMNS = ("tokens", "sentiment", "category")


def label_folder(
    spark: SparkSession,
    input_dir: str,
    word_lists_dir: str,
    output_dir: str,
    full_rules: bool = False,
    review: str | None = None,
    dialect: Dialect = CSV,
) -> DataFrame:
    """Label the raw exports in ``input_dir`` and overwrite ``output_dir`` with corpus files.

    Rows are deduplicated on all columns, and ``post_id`` is passed through if present. Returns
    the corpus as read back from ``output_dir``.

    Records with too few or too many fields fail the job unless a ``review`` folder is given. In
    that case the folder is overwritten with those records, and they are also labelled, with missing
    fields set to null. Each output row then includes its source ``shape`` and ``record_count``.
    """
    validate_no_input_overlap(spark, output_dir, [input_dir, word_lists_dir, review])
    raw_df = read_raw_exports(spark, input_dir, dialect, tolerant=bool(review))
    columns = raw_df.drop(MALFORMED).columns
    labeller = load_labeller(spark, word_lists_dir, "raw_data", full_rules)
    if not review:
        return _label_distinct(raw_df, columns, labeller, output_dir)

    validate_no_input_overlap(spark, review, [input_dir, word_lists_dir, output_dir])
    shape = classify_record_shape(len(columns), dialect).alias("_shape")
    annotated_df = raw_df.select(
        "*", shape, F.col("_metadata.file_path").alias("_file")
    )
    with materialized(annotated_df, "exports") as records_df:
        malformed_df = records_df.filter(F.isnotnull(MALFORMED))
        write_delimited(
            malformed_df.selectExpr("_file file_path", "_shape shape", MALFORMED),
            review,
        )
        print(f"Listed {malformed_df.count()} ragged records for review.")
        return _label_distinct(
            records_df,
            columns,
            labeller,
            output_dir,
            shape=F.min("_shape"),
            record_count=F.count("*"),
        )


def _label_distinct(
    records_df: DataFrame,
    columns: Sequence[str],
    labeller: Step,
    output_dir: str,
    **aggs: Column,
) -> DataFrame:
    extra_cols = [*(name for name in columns if name == "post_id"), *aggs]
    # Observe counts in the write stage, after the shuffle, so they stay accurate across retries.
    metrics = Observation()
    deduped_df = (
        records_df.groupBy(*[f"`{name}`" for name in columns])
        .agg(
            F.count("*").alias("_copies"),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
        .observe(metrics, F.sum("_copies").alias("read"), F.count("*").alias("kept"))
        .select(*extra_cols, fill_missing_text("content").alias("raw_data"))
    )
    write_corpus(labeller(deduped_df), output_dir)

    corpus_df = read_corpus(
        records_df.sparkSession, output_dir, [*extra_cols, *CORPUS_COLUMNS]
    )
    print(
        f"Read {metrics.get['read'] or 0} rows and labelled the {metrics.get['kept']} distinct ones."
    )
    corpus_df.select(*CORPUS_COLUMNS).show(PREVIEW_ROWS)
    return corpus_df


class LabelledPosts:
    """Persistent table holding the latest version of each post and its labels."""

    _SCHEMA = (
        f"{SCHEMAS['raw_posts']}, tokens string, sentiment double, category string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, newest_copies)

    def add_load(self, batch_df: DataFrame, labeller: Step) -> None:
        """Label and upsert a batch of raw posts. Stale and duplicate records have no effect."""
        self._table.upsert(labeller(newest_copies(batch_df)))

    def read(self) -> DataFrame:
        return self._table.read()


class StoredCorpus:
    """Persistent training corpus that can be relabelled when the word lists change."""

    _SCHEMA = f"{SCHEMAS['labelled_posts']}, old_category string"

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, self._SCHEMA)

    def store(self, corpus_df: DataFrame) -> None:
        self._table.replace(corpus_df.withColumn("old_category", F.col("category")))

    def relabel(self, labeller: Step) -> None:
        """Relabel rows with non-null ``raw_data``, saving the prior category as ``old_category``.

        Nearly all rows change, so the table is rewritten in one pass without a join.
        """
        stored_df = self._table.read().drop("old_category")
        relabelled_df = labeller(
            stored_df.withColumnsRenamed(
                {name: f"old_{name}" for name in LABEL_COLUMNS}
            )
        )
        self._table.replace(
            relabelled_df.withColumns(
                {
                    name: F.nvl2("raw_data", name, f"old_{name}")
                    for name in LABEL_COLUMNS
                }
            )
        )

    def read(self) -> DataFrame:
        changed = ~F.col("category").eqNullSafe(F.col("old_category"))
        return self._table.read().withColumn("category_changed", changed)
