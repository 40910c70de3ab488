"""Streaming ingestion of corpus files and raw posts into the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postmood.jobs.shards import IngestedLines, LineTables
from postmood.operators.lookup import Step
from postmood.sources.lines import located_lines, scan_lines
from postmood.sources.results import AppendTable
from postmood.streaming.copies import sorted_out, with_fingerprint, with_running_counts
from postmood.streaming.runner import UNTIL_DRAINED, Limits, run_stream


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = 1,
    limits: Limits = UNTIL_DRAINED,
    numbered: bool = False,
) -> IngestedLines:
    """Ingest lines from corpus files as they arrive in ``input_dir``, repairing wrapped lines.

    For ``numbered``, see ``postmood.sources.lines``.
    """
    tables = LineTables(
        spark, output_dir, "file_path string, line_no bigint, line_text string"
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)

    def process_batch(batch: DataFrame, batch_no: int) -> bool:
        with located_lines(batch) as lines:
            return tables.append(lines, batch_no)

    run_stream(
        scan_lines(reader, input_dir, numbered), process_batch, output_dir, limits
    )
    return tables.read()


def label_post_stream(
    posts: DataFrame,
    labeller: Step,
    output_dir: str,
    limits: Limits = UNTIL_DRAINED,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate and label a stream of raw posts, and return all rows labelled so far.

    Duplicates can arrive arbitrarily late, so fingerprints are never evicted from state. Size
    ``state_partitions`` for the stream's lifetime row count; see ``run_stream``.
    """
    label_schema = StructType.fromDDL(
        "tokens string, sentiment double, category string"
    )
    schema = StructType([*posts.schema, *label_schema])
    table = AppendTable(posts.sparkSession, f"{output_dir}/labelled", schema)
    fingerprinted = with_fingerprint(posts, posts.columns)

    def process_batch(batch: DataFrame, batch_no: int) -> bool:
        with sorted_out(batch) as deduplicated:
            return table.append(labeller(deduplicated.new), batch_no)

    stream = with_running_counts(fingerprinted, fingerprinted.select("fingerprint"))
    run_stream(stream, process_batch, output_dir, limits, state_partitions)
    return table.read()
