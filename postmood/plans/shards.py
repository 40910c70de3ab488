"""Line parsing and data quality checks for stored corpus files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.jobs.shards import LineTables
from postmood.operators import shards
from postmood.sources.folders import scratch_folder
from postmood.sources.tables import read_texts


def read_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed rows and store malformed ones unchanged in a quarantine table."""
    lines = read_texts(spark, data_dir, "shard_lines")
    tables = LineTables(spark, scratch_folder(spark, "shards"), lines.schema)
    tables.append(lines, 0, repair=False)
    return tables.read().typed.drop("status")


def repair_wrapped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from lines that a CSV tool quoted as a single field.

    Lines that cannot be repaired are written to a quarantine table.
    """
    lines = read_texts(spark, data_dir, "shard_lines")
    tables = LineTables(spark, scratch_folder(spark, "repairs"), lines.schema)
    tables.append(lines, 0)
    return tables.read().typed.filter(F.col("status") == shards.REPAIRED).drop("status")


def shard_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete, incomplete, repairable, unrecoverable and skipped lines per file."""
    return shards.quality_report(read_texts(spark, data_dir, "shard_lines"))


def infer_shard_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to detect schema mismatches."""
    return shards.infer_column_types(read_texts(spark, data_dir, "shard_lines"))
