"""Split corpus file lines into valid rows and quarantined records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postmood.operators import shards
from postmood.session import computed, create_empty_df
from postmood.sources.corpus import CORPUS_COLUMNS, write_corpus
from postmood.sources.delimited import Paths, to_path_list
from postmood.sources.folders import validate_no_input_overlap
from postmood.sources.lines import scan_lines
from postmood.sources.positions import numbered_file_rows
from postmood.sources.results import AppendTable


class IngestedLines(NamedTuple):
    typed: DataFrame
    quarantined: DataFrame


class LineTables:
    """The typed and quarantine output tables for ingested corpus lines."""

    def __init__(self, spark: SparkSession, output: str, line_schema: StructType | str):
        self._parse = shards.make_line_parser()
        typed_schema = (
            self._parse(create_empty_df(spark, line_schema)).drop("line_text").schema
        )
        self._typed = AppendTable(spark, f"{output}/typed", typed_schema)
        self._quarantine = AppendTable(spark, f"{output}/quarantine", line_schema)

    def append(self, lines_df: DataFrame, part_no: int, repair: bool = True) -> bool:
        """Append valid lines to the typed table and quarantine invalid lines unchanged.

        Skipped lines are dropped. Returns False if the part has already been written.
        """
        if self._quarantine.has(part_no):
            return False
        status = F.col("status")
        is_valid = status.isin(shards.ACCEPTED, *([shards.REPAIRED] if repair else []))
        with computed(
            self._parse(lines_df).filter(status != shards.SKIPPED)
        ) as parsed_df:
            self._typed.append(parsed_df.filter(is_valid), part_no)
            return self._quarantine.append(parsed_df.filter(~is_valid), part_no)

    def read(self) -> IngestedLines:
        return IngestedLines(self._typed.read(), self._quarantine.read())


def repair_files(spark: SparkSession, input_files: Paths, output: str) -> None:
    """Repair malformed corpus files into ``<output>/corpus``, which all other jobs can read.

    Unrecoverable lines are written unchanged to ``<output>/quarantine``, with their file path and
    line number.
    """
    validate_no_input_overlap(spark, output, to_path_list(input_files))
    scan = scan_lines(spark.read, to_path_list(input_files))
    parse = shards.make_line_parser()
    status = F.col("status")
    with numbered_file_rows(scan) as lines_df, computed(parse(lines_df)) as parsed_df:
        valid_df = parsed_df.filter(status.isin(shards.ACCEPTED, shards.REPAIRED))
        write_corpus(valid_df.select("row_id", *CORPUS_COLUMNS), f"{output}/corpus")
        invalid_df = parsed_df.filter(status == shards.QUARANTINED)
        write_corpus(
            invalid_df.select("file_path", "line_no", "line_text"),
            f"{output}/quarantine",
        )
        parsed_df.groupBy("status").count().orderBy("status").show()
