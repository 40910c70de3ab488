"""Line-level parsing and validation of potentially corrupt corpus files.

A CSV reader parses malformed lines permissively and can merge the lines after an unbalanced quote.
Here each line is validated separately, so a bad line loses one row and can be quarantined as is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.arrays import evaluate_once, let
from postmood.functions.valence import CATEGORIES
from postmood.operators.lookup import Step

FIELDS = ("raw_data", "tokens", "sentiment", "category")
HEADER = "rawData\ttokens\tsentiment\tCategory"

SKIPPED = "skipped"
ACCEPTED = "accepted"
REPAIRED = "repaired"
QUARANTINED = "quarantined"

# A field is quoted, with backslash escapes, or unquoted. Possessive quantifiers prevent a Java
# regex stack overflow on long lines, and \G anchors each field to the end of the previous match.
_FIELD_AND_TAB = r'(?s)\G("(?:[^"\\]++|\\.)*+"|[^\t"]*+)\t'
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_INTEGER = r"\A-?[0-9]{1,18}\z"


def make_line_parser() -> Step:
    """Return a step that parses ``line_text``, adding a ``status`` and the four typed fields.

    Empty and header lines are *skipped* and valid lines *accepted*. A line that is valid after
    removing its enclosing quotes is *repaired*. All others are *quarantined*. The fields of
    skipped and quarantined lines are null.
    """
    line = F.col("line_text")
    is_quoted = (F.length(line) >= 2) & line.startswith('"') & line.endswith('"')
    unquoted = F.replace(
        F.substring(line, 2, F.length(line) - 2), F.lit('""'), F.lit('"')
    )
    candidates = _parse_record(line, ACCEPTED), F.when(
        is_quoted, _parse_record(unquoted, REPAIRED)
    )
    record = evaluate_once(F.coalesce(*candidates)).alias("record")
    status = F.coalesce(
        "record.status", F.when(_is_skipped(line), SKIPPED).otherwise(QUARANTINED)
    )
    parsed_cols = status.alias("status"), *[f"record.{name}" for name in FIELDS]
    return lambda df: df.select("*", record).select(*df.columns, *parsed_cols)


def quality_report(lines_df: DataFrame) -> DataFrame:
    """Report each file's line counts by status and whether it starts with a header."""
    status = F.col("status")
    is_complete = F.expr(" and ".join(f"{name} is not null" for name in FIELDS))
    return (
        lines_df.transform(make_line_parser())
        .groupBy("file_id")
        .agg(
            F.min_by(F.col("line_text") == HEADER, "line_no").alias("has_header"),
            F.count("*").alias("line_count"),
            F.count_if(status == SKIPPED).alias("skipped_count"),
            F.count_if((status == ACCEPTED) & is_complete).alias("complete_count"),
            F.count_if((status == ACCEPTED) & ~is_complete).alias("incomplete_count"),
            F.count_if(status == REPAIRED).alias("repairable_count"),
            F.count_if(status == QUARANTINED).alias("lost_count"),
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and column from its well-formed lines."""
    line, value = F.col("line_text"), F.col("value")
    null_fields = F.array_repeat(F.lit(None).cast("string"), len(FIELDS))
    fields = F.coalesce(F.when(~_is_skipped(line), _parse_fields(line)), null_fields)
    types = F.lit(["bigint", "double", "string"])
    type_index = (
        F.when(value.rlike(_INTEGER), 0).when(value.rlike(_DECIMAL), 1).otherwise(2)
    )
    return (
        lines_df.select("file_id", F.posexplode(fields).alias("position", "value"))
        .groupBy("file_id", "position")
        .agg(
            F.count(value).alias("value_count"),
            F.max(F.when(value.isNotNull(), type_index)).alias("width"),
        )
        .select(
            "file_id",
            F.get(F.lit(list(FIELDS)), "position").alias("column_name"),
            "value_count",
            F.coalesce(F.get(types, "width"), F.lit("string")).alias("inferred_type"),
        )
    )


def _is_skipped(line: Column) -> Column:
    return line.isin("", HEADER)


def _parse_fields(line: Column) -> Column:
    """Split a line into four unquoted fields (null if empty), or return null if it is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), F.regexp_replace(inner, r"(?s)\\(.)", "$1"))
            .otherwise(field)
        )

    def validate_and_unquote(matches: Column) -> Column:
        is_well_formed = (F.size(matches) == len(FIELDS)) & (
            F.array_join(matches, "\t") == line
        )
        return F.when(is_well_formed, F.transform(matches, unquote))

    return let(
        F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(_FIELD_AND_TAB), 1),
        validate_and_unquote,
    )


def _parse_record(line: Column, status: str) -> Column:
    """Parse a line into a struct of ``status`` and typed fields, or return null if invalid."""

    def cast_and_validate(fields: Column) -> Column:
        raw_data, tokens, score, category = (fields[i] for i in range(len(FIELDS)))
        sentiment = F.when(score.rlike(_DECIMAL), score.try_cast("double"))
        is_valid = (
            fields.isNotNull()
            & (score.isNull() | sentiment.between(-1, 1))
            & (category.isNull() | category.isin(*CATEGORIES))
        )
        values = zip(FIELDS, (raw_data, tokens, sentiment, category), strict=True)
        field_cols = [value.alias(name) for name, value in values]
        return F.when(is_valid, F.struct(F.lit(status).alias("status"), *field_cols))

    return let(_parse_fields(line), cast_and_validate)
