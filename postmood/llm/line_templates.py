"""Template-based removal of boilerplate lines, using only DataFrame functions.

As in log parsing, lines are grouped by a fixed-depth parse tree: first by token count, then by
leading tokens. Within a leaf, a field is variable if it contains a digit or if its value is much
rarer in that leaf than the line's other values. Unlike with a sequential parser, the templates are
independent of row order, and a skewed leaf is never held by a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.documents import columns_with_text, row_key, sanitize_text
from postmood.llm.staging import (
    broadcast_if_small,
    keep,
    prepare_aggregate_for_skew_join,
    workspace,
)

WILDCARD = "<*>"
_BYTES_PER_HASHED_ROW = 48


@dataclass(frozen=True)
class TemplateRules:
    """Settings for template extraction and boilerplate detection.

    The first ``depth`` tokens determine the leaf. A line is generalised only if the fraction of its
    remaining tokens that are constant in that leaf is at least ``similarity``; otherwise it is its
    own template. A template is recurring if it appears in at least ``min_documents`` distinct
    texts, so exact duplicates of a document count once.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 10


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = False
) -> DataFrame:
    """Remove lines that match a recurring template, preserving all rows and columns of ``docs``.

    With ``keep_first``, a template's lines are retained in the lowest-id document containing it and
    in that document's exact duplicates, so widely duplicated content is not lost entirely. Blank
    lines and null texts are preserved, and a text with every line removed becomes empty. Each row
    is evaluated on its own text, even if its id is null or duplicated.
    """
    boilerplate = recurring_lines(docs, rules)
    if keep_first:
        boilerplate = boilerplate.filter(~F.col("is_first"))
    lines_to_drop = boilerplate.groupBy("key").agg(
        F.collect_set("line_no").alias("line_nos")
    )
    joined = docs.join(
        lines_to_drop.hint("shuffle_hash"), row_key() == lines_to_drop["key"], "left"
    )
    cleaned_text = F.when(lines_to_drop["line_nos"].isNull(), docs["text"]).otherwise(
        _remove_lines(lines_to_drop["line_nos"])
    )
    return joined.select(columns_with_text(docs, cleaned_text))


def recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return one row for each line that matches a recurring template.

    The columns are the source row's ``key``, the zero-based ``line_no``, the ``template``, its
    ``n_documents``, and ``is_first``, which marks the text of the template's lowest-id document.
    """
    lines = docs.select(row_key().alias("key"), sanitize_text().alias("text")).select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "line_hash", F.xxhash64("line")
    )
    n_documents = F.count_distinct("key.text_hash").alias("n_documents")
    is_recurring = F.col("n_documents") >= rules.min_documents

    with workspace(docs.sparkSession, "line-templates") as staging:
        # Shuffle only hashes, not line text, until infrequent leaves have been filtered out.
        parsed_lines = staging.store(
            lines.withColumn("tokens", _tokens()).select(
                "key", "line_no", "line_hash", _leaf_key(rules.depth).alias("leaf")
            )
        )
        frequent_leaves = (
            parsed_lines.groupBy("leaf").agg(n_documents).filter(is_recurring)
        )
        candidates = staging.store(
            parsed_lines.join(
                prepare_aggregate_for_skew_join(frequent_leaves), "leaf", "left_semi"
            )
        )
        line_doc_counts = staging.store(
            candidates.groupBy("leaf", "line_hash").agg(n_documents)
        )
        templates = prepare_aggregate_for_skew_join(
            _extract_templates(
                staging.store(_join_line_text(line_doc_counts, lines)), rules
            )
        )
        matched_lines = staging.store(candidates.join(templates, ["leaf", "line_hash"]))
        recurring_templates = prepare_aggregate_for_skew_join(
            _template_document_stats(matched_lines).filter(is_recurring)
        )
        return keep(
            matched_lines.join(recurring_templates, "template").select(
                "key",
                "line_no",
                "template",
                "n_documents",
                (F.col("key.text_hash") == F.col("first_text")).alias("is_first"),
            ),
            "recurring-lines",
        )


def _join_line_text(line_doc_counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the ``line`` text onto the document count of each line hash.

    Each task shuffles a line only once, however frequent it is. When the counts are broadcast,
    Spark runs the semi join before the shuffle.
    """
    line_doc_counts = broadcast_if_small(line_doc_counts, _BYTES_PER_HASHED_ROW)
    distinct_lines = lines.select("line_hash", "line").distinct()
    return distinct_lines.join(line_doc_counts, "line_hash", "left_semi").join(
        line_doc_counts, "line_hash"
    )


def _template_document_stats(matched_lines: DataFrame) -> DataFrame:
    """Return each template's distinct text count and the text hash of its lowest-id document."""
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    return (
        matched_lines.groupBy("template", "key.text_hash")
        .agg(F.min("key.doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(
            F.count("*").alias("n_documents"),
            first_doc["text_hash"].alias("first_text"),
        )
    )


def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive each distinct line's template from the support of its tokens within its leaf."""
    fields = lines.select(
        "leaf",
        "line_hash",
        "n_documents",
        F.posexplode(_tokens()).alias("position", "token"),
    ).withColumn("value", _mask_token(F.col("token")))
    field_keys = ["leaf", "position", "value"]
    support = fields.groupBy(*field_keys).agg(F.sum("n_documents").alias("support"))
    lines_with_support = (
        fields.join(prepare_aggregate_for_skew_join(support), field_keys)
        .groupBy("leaf", "line_hash")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "token", "value", "support"))
            ).alias("fields")
        )
        .withColumn("ranked", F.sort_array("fields.support", asc=False))
    )
    # Find the support level met by the leading tokens and the required fraction of the rest.
    n_leading = F.least(F.size("fields"), F.lit(rules.depth))
    n_required = n_leading + F.ceil(
        (F.size("fields") - n_leading) * rules.similarity
    ).cast("int")
    masked_lines = lines_with_support.withColumn(
        "typical", F.element_at("ranked", n_required)
    ).withColumn(
        "general",
        F.transform(
            "fields",
            lambda f: F.when(2 * f.support > F.col("typical"), f.value).otherwise(
                WILDCARD
            ),
        ),
    )
    can_generalise = (F.col("typical") >= rules.min_documents) & F.exists(
        "general", lambda value: value != WILDCARD
    )
    template = F.when(can_generalise, F.col("general")).otherwise(F.col("fields.token"))
    return masked_lines.select(
        "leaf", "line_hash", F.array_join(template, " ").alias("template")
    )


def _tokens() -> Column:
    return F.regexp_extract_all("line", F.lit(r"\S+"), 0)


def _mask_token(token: Column) -> Column:
    return F.when(token.rlike(r"\d"), WILDCARD).otherwise(token)


def _leaf_key(depth: int) -> Column:
    return F.xxhash64(
        F.size("tokens"), *[_mask_token(F.get("tokens", n)) for n in range(depth)]
    )


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining_lines(lines):
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    # Bind the split text to a lambda variable so that it is not split again for every line.
    return F.transform(F.array(F.split(sanitize_text(), "\n")), join_remaining_lines)[0]
