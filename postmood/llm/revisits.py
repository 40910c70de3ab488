"""WARC deduplication: store each payload once and write revisit records for its other captures.

Records use the DataFrame schema from ``warc_files``. Only headers are grouped by payload digest,
with partial aggregation before the shuffle, so even a payload shared by a third of all pages does
not become a hot key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.documents import sanitize_text
from postmood.llm.staging import (
    MAX_BROADCAST_BYTES,
    keep,
    prepare_aggregate_for_skew_join,
    workspace,
)
from postmood.llm.warc_files import (
    CONTENT_COLUMNS,
    RECORD_SCHEMA,
    read_archives,
    write_archives,
)

MIN_REVISIT_BYTES = 1000
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_BESIDES_URL = 256


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Build response records captured at ``date`` from ``page_id``, ``url`` and ``html`` columns.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Record ids are
    derived from the content, so task retries and duplicate rows produce the same ids.
    """
    records = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
        F.lit(date).alias("date"),
        F.lit("response").alias("record_type"),
    ).withColumns(
        {
            "payload_digest": F.sha1("payload"),
            "payload_bytes": F.length("payload").cast("long"),
        }
    )
    return records.withColumns(
        {
            "record_id": _record_id("page_id", "url", "date", "payload_digest"),
            "http_headers": F.format_string(_HTTP_HEADERS, "payload_bytes").cast(
                "binary"
            ),
            **_refers_to_columns(
                F.lit(None).cast("struct<record_id:string,url:string,date:string>")
            ),
        }
    ).select(*RECORD_SCHEMA.names)


def write_deduplicated(
    records: DataFrame, output_dir: str, min_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write all records to a new directory, deduplicating payloads of at least ``min_bytes``.

    A payload's original is the response with the largest ``page_id`` (nulls rank lowest), with ties
    broken by the largest record id. Other responses become revisits with new record ids, and
    existing revisits are updated to refer to the original. A revisit whose payload is not in
    ``records`` is unchanged. Duplicate input records are all written and never refer to themselves.
    """
    with workspace(records.sparkSession, "originals") as staging:
        originals = staging.store(
            _find_originals(records.drop(*CONTENT_COLUMNS))
            .filter("n_records > 1")
            .drop("n_records")
        )
        url_bytes = F.coalesce(F.octet_length("original.url"), F.lit(0))
        estimated_bytes = (
            originals.agg(F.sum(url_bytes + _BYTES_BESIDES_URL)).first()[0] or 0
        )
        if estimated_bytes <= MAX_BROADCAST_BYTES:
            joined = records.join(F.broadcast(originals), "payload_digest", "left")
        else:
            # Include the record id in the join key so that a hot payload does not skew the shuffle.
            join_keys = ["payload_digest", "record_id"]
            originals_by_record = (
                records.select(*join_keys).distinct().join(originals, "payload_digest")
            )
            joined = records.join(originals_by_record, join_keys, "left")
        write_archives(_convert_to_revisits(joined, min_bytes), output_dir)


def deduplicate_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Deduplicate the archives in ``input_dir`` into ``output_dir`` with ``write_deduplicated``."""
    write_deduplicated(read_archives(spark, input_dir), output_dir, min_bytes)


def resolve_revisits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all capture headers in ``archive_dir`` and join each revisit to its original response.

    A revisit gets the original's ``payload_bytes``, and its page id as ``refers_to``. Both are null
    if no response in the directory has the payload.
    """
    headers = keep(read_archives(spark, archive_dir, content=False), "archive-headers")
    is_revisit = F.col("record_type") == "revisit"
    revisits = (
        headers.filter(is_revisit)
        .join(
            prepare_aggregate_for_skew_join(_find_originals(headers)),
            "payload_digest",
            "left",
        )
        .withColumn("payload_bytes", F.col("original.payload_bytes"))
        .select(*headers.columns, F.col("original.page_id").alias("refers_to"))
    )
    return headers.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _find_originals(headers: DataFrame) -> DataFrame:
    response = F.struct("page_id", "record_id", "url", "date", "payload_bytes")
    return (
        headers.groupBy("payload_digest")
        .agg(
            F.max(F.when(F.col("record_type") == "response", response)).alias(
                "original"
            ),
            F.count("*").alias("n_records"),
        )
        .filter(F.col("original").isNotNull())
    )


def _convert_to_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Convert records that duplicate the payload of their ``original`` into revisit records."""
    is_duplicate = (F.col("record_id") != F.col("original.record_id")) & (
        (F.col("record_type") == "revisit") | (F.col("payload_bytes") >= min_bytes)
    )
    revisit_columns = {
        "record_type": F.lit("revisit"),
        "record_id": _record_id("record_id", "original"),
        "payload": F.lit(b""),
        **_refers_to_columns(F.col("original")),
    }
    return records.withColumns(
        {
            name: F.when(is_duplicate, value).otherwise(F.col(name))
            for name, value in revisit_columns.items()
        }
    )


def _refers_to_columns(original: Column) -> dict[str, Column]:
    return {
        "refers_to_id": original["record_id"],
        "refers_to_url": original["url"],
        "refers_to_date": original["date"],
    }


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID from the given columns."""
    hex_digest = F.md5(F.to_json(F.struct(*columns)))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
