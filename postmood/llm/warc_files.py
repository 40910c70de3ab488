"""Read and write WARC 1.1 archives as DataFrames of records.

I/O uses Spark's built-in readers and writers, so archives can be stored on any file system that
Spark supports, and a failed task leaves no partial archive.
"""

import io
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha1
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postmood.llm.batches import MEGABYTE, find_runs, utf8_bytes
from postmood.llm.documents import map_texts
from postmood.sources.folders import FileSystemClient

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_id": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
CONTENT_COLUMNS = ("http_headers", "payload")

# Maps columns to WARC header fields. Page-ID is an extension, which other readers ignore.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ESCAPED_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})
_MAX_MEMBER_BYTES = 2**24 - 1
_RECORD_BATCH_SIZE = 256
_MAX_CONCURRENT_RENAMES = 16


def write_archives(
    records: DataFrame,
    folder: str,
    compression_level: int = 3,
    records_per_file: int = 10_000,
) -> None:
    """Write records to a new folder as ``.warc.gz`` files, compressing each record separately.

    Each file is read by a single task, so partitions larger than ``records_per_file`` are split.
    """

    def compress(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _RECORD_BATCH_SIZE):
                rows = batch.slice(start, _RECORD_BATCH_SIZE).to_pylist()
                members = [
                    _gzip_members(_serialize_record(record), compression_level)
                    for record in rows
                ]
                yield pa.record_batch({"value": [member[:-1] for member in members]})

    # The text writer ends every row with a separator. A gzip member of less than 16 MiB ends with
    # a zero byte, so that byte is stripped above and written back here as the line separator.
    members = map_texts(records.select(*RECORD_SCHEMA.names), compress, "value binary")
    writer = members.selectExpr("CAST(value AS string)").write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    fs = FileSystemClient(records.sparkSession, folder)
    part_paths = fs.matching(f"{folder}/part-*.txt")
    archive_paths = [path.removesuffix(".txt") + ".warc.gz" for path in part_paths]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(fs.rename, part_paths, archive_paths))


def read_archives(spark: SparkSession, folder: str, content: bool = True) -> DataFrame:
    """Read response and revisit records from the plain or gzipped archives in a folder.

    ``payload_digest`` is a hexadecimal SHA-1, computed from the payload for responses. A truncated
    record or digest mismatch raises an error. If ``content`` is false, HTTP headers and payloads
    are dropped in the read task.

    A ``.warc.gz`` file is streamed, so it can be any size and memory grows only with the largest
    record. A plain ``.warc`` file is loaded fully into memory, subject to Spark's 2 GB limit.
    """
    schema = pa.schema(
        [
            field
            for field in RECORD_SCHEMA
            if content or field.name not in CONTENT_COLUMNS
        ]
    )

    def parse(batches):
        records = (
            record
            for stream in _file_streams(batches)
            for record in _read_records(stream)
        )
        for rows in _batch_records(records):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return _read_file_chunks(spark, folder).mapInArrow(parse, from_arrow_schema(schema))


def _read_file_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the uncompressed bytes of each ``file`` as consecutive rows within one task.

    Spark's text reader never splits a gzipped file and preserves all bytes between separators.
    """
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.warc.gz")
    terminated_line = F.concat(F.col("value").cast("binary"), F.lit(b"\n"))
    plain_files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc")
    return lines.select(file_id, terminated_line.alias("piece")).union(
        plain_files.select(file_id, "content")
    )


def _file_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[io.BufferedReader]:
    def iter_chunks():
        for batch in batches:
            data, offsets = utf8_bytes(batch["piece"])
            file_ids = batch["file"].to_numpy()
            for start, length in zip(*find_runs(file_ids)):
                yield file_ids[start], memoryview(
                    data[offsets[start] : offsets[start + length]]
                )

    for _, group in groupby(iter_chunks(), itemgetter(0)):
        yield io.BufferedReader(_ChunkStream(map(itemgetter(1), group)))


class _ChunkStream(io.RawIOBase):
    """A stream that reads lazily from an iterator of non-empty chunks."""

    def __init__(self, chunks: Iterator[memoryview]):
        self._chunks, self._rest = chunks, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._chunks, b"")
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _serialize_record(record: dict) -> bytes:
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    digest = record["payload_digest"]
    fields = {name: record[column] for column, name in _HEADER_FIELDS.items()} | {
        "WARC-Profile": (
            _SAME_PAYLOAD_PROFILE if record["record_type"] == "revisit" else None
        ),
        "WARC-Payload-Digest": digest and _format_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_digest(sha1(block).digest()),
        "Content-Type": (
            "application/http; msgtype=response" if record["http_headers"] else None
        ),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_escape_line_breaks(value)}"
        for name, value in fields.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _escape_line_breaks(value: object) -> str:
    text = str(value)
    return text.translate(_ESCAPED_BREAKS) if "\r" in text or "\n" in text else text


def _format_digest(digest: bytes) -> str:
    return "sha1:" + b32encode(digest).decode()


def _parse_digest(field: str) -> str | None:
    algorithm, _, digest = field.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        digest.lower() if len(digest) == 40 else b32decode(digest, casefold=True).hex()
    )


def _gzip_members(data: bytes, level: int) -> bytes:
    starts = range(0, len(data), _MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(data[start : start + _MAX_MEMBER_BYTES], level, 31)
        for start in starts
    )


def _read_records(stream: io.BufferedReader) -> Iterator[dict]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}."
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length or not stream.peek(1):
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short.")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    record = {
        column: fields.get(name.lower()) for column, name in _HEADER_FIELDS.items()
    }
    headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        head, blank_line, payload = block.partition(b"\r\n\r\n")
        headers = head + blank_line
    digest = _parse_digest(fields.get("warc-payload-digest", ""))
    size = None
    if record["record_type"] == "response":
        expected_digest = digest
        digest = sha1(payload).hexdigest()
        size = len(payload)
        if expected_digest not in (None, digest):
            raise ValueError(
                f"The payload of {record['record_id']} does not match its digest."
            )
    return record | {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "payload_digest": digest,
        "payload_bytes": size,
        "http_headers": headers,
        "payload": payload,
    }


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"])
        if batch_bytes >= MEGABYTE or len(batch) == _RECORD_BATCH_SIZE:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
