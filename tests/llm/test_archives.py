"""Tests for WARC archives: on-disk format, round trips and revisit records."""

import gzip
import random
import zlib
from hashlib import sha1

import pytest

from postmood.llm import revisits
from postmood.llm.revisits import (
    deduplicate_archives,
    page_records,
    resolve_revisits,
    write_deduplicated,
)
from postmood.llm.warc_files import read_archives, write_archives
from postmood.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, settings

REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def build_page_records(spark, rows):
    pages_df = create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return page_records(with_conflicting_columns(pages_df))


def expected_report(rows):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    original_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    for page_id, payload in payloads.items():
        original_id = original_ids[payload] if len(payload) >= 1000 else page_id
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_large_duplicate_payloads_become_revisits(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(revisits, "MAX_BROADCAST_BYTES", broadcast_bytes)
    htmls = (
        [*EDGE_CASE_TEXTS, "é" * 500, "a" * 999] * 3
        + ["hot " * 300] * 200
        + ["once " * 300]
    )
    rows = [
        (n - 9, None if n % 5 else "http://a.example/", html)
        for n, html in enumerate(htmls)
    ]
    write_deduplicated(build_page_records(spark, rows), f"{tmp_path}/out")
    result_df = resolve_revisits(spark, f"{tmp_path}/out")
    assert_same_rows(result_df.select(*REPORT_COLUMNS), expected_report(rows))

    page_ids = {row.record_id: row.page_id for row in result_df.collect()}
    assert len(page_ids) == len(rows)
    assert all(
        page_ids.get(row.refers_to_id) == row.refers_to for row in result_df.collect()
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert archive_bytes.count(b"hot " * 300) == 1


def test_payloads_round_trip_without_record_injection(spark, tmp_path):
    # Synthetic data: a page and a URL that imitate WARC headers, and a page over 16 MiB.
    fake_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    records_df = build_page_records(
        spark, [(1, f"a:{fake_header}", fake_header), *[(None, "b:", "z" * 2**24)] * 2]
    )
    write_archives(records_df, f"{tmp_path}/out")
    assert_same_rows(
        read_archives(spark, f"{tmp_path}/out").drop("url"), records_df.drop("url")
    )


def test_splits_large_partition_across_archives(spark, tmp_path):
    records_df = build_page_records(
        spark, [(n, "a:", f"page {n}") for n in range(25)]
    ).coalesce(1)
    write_archives(records_df, f"{tmp_path}/out", records_per_file=10)
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert sorted(archive.count(b"WARC/1.1") for archive in archives) == [5, 10, 10]
    assert_same_rows(read_archives(spark, f"{tmp_path}/out"), records_df)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    write_archives(
        build_page_records(spark, [(1, "a:", "x"), (2, "b:", "y")]).coalesce(1),
        f"{tmp_path}/out",
    )
    [path] = tmp_path.glob("out/*.warc.gz")
    decompressor = zlib.decompressobj(31)
    first_record = decompressor.decompress(path.read_bytes())
    for record in (first_record, gzip.decompress(decompressor.unused_data)):
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Length: %d" % len(block)
        )


def test_merging_crawls_repoints_revisits_to_new_original(spark, tmp_path):
    rows = [(n, f"http://a.example/{n}", "same " * 300) for n in range(4)]
    write_deduplicated(build_page_records(spark, rows[:2]), f"{tmp_path}/crawl-1")
    write_deduplicated(
        build_page_records(spark, rows[2:] + rows[3:]), f"{tmp_path}/crawl-2"
    )
    deduplicate_archives(spark, f"{tmp_path}/crawl-*", f"{tmp_path}/merged")
    expected = list(expected_report(rows))
    result_df = resolve_revisits(spark, f"{tmp_path}/merged")
    assert_same_rows(result_df.select(*REPORT_COLUMNS), expected + expected[3:])
    assert {row.refers_to_url for row in result_df.collect()} == {
        None,
        "http://a.example/3",
    }


def test_binary_payloads_are_streamed_across_batches_and_files(spark, tmp_path):
    # Synthetic payloads with line breaks, byte order marks and invalid UTF-8.
    rng = random.Random(1)
    fragments = [b"\r", b"\n", b"\r\n", b"\0", b"\xff", b"\xef\xbb\xbf", b"a"]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(60)
    ]
    payloads.append(rng.randbytes(200_000))
    header = (
        b"WARC/1.1\r\nWARC-Type: response\r\nPage-ID: %d\r\nContent-Length: %d\r\n\r\n"
    )
    records = [
        header % (n, len(payload)) + payload + b"\r\n\r\n"
        for n, payload in enumerate(payloads)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[40:]))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[20:40])))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:20]))
    size_limits = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.sources.binaryFile.maxLength": "100000",
    }
    with settings(spark, size_limits):
        result_df = read_archives(spark, str(tmp_path)).select("page_id", "payload")
        assert_same_rows(result_df, enumerate(payloads))


@pytest.mark.parametrize(
    ("name", "stored"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reads_third_party_archives_and_raises_on_corruption(
    spark, tmp_path, name, stored
):
    # Synthetic archive: a non-capture record, and a revisit whose original is missing.
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:%s\r\n" % (
        b"A" * 32
    )
    archive = warcinfo + revisit + b"Content-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / name).write_bytes(stored(archive))
    result_df = resolve_revisits(spark, str(tmp_path)).select(*REPORT_COLUMNS)
    assert_same_rows(result_df, [(None, None, "0" * 40, "revisit", None)])
    wrong_digest = archive.replace(b"revisit", b"response")
    for corrupt_archive, message in (
        (warcinfo[:-5], "cut short"),
        (wrong_digest, "does not match"),
    ):
        (tmp_path / name).write_bytes(stored(corrupt_archive))
        with pytest.raises(Exception, match=message):
            read_archives(spark, str(tmp_path)).collect()
