"""Tests for delimited file I/O, row numbering and scratch directories."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from postmood.jobs.labelling import label_folder
from postmood.session import create_small_df
from postmood.sources import delimited, word_files
from postmood.sources.corpus import read_corpus, staged_corpus, write_corpus
from postmood.sources.folders import scratch_folder, temporary_folder
from postmood.sources.positions import numbered_file_rows, with_file_split
from postmood.sources.tables import SCHEMAS
from tests.support import assert_same_rows, settings, collect_tuples

HEADER = "rawData\ttokens\tsentiment\tCategory\n"


@pytest.mark.parametrize(
    "dialect", [delimited.CSV, delimited.TSV], ids=["comma", "tab"]
)
def test_delimited_round_trip_preserves_text(spark, tmp_path, dialect):
    # Synthetic texts built from special characters and null markers to stress the parser.
    fragments = [*"a \t\"'\\\r\n,#\0\ufeffé\u2028", "null", "\\N", "NaN"]
    rng = random.Random(1)

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 5)))] * 9]
        )

    rows = [(generate_text(), n, generate_text()) for n in range(5000)]
    df = create_small_df(spark, rows, "first string, n int, last string").repartition(
        20
    )
    delimited.write_delimited(df, str(tmp_path), dialect)
    assert_same_rows(
        delimited.read_delimited(spark, str(tmp_path), dialect, df.schema), rows
    )


def test_write_corpus_overwrites_previous_output(spark, tmp_path):
    for row_id in (1, 2):
        rows = [(row_id, "text", "", None, "Neutral")]
        write_corpus(
            create_small_df(spark, rows, SCHEMAS["labelled_posts"]), str(tmp_path)
        )
    assert collect_tuples(read_corpus(spark, str(tmp_path))) == rows


def test_reads_third_party_csv_exports(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'user.name,content\r\nx,"say ""hi"", \\ok"\r\ny,\r\n'
    )
    actual = collect_tuples(delimited.read_raw_exports(spark, str(tmp_path)))
    assert actual == [("x", 'say "hi", \\ok'), ("y", None)]


def test_exports_require_content_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,text\n1,hello\n")
    with pytest.raises(ValueError, match="no 'content' column"):
        delimited.read_raw_exports(spark, str(tmp_path))


def test_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,content\n1,hello\n")
    (tmp_path / "b.csv").write_text("content,id\nhello,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        delimited.read_raw_exports(spark, str(tmp_path)).collect()


def test_missing_row_ids_are_assigned_by_file_name_and_position(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        HEADER + "".join(f"b{n}\tt\t0.0\tNeutral\n" for n in range(3))
    )
    (tmp_path / "a.csv").write_text(HEADER + '"a\n0"\tt\t0.0\tNeutral\n')
    with staged_corpus(spark, [str(path) for path in tmp_path.iterdir()]) as corpus_df:
        actual = collect_tuples(corpus_df.select("row_id", "raw_data"))
    assert_same_rows(actual, enumerate(["a\n0", "b0", "b1", "b2"], 1))


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    expected = [(str(n), n, n + offset) for n in range(1, 3001) for offset in (0, 3000)]
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}),
        numbered_file_rows(with_file_split(spark.read.text(str(tmp_path)))) as lines_df,
    ):
        assert_same_rows(lines_df.select("value", "line_no", "row_id"), expected)


def test_files_with_single_line_records_are_splittable(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "text\tt\t0.0\tNeutral\n" * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        corpus_df = read_corpus(
            spark, str(tmp_path), dialect=delimited.TSV | delimited.SINGLE_LINE
        )
        assert corpus_df.rdd.getNumPartitions() > 1
        assert collect_tuples(corpus_df) == [("text", "t", 0.0, "Neutral")] * 1000


def test_job_refuses_to_overwrite_its_input(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="would overwrite"):
        label_folder(spark, f"{tmp_path}/raw", odd_dir, f"file:{tmp_path}/")


def test_unrelated_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt is not an earlier output"):
            write_corpus(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_partitioned_table_from_another_writer_is_not_overwritten(spark, tmp_path):
    spark.range(2).selectExpr("id", "id as day").write.parquet(
        f"{tmp_path}/t", partitionBy="day"
    )
    with pytest.raises(FileExistsError, match="not an earlier output"):
        write_corpus(spark.range(1), f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 2


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://nn/shared/"},
        sparkContext=SimpleNamespace(applicationId="app-7"),
    )
    assert scratch_folder(session, "x").startswith("hdfs://nn/shared/postmood-app-7/x-")


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_temporary_folder_cleanup_preserves_parent(spark):
    with temporary_folder(spark, "test") as temp_dir:
        path = Path(temp_dir.removeprefix("file:"))
        assert path.is_dir()
    assert path.parent.is_dir() and not path.exists()


def test_reads_word_lists_in_published_formats(spark, tmp_path):
    # Synthetic entries in the file formats of the published lists.
    (tmp_path / "stop").write_text("the\ndon't\n")
    (tmp_path / "lexicon").write_text(
        "nice\t1.8\t0.7\t[2, 1]\r\n\r\n:(\t-1.9\nnice\t1.9"
    )
    (tmp_path / "index").write_text("  1 preamble\nax n 1 2\naxis n 6 3\ncat n 8 5\n")
    (tmp_path / "exceptions").write_text("axes ax axis\nmice mouse\n")
    assert_same_rows(
        word_files.read_stop_list(spark, f"{tmp_path}/stop", ["u"]),
        [("the", "base"), ("don't", "base"), ("u", "extra")],
    )
    assert_same_rows(
        word_files.read_valences(spark, f"{tmp_path}/lexicon"),
        [(1, "nice", 1.8), (3, ":(", -1.9), (4, "nice", 1.9)],
    )
    assert_same_rows(
        word_files.read_nouns(spark, f"{tmp_path}/index", f"{tmp_path}/exceptions"),
        [("ax", ["axes"]), ("axis", ["axes"]), ("cat", None)],
    )
