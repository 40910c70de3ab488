"""Tests for batch jobs on malformed records and for the train/test split of files without IDs."""

import csv
import io
import random
from collections import Counter

import pytest

from postmood.jobs.chunking import rechunk_files
from postmood.jobs.labelling import label_folder
from postmood.jobs.training import train_from_files, train_from_lines, tune_from_files
from postmood.operators.sampling import with_content_key
from postmood.operators.shards import HEADER
from postmood.operators.training import DEFAULT_REGULARIZATION
from postmood.plans import shards, shards_sql, training
from postmood.sources.corpus import CORPUS_COLUMNS, read_corpus
from tests.support import assert_same_rows, run_sql, collect_tuples

# Synthetic corpus lines, mostly duplicates, and deliberately malformed lines.
VALID_LINES = [
    f"post {n % 90}\tword{n % 2}\t0.0\t{('Neutral', 'Negative')[n % 2]}"
    for n in range(300)
]
MALFORMED = ["cut short", "one\ttoo\t0.0\tNeutral\tmany", "bad\tscore\thigh\tNeutral"]


def write_files(directory, lines, file_count=1, header=HEADER):
    directory.mkdir()
    for n in range(file_count):
        (directory / f"{n}.csv").write_text(
            "\n".join([header, *lines[n::file_count]]) + "\n"
        )
    return str(directory)


def read_quarantined_records(spark, quarantine_dir):
    return sorted(
        row.malformed_record.rstrip("\n")
        for row in read_corpus(spark, quarantine_dir).collect()
    )


def test_ragged_records_are_kept_without_corrupting_adjacent_rows(
    spark, odd_dir, tmp_path, capsys
):
    # Synthetic texts with CSV special characters, in a file larger than the parser's buffer.
    rng = random.Random(1)
    fragments = [*'",\n\\', "\r\n", "nice ", "x" * 300]
    records = [
        [str(n), "".join(rng.choices(fragments, k=6)), "", ",", '"']
        for n in range(9000)
    ]
    records = [fields[: rng.choice((1, 2, 3, 3, 4, 5))] for fields in records]
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "a.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("post_id", "content", "note"), *records]
        )
    paths = f"{tmp_path}/in", odd_dir, f"{tmp_path}/out"
    corpus_df = label_folder(spark, *paths, review=f"{tmp_path}/review")

    shape_by_field_count = {1: "short", 2: "short", 3: "whole", 4: "long", 5: "long"}
    expected = [
        (int(fields[0]), shape_by_field_count[len(fields)], "".join(fields[1:2]))
        for fields in records
    ]
    assert_same_rows(corpus_df.select("post_id", "shape", "raw_data"), expected)
    ragged_records = sorted(fields for fields in records if len(fields) != 3)
    review_rows = read_corpus(spark, f"{tmp_path}/review").collect()
    parsed_records = (
        next(csv.reader(io.StringIO(row.malformed_record, ""))) for row in review_rows
    )
    assert sorted(parsed_records) == ragged_records
    stdout = capsys.readouterr().out
    assert (
        f"Listed {len(ragged_records)} ragged" in stdout and "Read 9000 rows" in stdout
    )
    assert "only showing top 20 rows" in stdout


def test_rechunking_quarantines_malformed_records_and_preserves_text(spark, tmp_path):
    lines = ["007\t1e3\t0.5\tPositive\t007\t12", "cut short", "8\t9\t\t\t1e3\t-3"]
    input_dir = write_files(tmp_path / "in", lines, header=f"{HEADER}\tcode\tlikes")
    chunks_df = rechunk_files(
        spark, input_dir, f"{tmp_path}/out", 2, quarantine=f"{tmp_path}/bad"
    )
    assert_same_rows(
        chunks_df.select("raw_data", "tokens", "code", "likes", "chunk_no"),
        [("007", "1e3", "007", 12, 1), ("8", "9", "1e3", -3, 2)],
    )
    assert read_quarantined_records(spark, f"{tmp_path}/bad") == ["cut short"]


def test_train_test_split_is_independent_of_file_layout(spark, tmp_path, capsys):
    shuffled_lines = random.Random(2).sample(
        VALID_LINES + MALFORMED, len(VALID_LINES) + len(MALFORMED)
    )
    single_file_dir = write_files(tmp_path / "a", VALID_LINES)
    multi_file_dir = write_files(tmp_path / "b", shuffled_lines, 3)
    test_dirs = [f"{tmp_path}/test-{n}" for n in range(3)]
    models_dir = f"{tmp_path}/models"
    train_from_files(spark, single_file_dir, test_dirs[0], models_dir)
    valid_df = train_from_files(
        spark,
        multi_file_dir,
        test_dirs[1],
        models_dir,
        quarantine=f"{tmp_path}/records",
    )
    train_from_lines(
        spark, multi_file_dir, f"{tmp_path}/lines", test_dirs[2], models_dir
    )

    baseline, *others = (
        Counter(collect_tuples(read_corpus(spark, path).select(*CORPUS_COLUMNS)))
        for path in test_dirs
    )
    assert (
        others == [baseline, baseline]
        and 60 < baseline.total() < 120
        and {1, 2} <= set(baseline.values())
    )
    assert valid_df.count() == len(VALID_LINES)
    assert read_quarantined_records(spark, f"{tmp_path}/records") == sorted(MALFORMED)
    expected_quarantine = [
        (shuffled_lines.index(line) // 3 + 2, line) for line in MALFORMED
    ]
    assert_same_rows(
        read_corpus(spark, f"{tmp_path}/lines").drop("file_path"), expected_quarantine
    )
    stdout = capsys.readouterr().out
    assert "Quarantined 3 malformed records." in stdout and "quarantined: 3." in stdout


def test_tuning_fails_on_malformed_records_unless_quarantined(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", VALID_LINES + MALFORMED)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        tune_from_files(spark, input_dir, [DEFAULT_REGULARIZATION], 2)
    tuning_df = tune_from_files(
        spark, input_dir, [DEFAULT_REGULARIZATION], 2, quarantine=f"{tmp_path}/bad"
    )
    assert tuning_df.first().test_accuracy == 1


def test_heavily_duplicated_rows_get_distinct_content_keys(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, null, 'same') as text")
    keys_df = with_content_key(df, ["text"], ["id"]).select("content_key")
    assert keys_df.distinct().count() == 20_000


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_training_from_shards_accounts_for_every_line(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    lines_df = training.train_from_shards(spark, data_dir)
    reference_sql = f"""WITH {shards_sql.PARSED_LINES_CTES}
        SELECT file_id, line_no, status = 'repaired', category, CASE
            WHEN status = 'quarantined' THEN status
            WHEN raw_data || tokens || sentiment || category IS NULL THEN 'incomplete' END
        FROM lines WHERE status <> 'skipped'"""
    unscored_role_expr = "if(predicted is null, role, null)"
    actual_df = lines_df.selectExpr(
        "file_id", "line_no", "repaired", "category", unscored_role_expr
    )
    assert_same_rows(actual_df, collect_tuples(run_sql(data_dir, reference_sql)))
    accuracy_df = lines_df.filter("role = 'test'").selectExpr(
        "avg(int(category = predicted))"
    )
    assert_same_rows(lines_df.select("accuracy").distinct(), accuracy_df)


def test_repair_quarantines_all_unrecoverable_lines(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "scratch_folder", lambda *_: str(tmp_path))
    shards.repair_wrapped_lines(spark, sample_dir)
    reference_sql = f"""WITH {shards_sql.PARSED_LINES_CTES}
        SELECT file_id, line_no, line_text FROM lines WHERE status = 'quarantined'"""
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/*/*")
    assert_same_rows(quarantine_df, collect_tuples(run_sql(sample_dir, reference_sql)))
