"""End-to-end tests of the CLI commands on input files without IDs."""

import csv

import pytest
from pyspark.errors import StreamingQueryException

from postmood.cli import main
from postmood.operators.shards import HEADER
from postmood.sources.corpus import read_corpus
from postmood.sources.models import ModelFolder

# Synthetic posts and word lists.
TEXTS = (
    "Really great cats",
    'An "awful"\nday',
    "the cats, the day",
    "not great, very awful",
)
POSTS = [f"{text} https://x.example/{n}" for n in range(40) for text in TEXTS]
WORD_FILES = {
    "stop": "the\nan\n",
    "lexicon": "great\t3.1\nawful\t-2.9\n",
    "index": "cat n\n",
    "exc": "",
}


def run(command):
    main(command.split())


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with word tables, a labelled corpus, a test set and a trained model."""
    home = tmp_path_factory.mktemp("home")
    for name, text in WORD_FILES.items():
        (home / name).write_text(text)
    (home / "raw").mkdir()
    with open(home / "raw" / "posts.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("user.name", "content"), *[("x", post) for post in POSTS * 2]]
        )
    run(
        f"import-words --stop-list {home}/stop --lexicon {home}/lexicon --noun-index {home}/index"
        f" --noun-exceptions {home}/exc --word-lists {home}/words"
    )
    run(f"label --input {home}/raw --word-lists {home}/words --output {home}/corpus")
    run(f"train --corpus {home}/corpus --test-rows {home}/test --models {home}/models")
    return home


def test_label(spark, home, capsys):
    run(
        f"label --input {home}/raw --word-lists {home}/words --output {home}/corpus --full-rules"
    )
    assert (
        "Read 320 rows and labelled the 160 distinct ones." in capsys.readouterr().out
    )
    corpus_rows = read_corpus(spark, f"{home}/corpus").collect()
    assert sorted(row.raw_data for row in corpus_rows) == sorted(POSTS)
    assert {(row.tokens, row.category) for row in corpus_rows} == {
        ("really great cat", "Positive"),
        ("awful day", "Negative"),
        ("cat day", "Neutral"),
        ("not great very awful", "Neutral"),
    }


def test_score(spark, home):
    run(
        f"score --models {home}/models --word-lists {home}/words --input {home}/test"
        f" --output {home}/scored --files-per-batch 8"
    )
    scored_df = spark.read.parquet(f"{home}/scored/predictions/*/*").select(
        "tokens", "predicted"
    )
    test_df = read_corpus(spark, f"{home}/test").select("tokens", "category")
    assert sorted(scored_df.collect()) == sorted(test_df.collect()) != []


def test_malformed_files_in_strict_lenient_and_repair_modes(spark, home, tmp_path):
    # Deliberately malformed lines: one is truncated inside a quote, and one is wrapped in quotes.
    lines = [
        '"great cut',
        "awful\tx\t-0.6\tNegative",
        '"cats day\tcat day\t0.0\tNeutral"',
        "day",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([HEADER, *lines]))
    score_command = (
        f"score --models {home}/models --word-lists {home}/words --input {tmp_path}/in"
    )
    with pytest.raises(StreamingQueryException, match="MALFORMED"):
        run(f"{score_command} --output {tmp_path}/strict")

    run(f"{score_command} --output {tmp_path}/lenient --damaged")
    scored_rows = spark.read.parquet(f"{tmp_path}/lenient/predictions/*/*").collect()
    assert [row.tokens for row in scored_rows] == [
        "great cut",
        "awful",
        "cat day",
        "day",
    ]

    run(f"repair --corpus {tmp_path}/in --output {tmp_path}/out")
    corpus_df = read_corpus(spark, f"{tmp_path}/out/corpus")
    quarantine_df = read_corpus(spark, f"{tmp_path}/out/quarantine")
    assert sorted(row[:2] for row in corpus_df.collect()) == [
        (3, "awful"),
        (4, "cats day"),
    ]
    assert sorted(row[1:] for row in quarantine_df.collect()) == [
        (2, '"great cut'),
        (5, "day"),
    ]


def test_tune(spark, home, capsys):
    run(
        f"tune --corpus {home}/corpus --reg-params 5 0.01 --elastic-nets 1 --folds 2"
        f" --publish-to {home}/tuned"
    )
    assert "Chose reg_param 0.01 and elastic_net 1.0." in capsys.readouterr().out
    assert len(ModelFolder(spark, f"{home}/tuned").current().classes) == 3


def test_rechunk_and_sample_write_files_that_can_be_scored(spark, home):
    run(f"rechunk --corpus {home}/corpus --output {home}/chunks --chunks 2")
    run(
        f"sample --corpus {home}/chunks --output {home}/samples --batch-sizes 2 5 --chunks 3"
    )
    run(
        f"score --models {home}/models --word-lists {home}/words --untimed"
        f" --input {home}/samples/batch_size=5 --output {home}/sampled"
    )
    assert len(list(home.glob("chunks/*/*.csv"))) == 2
    assert spark.read.parquet(f"{home}/sampled/predictions/*/*").count() == 15


def test_benchmark(home, capsys):
    run(
        f"benchmark --models {home}/models --word-lists {home}/words --corpus {home}/corpus"
        " --batch-sizes 4 --chunks 2"
    )
    assert "Batch 1, 4 rows: preprocessing" in capsys.readouterr().out


def test_query(spark, odd_dir, tmp_path):
    run(f"query index_labels --data {odd_dir} --save-to {tmp_path}/labels")
    assert (
        spark.read.parquet(f"{tmp_path}/labels").filter("label = 0").first().category
        == "Neutral"
    )


def test_arrivals(spark, home, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "row_id\tfile_id\trawData\n1\t5\tgreat\n2\t6\tday\n"
    )
    run(
        f"arrivals --models {home}/models --word-lists {home}/words --corpus {tmp_path}/feed.csv"
        f" --output {tmp_path}/out --pace 0"
    )
    files_df = spark.read.parquet(f"{tmp_path}/out/files")
    assert sorted(row[:2] for row in files_df.collect()) == [(5, 1), (6, 1)]
