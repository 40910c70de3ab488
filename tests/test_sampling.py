"""Tests for row numbering, running totals, chunking, train/test splits and sampling."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from postmood.jobs.chunking import BATCH_SIZES, write_contiguous_chunks
from postmood.operators import sampling
from postmood.operators.ordering import number_rows, running_totals
from postmood.plans.files import sample_batch_files
from postmood.plans.training import train_test_split
from postmood.session import create_small_df
from postmood.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

CORPUS = odd_tables.TABLES["labelled_posts"]


def ids(spark, row_count, num_partitions=3):
    return spark.range(row_count, numPartitions=num_partitions).toDF("row_id")


def test_number_rows_orders_keys_beyond_double_precision(spark):
    keys = [-(2**63), *range(2**62, 2**62 + 3000), 2**63 - 1]
    df = create_small_df(spark, [(key,) for key in reversed(keys)], "key bigint")
    numbered_df, row_count = number_rows(df, ["key"])
    assert row_count == len(keys)
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert_same_rows(numbered_df, [(key, n) for n, key in enumerate(keys, start=1)])


def test_running_totals_span_blocks_and_reset_per_group(spark):
    positions = range(-9000, 30_000, 7)
    df = create_small_df(
        spark, [(g, p) for g in "ab" for p in positions], "g string, p bigint"
    )
    totals = list(zip(positions, accumulate(positions), strict=True))
    expected = [(g, *pair) for g in "ab" for pair in totals]
    assert_same_rows(running_totals(df, ["g"], "p", total=F.col("p")), expected)


@pytest.mark.parametrize(
    ("split", "row_count", "chunk_nos"),
    [
        (sampling.split_contiguous, 11, [1, 1, 2, 2, 3, 3, 4, 4, 4, 4, 4]),
        (sampling.split_contiguous, 3, [4, 4, 4]),
        (sampling.split_contiguous, 0, []),
        (sampling.split_balanced, 11, [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4]),
        (sampling.split_balanced, 5, [1, 1, 2, 3, 4]),
        (sampling.split_balanced, 3, [1, 2, 3]),
    ],
)
def test_chunk_sizes(spark, split, row_count, chunk_nos):
    assert [
        row[-1] for row in sorted(collect_tuples(split(ids(spark, row_count), 4).rows))
    ] == chunk_nos


def test_writes_one_file_per_chunk_and_overwrites_previous_chunks(
    spark, odd_dir, tmp_path
):
    corpus_df = read_table(spark, odd_dir, "labelled_posts")
    write_contiguous_chunks(corpus_df, str(tmp_path), 5)
    chunks_df = write_contiguous_chunks(corpus_df, str(tmp_path), 3)
    partition_dirs = sorted(path.parent.name for path in tmp_path.glob("*/*.csv"))
    assert partition_dirs == ["chunk_no=1", "chunk_no=2", "chunk_no=3"]
    writer_task_ids = {path.name.split("-")[1] for path in tmp_path.glob("*/*.csv")}
    assert len(writer_task_ids) == 3
    assert_same_rows(chunks_df.select(*corpus_df.columns), CORPUS)


def test_train_ratio_holds_across_categories_and_id_ranges(spark, odd_dir):
    rows = train_test_split(spark, odd_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(
        row[0] for row in CORPUS if None not in row
    )
    for group in (
        rows,
        [row for row in rows if row.category == "Positive"],
        [row for row in rows if row.row_id < 700],
    ):
        train_count = sum(row.split == "train" for row in group)
        assert abs(train_count - 0.7 * len(group)) <= 2 * math.sqrt(len(group)) + 1


def test_splits_folds_and_samples_are_independent_of_partitioning_and_row_order(spark):
    def sample(df):
        return sampling.sample_exact(df, 50).rows

    for transform in (sampling.with_split, sampling.with_folds, sample):
        reordered_df = ids(spark, 3000, 7).orderBy(F.desc("row_id"))
        assert_same_rows(transform(ids(spark, 3000, 1)), transform(reordered_df))


def test_training_rows_are_evenly_distributed_across_folds(spark):
    train_df = sampling.with_split(ids(spark, 30_000)).filter(sampling.IS_TRAIN)
    fold_sizes = dict(
        collect_tuples(sampling.with_folds(train_df).groupBy("fold").count())
    )
    total = sum(fold_sizes.values())
    assert all(
        abs(fold_sizes[fold] - total / 3) <= 2 * math.sqrt(total) + 1
        for fold in (1, 2, 3)
    )


def test_sample_has_exact_size_when_too_few_rows_pass_threshold(spark, monkeypatch):
    monkeypatch.setattr(
        sampling, "uniform_draw", lambda *_: 0.9 - F.col("row_id") / 10_000
    )
    sample_df, sample_size = sampling.sample_exact(ids(spark, 200), 3)
    assert sample_size == 3
    assert_same_rows(sample_df, [(199, 1), (198, 2), (197, 3)])


def test_sample_files_have_exact_sizes_and_preserve_category_proportions(
    spark, odd_dir
):
    sampled_rows = sample_batch_files(spark, odd_dir).collect()
    neutral_ids = {row[0] for row in CORPUS if row[-1] == "Neutral"}
    for batch_size in BATCH_SIZES:
        size = min(20 * batch_size, len(CORPUS))
        sample = sorted(row for row in sampled_rows if row.batch_size == batch_size)
        assert [row.draw_no for row in sample] == list(range(1, size + 1))
        assert len({row.row_id for row in sample} & {row[0] for row in CORPUS}) == size
        chunk_nos = [row.chunk_no for row in sample]
        assert chunk_nos == sorted(chunk_nos)
        assert Counter(chunk_nos) == {
            n + 1: size // 20 + (n < size % 20) for n in range(20)
        }
        neutral_count = sum(row.row_id in neutral_ids for row in sample)
        assert (
            abs(neutral_count - size * len(neutral_ids) / len(CORPUS))
            <= 2.5 * math.sqrt(size) + 1
        )
