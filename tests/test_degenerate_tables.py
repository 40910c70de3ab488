"""Tests for queries on empty tables and tables with constant values."""

from datetime import timedelta

import pytest

from postmood.plans import all_queries, latency, latency_sql
from tests import odd_tables
from tests.support import assert_matches_sql, get_reference_sql, write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **odd_tables.WORD_LISTS_AND_MODELS
    )


@pytest.mark.parametrize(
    "name",
    [
        "label_corpus",
        "rechunk_corpus",
        "category_threshold_sweep",
        "vocabulary_size_sweep",
        "evaluate_models",
        "latency_cost_fit",
        "stream_accuracy_over_time",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    query = all_queries()[name]
    assert_matches_sql(query(spark, empty_dir), empty_dir, get_reference_sql(query))


@pytest.mark.parametrize(
    "sizes", [(10, 10, 10), (1, 10, 100)], ids=["one size", "three sizes"]
)
def test_latency_cost_fit_with_constant_batch_size_or_latency(spark, tmp_path, sizes):
    start = odd_tables.START
    step = timedelta(microseconds=100_100)
    rows = [
        (1, n, size, start, start + step, start + n * step)
        for n, size in enumerate(sizes, 1)
    ]
    data_dir = write_tables(tmp_path, batch_timings=rows)
    regression_df = latency.latency_cost_fit(spark, data_dir)
    assert_matches_sql(regression_df, data_dir, latency_sql.LATENCY_COST_FIT)
