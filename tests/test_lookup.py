"""Tests for word lookup tables above and below the size threshold for falling back to a join."""

import gc

import pytest
from pyspark.sql import functions as F

from postmood.operators import lookup
from postmood.operators.lookup import WordTable
from postmood.plans import (
    labelling,
    labelling_sql,
    predictions,
    predictions_sql,
    streams,
    streams_sql,
)
from postmood.session import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    list_scratch_entries,
)

TEXTS = [(["b", "x", "a", "b"],), ([],), (["b", "x", "a", "b"],)]


def run_lookup(spark, entries):
    table = WordTable(create_small_df(spark, entries, "word string, value int"))
    apply_lookup = table.step(F.col("words"), lambda _, values: values, "values")
    return table, apply_lookup(
        create_small_df(spark, TEXTS, "words array<string>")
    ).select("values")


@pytest.mark.parametrize("shipped", [True, False])
def test_lookup_values_align_with_input_words(spark, monkeypatch, shipped):
    if not shipped:
        monkeypatch.setattr(lookup, "MAX_SHIPPED_BYTES", 100)
    scratch_before = list_scratch_entries(spark)
    table, result_df = run_lookup(spark, [("a", 1), ("b", 2)])
    assert table.shipped == shipped and list_scratch_entries(spark) == scratch_before
    assert ("Join" not in get_physical_plan(result_df)) == shipped
    assert_same_rows(result_df, [([2, None, 1, 2],), ([],), ([2, None, 1, 2],)])


def test_empty_table_returns_null_for_every_word(spark):
    assert_same_rows(run_lookup(spark, [])[1], [([None] * 4,), ([],), ([None] * 4,)])


def test_results_stay_valid_after_table_gc_and_variable_reuse(spark, monkeypatch):
    first_df = run_lookup(spark, [("a", 1)])[1]
    gc.collect()
    # Disable uuid so that generating a new variable name raises an error.
    monkeypatch.setattr(lookup, "uuid", None)
    assert run_lookup(spark, [("a", 9)])[0].shipped
    assert_same_rows(
        first_df.filter("size(values) > 0").distinct(), [([None, None, 1, None],)]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (labelling.label_corpus, labelling_sql.LABEL_CORPUS),
        (predictions.explain_predictions, predictions_sql.EXPLAIN_PREDICTIONS),
        (streams.stream_upsert_predictions, streams_sql.STREAM_UPSERT_PREDICTIONS),
    ],
    ids=["labelling", "explaining", "streaming"],
)
def test_queries_match_sql_with_join_fallback(
    spark, monkeypatch, odd_dir, query, statement
):
    monkeypatch.setattr(lookup, "MAX_SHIPPED_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
