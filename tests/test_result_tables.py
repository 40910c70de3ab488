"""Tests for result tables under repeated, out-of-order and interrupted writes."""

import pytest
from pyspark.sql import functions as F

from postmood.functions.text import text_words
from postmood.jobs.labelling import LABEL_COLUMNS, LabelledPosts, StoredCorpus
from postmood.jobs.rescoring import StoredPredictions
from postmood.jobs.shards import LineTables
from postmood.plans import labelling_sql, predictions, predictions_sql, shards_sql
from postmood.sources.resources import load_classifier, load_labeller
from postmood.sources.results import AppendTable, UpsertTable, SnapshotTable
from postmood.sources.tables import read_table
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_tuples,
    write_tables,
)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, possibly after other tasks have written output."""
    df = spark.range(8, numPartitions=8)
    return df.selectExpr("if(id < 7, id, raise_error('cut off')) as id")


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="cut off"):
        table.append(make_failing_df(spark), 0)
    assert collect_tuples(table.read()) == []
    table.append(spark.range(1), 0)
    table.append(spark.range(5), 0)
    assert collect_tuples(table.read()) == [(0,)]


def test_part_listing_sorts_numerically_and_skips_gaps_and_uncommitted_writes(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.last_part() == table.parts_after(-1) == {}
    for part_no in (1, 9, 10):
        table.append(spark.range(1), part_no)
    (tmp_path / "n11" / "stopped").mkdir(parents=True)
    assert table.last_part() == table.parts_after(9) == {10: table.parts()[10]}
    assert list(table.parts_after(1)) == [9, 10]
    assert table.parts_after(10) == {}
    assert table.next_part() == 11


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="cut off"):
        table.replace(make_failing_df(spark))
    table.replace(table.read().selectExpr("id + 1 as id"))
    assert collect_tuples(table.read()) == [(1,)]


def test_upsert_compaction_preserves_totals(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "FOLD_EVERY", 3)
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for upsert_no in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        table.upsert(
            spark.range(upsert_no % 2 + 1).selectExpr("id", "1L as n"), upsert_no
        )
    assert sorted(path.name for path in (tmp_path / "bases").iterdir()) == ["n2", "n5"]
    assert_same_rows(table.read(), [(0, 7), (1, 3)])


def test_incremental_labelling_handles_late_and_duplicate_loads(
    spark, odd_dir, label_content, tmp_path
):
    posts_df = read_table(spark, odd_dir, "raw_posts")
    table = LabelledPosts(spark, str(tmp_path))
    for load_filter in ("= 2", "is null", "< 2") * 2:
        table.add_load(
            posts_df.filter(f"minute(collected_at) {load_filter}"), label_content
        )
    result_df = table.read().select("post_id", "collected_at", *LABEL_COLUMNS)
    assert_matches_sql(result_df, odd_dir, labelling_sql.LABEL_INCREMENTAL_UPSERT)


def test_repeated_relabelling_leaves_labels_unchanged(spark, odd_dir, tmp_path):
    labeller = load_labeller(spark, odd_dir, "raw_data")
    corpus = StoredCorpus(spark, str(tmp_path))
    corpus.store(read_table(spark, odd_dir, "labelled_posts"))
    corpus.relabel(labeller)
    first_run_df = corpus.read()
    corpus.relabel(labeller)
    assert_same_rows(
        corpus.read().select("row_id", *LABEL_COLUMNS),
        first_run_df.select("row_id", *LABEL_COLUMNS),
    )
    assert not first_run_df.filter("category_changed").isEmpty()
    assert corpus.read().filter("category_changed").isEmpty()


def test_rescoring_is_idempotent(spark, odd_dir, preparer, tmp_path):
    old_id, new_id = (model[0] for model in odd_tables.SAVED_MODELS[:2])
    new_model = load_classifier(spark, odd_dir, new_id)
    feed_df = preparer.terms(text_words("raw_data"))(
        read_table(spark, odd_dir, "feed_posts")
    )
    table = StoredPredictions(spark, str(tmp_path))
    table.store(feed_df, old_id, load_classifier(spark, odd_dir, old_id))
    table.rescore(new_id, new_model)
    first_run_rows = collect_tuples(table.read())
    table.rescore(new_id, new_model)
    assert any(changed for *_, changed in first_run_rows)
    assert_same_rows(table.read(), first_run_rows)
    assert len(list(tmp_path.iterdir())) == 2


def test_rescoring_with_single_model_leaves_predictions_unchanged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **odd_tables.TABLES | {"saved_models": odd_tables.SAVED_MODELS[:1]}
    )
    result_df = predictions.rescore_predictions(spark, data_dir)
    assert result_df.filter("changed").isEmpty()
    assert_matches_sql(result_df, data_dir, predictions_sql.RESCORE_PREDICTIONS)


@pytest.mark.parametrize(
    ("repair", "set_aside"),
    [(True, "'quarantined'"), (False, "'quarantined', 'repaired'")],
)
def test_malformed_lines_are_quarantined_unchanged(
    spark, odd_dir, tmp_path, repair, set_aside
):
    lines_df = read_table(spark, odd_dir, "shard_lines")
    tables = LineTables(spark, str(tmp_path), lines_df.schema)
    tables.append(lines_df, 0, repair)
    reference_sql = f"""WITH {shards_sql.PARSED_LINES_CTES}
        SELECT file_id, line_no, line_text FROM lines WHERE status IN ({set_aside})"""
    assert_same_rows(
        tables.read().quarantined, collect_tuples(run_sql(odd_dir, reference_sql))
    )
