"""Tests for the physical plan properties that determine how queries scale."""

import pytest

from postmood.operators.partitioning import spread
from postmood.plans import labelling, predictions, sentiment, text, trends, vocabulary
from postmood.sources.tables import read_table, table_path
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        text.prepare_words,
        sentiment.word_valences,
        sentiment.score_sentiment,
        sentiment.score_sentiment_full_rules,
        predictions.predict_posts,
        predictions.explain_predictions,
    ],
)
def test_per_post_queries_avoid_shuffles_joins_and_python_udfs(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not [
        operator for operator in ("Exchange", "Join", "Python") if operator in plan
    ]
    assert plan.count("lower(") == 1


@pytest.mark.parametrize(
    "query", [trends.most_polar_posts, predictions.confident_errors]
)
def test_top_n_queries_limit_before_shuffle_and_clean_text_once(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert plan.count("lower(") == 1


def test_deduplication_uses_partial_aggregation_and_one_shuffle(spark, odd_dir):
    after_shuffle, before_shuffle = get_physical_plan(
        labelling.latest_posts(spark, odd_dir)
    ).split("Exchange")
    assert "Window" not in after_shuffle and "partial_max" in before_shuffle


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    scoring_plan = get_physical_plan(sentiment.score_sentiment(spark, odd_dir))
    assert "ReadSchema: struct<post_id:bigint,content:string>" in scoring_plan
    assert "PushedFilters: [IsNotNull(" in get_physical_plan(
        vocabulary.fit_vocabulary(spark, odd_dir)
    )


def test_repartitions_only_large_inputs_with_few_partitions(
    spark, data_root, odd_dir, tmp_path
):
    small_df = read_table(spark, odd_dir, "raw_posts")
    assert spread(small_df) is small_df
    if spark.sparkContext.defaultParallelism > 1:
        single_file_df = read_table(spark, f"{data_root}/sf0.1", "feed_posts")
        assert spread(single_file_df).rdd.getNumPartitions() > 1
        spread(single_file_df).write.parquet(table_path(str(tmp_path), "feed_posts"))
        multi_file_df = read_table(spark, str(tmp_path), "feed_posts")
        assert spread(multi_file_df) is multi_file_df
