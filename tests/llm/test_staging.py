"""Tests for scratch table materialization and cleanup across pipeline steps."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from postmood.llm.staging import STORING_SWITCHES, keep, run_steps, workspace
from postmood.session import run_concurrently
from tests.support import assert_same_rows, list_scratch_entries, settings


def add_one(rows):
    return keep(rows, "test").selectExpr("id + 1 AS id")


def test_run_steps_retains_only_latest_result(spark):
    entries_before = list_scratch_entries(spark)
    table_counts = []

    def step(rows):
        new_dirs = list_scratch_entries(spark) - entries_before
        table_counts.append(sum(len(list(path.rglob("_SUCCESS"))) for path in new_dirs))
        return add_one(rows)

    assert_same_rows(run_steps(spark.range(2), [step] * 4, "test"), [(4,), (5,)])
    assert table_counts == [0, 1, 1, 1]
    assert len(list_scratch_entries(spark) - entries_before) == 1


def test_failed_step_cleans_up_without_affecting_later_tables(spark):
    def fail(rows):
        raise LookupError(add_one(rows).columns)

    entries_before = list_scratch_entries(spark)
    with pytest.raises(LookupError):
        run_steps(spark.range(2), [add_one, fail, add_one], "test")
    assert list_scratch_entries(spark) == entries_before
    assert_same_rows(add_one(spark.range(1)), [(1,)])


def test_store_splits_skewed_join_even_when_followed_by_aggregation(spark):
    def get_tasks_by_key():
        df = spark.range(100_000, numPartitions=8)
        df = df.selectExpr(
            "if(id % 3 = 0, 0, id % 100) AS key", "xxhash64(id) AS value"
        )
        joined_df = df.join(spark.range(100).toDF("key"), "key")
        with_task_df = joined_df.withColumn("task", F.spark_partition_id())
        return with_task_df.groupBy("key").agg(
            F.collect_set("task").alias("tasks"), F.max("value")
        )

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf), workspace(spark, "test") as scratch:
        baseline_task_counts, stored_task_counts = (
            {row.key: len(row.tasks) for row in result.collect()}
            for result in (get_tasks_by_key(), scratch.store(get_tasks_by_key()))
        )
    assert baseline_task_counts[0] == 1 < stored_task_counts[0]


def test_restores_session_config_after_concurrent_writes(spark):
    original_conf = dict(zip(STORING_SWITCHES, ("true", "false"), strict=True))
    with settings(spark, original_conf):
        run_concurrently(
            spark, [partial(keep, spark.range(n), "test") for n in range(6)]
        )
        assert {name: spark.conf.get(name) for name in original_conf} == original_conf
