"""Tests for running Spark actions concurrently."""

import threading
from functools import partial

from postmood.session import run_concurrently


def test_concurrent_tasks_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def task(name):
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    results = run_concurrently(spark, [partial(task, "a"), partial(task, "b")])
    assert results == [("caller", "a"), ("caller", "b")]
