"""Partitioning helpers for inputs with too few or very many partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.session import create_small_df

# Input size at which text processing outweighs the overhead of a task and of shuffling its rows.
BYTES_WORTH_A_TASK = 256 * 1024
MIN_ROW_GROUP_BYTES = 16 * 1024 * 1024
RELAYS = 512


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a file scan or a micro-batch of files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_parallelism(df: DataFrame, pieces: int = 1) -> int:
    """Estimate how many cores a scan can use when its text is processed in ``pieces`` batches."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(num_cores, estimated_bytes(df) // pieces // BYTES_WORTH_A_TASK))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few large files across all cores before expensive per-row work.

    Tiny inputs, and inputs that already have enough partitions, are returned without a shuffle.
    """
    num_tasks = estimate_parallelism(df)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and _is_small_single_file(df, num_tasks // 2)
        else df
    )


def _is_small_single_file(df: DataFrame, pieces: int) -> bool:
    if df.rdd.getNumPartitions() <= pieces:
        return True
    # Spark creates more splits for a small file than it has row groups, leaving the extras empty.
    return (
        estimated_bytes(df) <= pieces * MIN_ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    )


def partition_per_key(
    df: DataFrame, columns: Sequence[str], keys: Sequence[tuple] | None = None
) -> DataFrame:
    """Assign each distinct key in ``columns`` its own partition, to write one file per key.

    Hash partitioning would put several keys in one task. There are only as many keys as files,
    which Spark lists anyway. Pass ``keys`` if they are already known to avoid a scan.
    """
    join_key = F.struct(*columns)
    if keys is None:
        keys = df.select(*columns).distinct().collect()
    schema = f"_key {df.select(join_key).dtypes[0][1]}, _task int"
    partition_ids = create_small_df(
        df.sparkSession, [(tuple(key), i) for i, key in enumerate(keys)], schema
    )
    assigned_df = df.join(partition_ids, join_key == F.col("_key"), "left")
    return assigned_df.repartitionById(max(len(keys), 1), "_task").drop("_key", "_task")


def task_group_key() -> Column:
    """Return a salt key that splits a stage's tasks into ``RELAYS`` groups.

    Per-task sketches and top-k lists are small, but a huge scan has a million tasks, and a single
    reducer would receive all their partial results for a key. Pre-aggregating by this salt
    distributes that work.
    """
    return F.pmod(F.spark_partition_id(), F.lit(RELAYS))
