"""Row numbers and running totals that avoid sorting a whole table or group in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 4
RUNNING_BLOCK_WIDTH = 4096


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output: str = "row_num"
) -> NumberedRows:
    """Assign consecutive row numbers starting at 1.

    ``order_cols`` must form a unique key whose first column is numeric and non-null.

    Rows are split at quantiles into ranges of roughly equal size. Each range is numbered
    independently and offset by the exact row count of the preceding ranges. The bounds and counts
    are literals in the plan, so row numbers are stable across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = num_partitions * RANGES_PER_PARTITION
    keyed_df = df.withColumn("_key", F.col(order_cols[0]).cast("double"))
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = sorted(
        set(keyed_df.approxQuantile("_key", quantiles, 0.1 / num_ranges))
    ) or [0.0]
    bucketed_df = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_key", outputCol="_range"
    ).transform(keyed_df)

    range_sizes = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate((range_sizes.get(i, 0) for i in range(len(bounds) + 1)), initial=0)
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[int(_range)]")
    row_num = offset + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_cols)
    )
    return NumberedRows(
        bucketed_df.withColumn(output, row_num).drop("_key", "_range"), offsets[-1]
    )


def running_totals(
    df: DataFrame, group: Sequence[str], order_col: str, **values: Column
) -> DataFrame:
    """Add the cumulative sum of each value within its group, including the current row.

    ``order_col`` must be an integer column that is unique within its group, and group keys must be
    non-null. Rows are summed within blocks of adjacent ``order_col`` values and offset by the
    totals of the preceding blocks, so a large group is distributed across many tasks.
    """
    block_key = [*group, "_block"]
    block_id = F.floor(F.col(order_col) / RUNNING_BLOCK_WIDTH)
    # The join adds this filter to one side anyway. Applying it to both enables shuffle reuse.
    blocks_df = df.withColumns({"_block": block_id, **values}).filter(
        "_block is not null"
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in values]
    )
    offsets_df = (
        blocks_df.groupBy(*block_key)
        .agg(*[F.sum(name).alias(name) for name in values])
        .select(*block_key, prior_totals.alias("_before"))
    )
    block_window = (
        Window.partitionBy(*block_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(block_window) + F.zeroifnull(F.col("_before")[name])
        for name in values
    }
    return (
        blocks_df.join(offsets_df, block_key)
        .withColumns(totals)
        .select(*df.columns, *values)
    )
