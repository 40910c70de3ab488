"""Row selection: null filtering, deduplication and top N per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.operators.partitioning import task_group_key

# The latest record for a post is the maximum by these columns. Nulls sort lowest.
FETCH_ORDER = (
    "collected_at",
    "like_count",
    "content",
    "topic",
    "lang",
    "author_id",
    "posted_at",
)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with nulls. Unlike ``dropna``, this keeps NaN and allows Parquet filter pushdown."""
    return df.filter(
        " and ".join(f"`{name}` is not null" for name in columns or df.columns)
    )


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the maximum row by ``order`` for each key, plus aggregates over the key's rows.

    An aggregate replaces any column of the same name. Using an aggregation instead of a window
    allows partial aggregation before the shuffle, so heavily skewed keys are not a problem.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order, *aggs)]
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    max_df = df.groupBy(*key).agg(
        F.max(F.struct(*order, *other_cols)).alias("winner"), *agg_exprs
    )
    output_cols = dict.fromkeys([*df.columns, *aggs])
    return max_df.select(*key, "winner.*", *aggs).select(*output_cols)


def newest_copies(posts: DataFrame, **aggs: Column) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the latest record."""
    return max_row_per_key(posts, ["post_id"], FETCH_ORDER, **aggs)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark applies the limit in every task before each shuffle, so no task receives a whole group.
    """

    def take_top_n(candidates_df: DataFrame, *key: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        return candidates_df.withColumn("place", rank).filter(F.col("place") <= n)

    partial_top_df = take_top_n(
        df.withColumn("_relay", task_group_key()), *group_cols, "_relay"
    )
    return take_top_n(partial_top_df.drop("_relay"), *group_cols)
