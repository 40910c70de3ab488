"""Element-wise lookups of word arrays in a lookup table.

Lemma, valence and model weight lookups are all joins between a row's words and a table.
Implemented as explode, join and regroup, each one shuffles the whole corpus. Lookup tables do not
grow with the corpus, so a table under the size limit is instead packed into a SQL session
variable, which Spark ships with the plan, and read by an array function. This avoids exploding or
shuffling rows and keeps them in the JVM. Larger tables fall back to the join.
"""

import uuid
import weakref
from collections import deque
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.arrays import evaluate_once, let

Step = Callable[[DataFrame], DataFrame]
Combine = Callable[[Column, Column], Column]

MAX_SHIPPED_BYTES = 64 * 1024 * 1024
# Offsets, null bits and padding of one packed entry, in addition to its word and value.
_ENTRY_OVERHEAD_BYTES = 96

# Session variable names released by garbage-collected tables. Redeclaring one frees its old value.
_free_variables: deque[str] = deque()


class WordTable:
    """A lookup table from unique, non-null ``word`` keys to ``value``, loaded once and reused.

    Use it only with DataFrames from the same Spark session as ``entries``.
    """

    def __init__(self, entries: DataFrame):
        num_cores = entries.sparkSession.sparkContext.defaultParallelism
        self._entries = entries.select("word", "value")
        entries = self._entries.coalesce(num_cores).persist()
        try:
            entry_bytes = (
                F.octet_length(F.to_json(F.struct("*"))) + _ENTRY_OVERHEAD_BYTES
            )
            num_entries, total_bytes = entries.agg(
                F.count("*"), F.sum(entry_bytes)
            ).first()
            self.shipped = (total_bytes or 0) <= MAX_SHIPPED_BYTES
            if self.shipped:
                self._bucket_count = num_entries // 2 + 1
                self._buckets = self._declare(
                    _pack_into_buckets(entries, self._bucket_count)
                )
        finally:
            entries.unpersist()

    def step(
        self, words: Column, combine: Combine, output: str, keep_unknown: bool = False
    ) -> Step:
        """Return a transformation that adds the column ``output`` as ``combine(words, values)``.

        ``words`` must be a non-null array. ``values`` has the same length and holds each word's
        value. Words missing from the table map to null, or to themselves with ``keep_unknown``.
        The expression is built once here rather than on every use.
        """
        if not self.shipped:
            return partial(self._join, words, combine, output, keep_unknown)

        def look_up(word: Column) -> Column:
            value = self._buckets[_bucket(word, self._bucket_count)][word]
            return F.coalesce(value, word) if keep_unknown else value

        result = let(
            words, lambda arr: let(F.transform(arr, look_up), partial(combine, arr))
        )
        return partial(self._project, evaluate_once(result).alias(output))

    def _project(self, column: Column, df: DataFrame) -> DataFrame:
        # A bound method, so that the step keeps this table and its session variable alive.
        return df.select("*", column)

    def _join(
        self,
        words: Column,
        combine: Combine,
        output: str,
        keep_unknown: bool,
        df: DataFrame,
    ) -> DataFrame:
        # The join key is a hash of the words: it needs no stored IDs and is stable across retries.
        keyed_df = df.select("*", evaluate_once(words).alias("_words")).withColumn(
            "_key", F.unhex(F.sha2(F.to_json("_words"), 256))
        )
        value = (
            F.coalesce("value", "word").alias("value")
            if keep_unknown
            else F.col("value")
        )
        # Both join sides read directly from a shuffle, so Spark can split partitions skewed by
        # frequent words and texts.
        values_df = (
            keyed_df.select("_key", "_words")
            .distinct()
            .select("_key", F.posexplode("_words").alias("position", "word"))
            .join(self._entries, "word", "left")
            .groupBy("_key")
            .agg(
                F.sort_array(F.collect_list(F.struct("position", value))).alias("found")
            )
            .select("_key", F.col("found.value").alias("_values"))
            .hint("rebalance")
        )
        result = let(
            F.coalesce("_values", F.array()), partial(combine, F.col("_words"))
        )
        return keyed_df.join(values_df, "_key", "left").select(
            *df.columns, evaluate_once(result).alias(output)
        )

    def _declare(self, packed: DataFrame) -> Column:
        try:
            name = _free_variables.pop()
        except IndexError:
            name = f"word_table_{uuid.uuid4().hex}"
        weakref.finalize(self, _free_variables.append, name)
        spark = packed.sparkSession
        spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {packed.dtypes[0][1]}")
        spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {{packed}})", packed=packed)
        return F.col(name)


def _bucket(word: Column, bucket_count: int) -> Column:
    return F.pmod(F.hash(word), F.lit(bucket_count))


def _pack_into_buckets(entries: DataFrame, bucket_count: int) -> DataFrame:
    """Pack all entries into one array of small maps, since Spark map lookups are linear scans."""
    all_buckets = entries.sparkSession.range(bucket_count, numPartitions=1).toDF(
        "bucket"
    )
    buckets = (
        entries.select(
            _bucket(F.col("word"), bucket_count).alias("bucket"),
            F.struct("*").alias("entry"),
        )
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(F.collect_list("entry").alias("entries"))
    )
    sorted_buckets = F.sort_array(F.collect_list(F.struct("bucket", "entries")))[
        "entries"
    ]
    return buckets.agg(F.transform(sorted_buckets, F.map_from_entries).alias("all"))
