"""Streaming monitors for the feed: hourly sentiment, model accuracy and out-of-vocabulary terms."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.text import text_words
from postmood.functions.times import hour_start, to_utc_instant
from postmood.functions.valence import category_counts
from postmood.operators.classify import LinearModel
from postmood.operators.features import MIN_DOCS, term_statistics
from postmood.operators.lookup import Step
from postmood.operators.ordering import running_totals
from postmood.operators.partitioning import spread
from postmood.operators.words import TermPreprocessor
from postmood.sources.results import AppendTable, UpsertTable
from postmood.streaming.copies import sorted_out, with_fingerprint, with_running_counts
from postmood.streaming.runner import UNTIL_DRAINED, Limits, run_stream

MAX_DELAY_HOURS = 6

_HOURLY_SENTIMENT_SCHEMA = """hour_start timestamp_ntz, negative_count bigint, neutral_count bigint,
    positive_count bigint"""
_FILE_ACCURACY_SCHEMA = (
    "file_id bigint, row_count bigint, labelled_count bigint, correct_count bigint"
)
_TERM_STATS_SCHEMA = (
    "term string, doc_freq bigint, term_count bigint, first_arrived_at timestamp_ntz"
)


def aggregate_hourly_sentiment(
    feed: DataFrame,
    predict: Step,
    output: str,
    limits: Limits = UNTIL_DRAINED,
    max_delay_hours: int = MAX_DELAY_HOURS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate posts and count predicted sentiment per event-time hour.

    Rows that lack a timestamp or arrive over ``max_delay_hours`` late go to ``<output>/set_aside``.
    A post's deduplication state expires after the same delay. If a file arrives out of order, its
    rows behind the watermark cannot be checked for duplicates and are written there too.
    """
    spark = feed.sparkSession
    hourly_table = UpsertTable(
        spark, f"{output}/hours", _HOURLY_SENTIMENT_SCHEMA, partial(_sums, "hour_start")
    )
    quarantine = AppendTable(spark, f"{output}/set_aside", feed.schema)

    is_on_time = F.expr(
        f"(arrived_at <= posted_at + interval {max_delay_hours} hours) is true"
    )
    fingerprinted_df = with_fingerprint(feed, ["post_id", "posted_at", "raw_data"])
    fingerprinted_df = fingerprinted_df.withColumn(
        "fingerprint", F.when(is_on_time, F.col("fingerprint"))
    )
    hour = hour_start(F.col("posted_at")).alias("hour_start")
    counts = category_counts(F.col("predicted"))

    def process_batch(batch_df: DataFrame, batch_no: int) -> bool:
        with sorted_out(batch_df) as split_batch:
            quarantine.append(split_batch.uncounted, batch_no)
            return hourly_table.upsert(
                predict(split_batch.new).groupBy(hour).agg(*counts), batch_no
            )

    stream = with_running_counts(
        fingerprinted_df,
        _select_watermarked_keys(fingerprinted_df.filter(is_on_time), max_delay_hours),
    )
    run_stream(stream, process_batch, output, limits, state_partitions)

    negative, neutral, positive = map(
        F.col, ("negative_count", "neutral_count", "positive_count")
    )
    net_sentiment = (positive - negative) / (negative + neutral + positive)
    return hourly_table.read().withColumn("net_sentiment", net_sentiment)


def track_accuracy_over_time(
    feed: DataFrame, predict: Step, output: str, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Return the model's per-file and cumulative accuracy on labelled rows."""
    spark = feed.sparkSession
    accuracy_table = UpsertTable(
        spark, f"{output}/files", _FILE_ACCURACY_SCHEMA, partial(_sums, "file_id")
    )
    metrics = (
        F.count("*").alias("row_count"),
        F.count("category").alias("labelled_count"),
        F.count_if(F.col("category") == F.col("predicted")).alias("correct_count"),
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> bool:
        return accuracy_table.upsert(
            predict(spread(batch_df)).groupBy("file_id").agg(*metrics), batch_no
        )

    run_stream(
        feed.select("file_id", "raw_data", "category"), process_batch, output, limits
    )
    per_file_df = accuracy_table.read()
    cumulative_df = running_totals(
        per_file_df,
        [],
        "file_id",
        correct=F.col("correct_count"),
        labelled=F.col("labelled_count"),
    )
    return cumulative_df.select(
        *per_file_df.columns,
        F.try_divide("correct_count", "labelled_count").alias("accuracy"),
        F.try_divide("correct", "labelled").alias("running_accuracy"),
    )


def detect_new_terms(
    feed: DataFrame,
    preprocessor: TermPreprocessor,
    model: LinearModel,
    output: str,
    limits: Limits = UNTIL_DRAINED,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Return terms outside the model's vocabulary that occur in at least ``min_docs`` rows."""
    table = UpsertTable(
        feed.sparkSession, f"{output}/terms", _TERM_STATS_SCHEMA, _aggregate_term_stats
    )
    preprocess = preprocessor.terms(text_words("raw_data"))

    def process_batch(batch_df: DataFrame, batch_no: int) -> bool:
        term_stats_df = term_statistics(
            preprocess(spread(batch_df)), first_arrived_at=F.min("arrived_at")
        )
        return table.upsert(
            term_stats_df.join(model.terms, "term", "left_anti"), batch_no
        )

    run_stream(feed.select("arrived_at", "raw_data"), process_batch, output, limits)
    return table.read().filter(F.col("doc_freq") >= min_docs)


def _select_watermarked_keys(
    fingerprinted_df: DataFrame, max_delay_hours: int
) -> DataFrame:
    """Select fingerprint and event time, watermarked to expire state after the allowed delay."""
    df = fingerprinted_df.withColumn("written", to_utc_instant(F.col("posted_at")))
    # A future-dated post must not advance the watermark, or valid posts would count as late.
    # The extra second keeps a post that arrives exactly at the maximum delay.
    has_valid_event_time = F.col("posted_at") <= F.col("arrived_at")
    return (
        df.filter(has_valid_event_time)
        .withWatermark("written", f"{max_delay_hours} hours 1 second")
        .union(df.filter(~has_valid_event_time))
        .select("fingerprint", "written")
    )


def _sums(key: str, rows: DataFrame) -> DataFrame:
    return rows.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name != key]
    )


def _aggregate_term_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.sum("doc_freq").alias("doc_freq"),
        F.sum("term_count").alias("term_count"),
        F.min("first_arrived_at").alias("first_arrived_at"),
    )
