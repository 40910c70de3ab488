"""Streaming jobs, each run to completion over a replay of a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.shards import QUARANTINED
from postmood.sources.corpus import CORPUS_COLUMNS, write_corpus_chunks
from postmood.sources.folders import scratch_folder, temporary_folder
from postmood.sources.lines import extract_file_id_from_path, write_numbered_lines
from postmood.sources.models import TableModelRegistry
from postmood.sources.resources import (
    load_labeller,
    load_predictor,
    load_preparer,
    load_scorer,
)
from postmood.sources.tables import read_table
from postmood.streaming import arrivals, ingest, monitors, predictions, scoring
from postmood.streaming.replay import (
    replay_files,
    replay_rows,
    estimate_state_partitions,
)
from postmood.streaming.runner import UNTIL_DRAINED, Limits

FILES_PER_BATCH = 8
_ARRIVAL_ORDER = ("arrived_at", "row_id")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feed file by file, recording per-batch preprocessing and prediction latency."""
    feed = _read_feed_rows(spark, data_dir)
    output = scratch_folder(spark, "scored")
    with temporary_folder(spark, "inbox") as input_dir:
        write_corpus_chunks(feed, input_dir, ["file_id"], "row_id")
        scored = scoring.score_folder(
            spark,
            data_dir,
            data_dir,
            input_dir,
            output,
            limits=UNTIL_DRAINED,
            columns=feed.columns,
        )
    return scored.drop("run_no")


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring stream midway and restart it twice; each row is written exactly once."""
    scorer = load_scorer(spark, data_dir, data_dir)
    output = scratch_folder(spark, "scored")
    feed = _read_feed_rows(spark, data_dir)
    half_file_count = max(1, feed.select("file_id").distinct().count() // 2)
    with replay_files(feed, "row_id", min(FILES_PER_BATCH, half_file_count)) as posts:
        for limits in (Limits(batches=1), UNTIL_DRAINED, UNTIL_DRAINED):
            scored = scoring.store_predictions(posts, scorer, output, limits)
    return scored.drop("tokens")


def stream_ingest_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest corpus files as they arrive and mark each line as accepted, repaired or quarantined."""
    output = scratch_folder(spark, "shards")
    with temporary_folder(spark, "inbox") as input_dir:
        write_numbered_lines(read_table(spark, data_dir, "shard_lines"), input_dir)
        valid, invalid = ingest.ingest_folder(
            spark, input_dir, output, FILES_PER_BATCH, numbered=True
        )
    return (
        valid.unionByName(
            invalid.withColumn("status", F.lit(QUARANTINED)), allowMissingColumns=True
        )
        .withColumn("file_id", extract_file_id_from_path())
        .select("file_id", "line_no", "status", "tokens", "sentiment", "category")
    )


def stream_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed file's latency from arrival to stored predictions, and the backlog."""
    predict = load_predictor(spark, data_dir, data_dir)
    output = scratch_folder(spark, "arrivals")
    return arrivals.measure_arrival_latency(
        _read_feed_rows(spark, data_dir), predict, output
    )


def stream_label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label raw posts by lexicon as they come in, skipping exact copies from any earlier batch."""
    labeller = load_labeller(spark, data_dir)
    output = scratch_folder(spark, "labelled")
    table = read_table(spark, data_dir, "raw_posts")
    with replay_rows(table) as posts:
        num_partitions = estimate_state_partitions(table)
        labelled = ingest.label_post_stream(
            posts, labeller, output, state_partitions=num_partitions
        )
    return labelled.select("post_id", "collected_at", "tokens", "sentiment", "category")


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment by event-time hour, dropping duplicates and very late posts."""
    predict = load_predictor(spark, data_dir, data_dir)
    output = scratch_folder(spark, "hours")
    table = read_table(spark, data_dir, "feed_posts")
    with replay_rows(table, _ARRIVAL_ORDER) as feed:
        num_partitions = estimate_state_partitions(table)
        return monitors.aggregate_hourly_sentiment(
            feed, predict, output, state_partitions=num_partitions
        )


def stream_accuracy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current model's per-file and cumulative accuracy as files arrive."""
    predict = load_predictor(spark, data_dir, data_dir)
    output = scratch_folder(spark, "accuracy")
    table = read_table(spark, data_dir, "feed_posts").select(
        "file_id", "row_id", "raw_data", "category"
    )
    with replay_rows(table, ["file_id", "row_id"]) as feed:
        return monitors.track_accuracy_over_time(feed, predict, output)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed row with the latest model as of its arrival time."""
    preparer = load_preparer(spark, data_dir)
    output = scratch_folder(spark, "scored")
    table = read_table(spark, data_dir, "feed_posts").select(
        *_ARRIVAL_ORDER, "raw_data"
    )
    with replay_rows(table, _ARRIVAL_ORDER) as feed:
        registry = TableModelRegistry(spark, data_dir)
        return predictions.score_with_latest_model(feed, preparer, registry, output)


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prediction per post, handling duplicate and out-of-order deliveries."""
    predict = load_predictor(spark, data_dir, data_dir)
    output = scratch_folder(spark, "posts")
    table = read_table(spark, data_dir, "feed_posts").select(
        "post_id", *_ARRIVAL_ORDER, "raw_data"
    )
    with replay_rows(table) as feed:
        return predictions.upsert_predictions(feed, predict, output)


def stream_new_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed terms outside the current model's vocabulary that are frequent enough to learn."""
    preparer = load_preparer(spark, data_dir)
    output = scratch_folder(spark, "terms")
    table = read_table(spark, data_dir, "feed_posts").select("arrived_at", "raw_data")
    with replay_rows(table) as feed:
        model = TableModelRegistry(spark, data_dir).current()
        return monitors.detect_new_terms(feed, preparer, model, output)


def _read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_posts").select(
        "row_id", "file_id", *CORPUS_COLUMNS
    )
