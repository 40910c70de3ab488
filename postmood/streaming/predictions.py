"""Streaming prediction jobs: point-in-time model scoring and per-post upserts."""

from datetime import datetime
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.text import text_words
from postmood.operators.classify import Classifier
from postmood.operators.lookup import Step
from postmood.operators.partitioning import spread
from postmood.operators.rows import max_row_per_key
from postmood.operators.words import TermPreprocessor
from postmood.sources.models import ModelRegistry
from postmood.sources.results import AppendTable, UpsertTable
from postmood.streaming.runner import UNTIL_DRAINED, Limits, run_stream

MODEL_CACHE_SIZE = 4

_MODEL_PREDICTION_SCHEMA = (
    "row_id bigint, model_id bigint, predicted string, probability double"
)
_POST_PREDICTION_SCHEMA = """post_id bigint, arrived_at timestamp_ntz, row_id bigint, predicted string,
    probability double, delivery_count bigint, first_arrived_at timestamp_ntz"""


def score_with_latest_model(
    feed: DataFrame,
    preprocessor: TermPreprocessor,
    registry: ModelRegistry,
    output: str,
    limits: Limits = UNTIL_DRAINED,
) -> DataFrame:
    """Classify each row with the latest model as of its ``arrived_at``.

    Every batch checks for newly published models, so no restart is needed. Models are loaded
    lazily. Rows that predate the first model are stored with null predictions.
    """
    table = AppendTable(
        feed.sparkSession, f"{output}/predictions", _MODEL_PREDICTION_SCHEMA
    )
    preprocess = preprocessor.terms(text_words("raw_data"))

    @lru_cache(MODEL_CACHE_SIZE)
    def load_classifier(model_id: int) -> Step:
        return Classifier(registry.load(model_id)).classify(F.col("terms"))

    def process_batch(batch_df: DataFrame, batch_no: int) -> bool:
        model_id_col = _get_model_id_as_of(F.col("arrived_at"), registry.published())
        model_ids = batch_df.agg(F.collect_set(model_id_col)).first()[0]
        df = spread(batch_df).withColumn("model_id", model_id_col)
        prediction_dfs = [
            df.filter("model_id is null").selectExpr(
                "row_id",
                "model_id",
                "string(null) as predicted",
                "double(null) as probability",
            )
        ]
        for model_id in model_ids:
            scored_df = load_classifier(model_id)(
                preprocess(df.filter(F.col("model_id") == model_id))
            )
            prediction_dfs.append(scored_df.select(*prediction_dfs[0].columns))
        return table.append(reduce(DataFrame.union, prediction_dfs), batch_no)

    run_stream(
        feed.select("row_id", "arrived_at", "raw_data"), process_batch, output, limits
    )
    return table.read()


def upsert_predictions(
    feed: DataFrame, predict: Step, output: str, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Upsert the prediction for each post's latest delivery, and count its deliveries.

    Rows without a ``post_id`` go to ``<output>/quarantine``.
    """
    spark = feed.sparkSession
    table = UpsertTable(
        spark, f"{output}/predictions", _POST_PREDICTION_SCHEMA, _get_latest_deliveries
    )
    quarantine = AppendTable(spark, f"{output}/quarantine", feed.schema)

    def process_batch(batch_df: DataFrame, batch_no: int) -> bool:
        quarantine.append(batch_df.filter("post_id is null"), batch_no)
        deliveries_df = predict(
            spread(batch_df).filter("post_id is not null")
        ).selectExpr("*", "1L as delivery_count", "arrived_at as first_arrived_at")
        return table.upsert(deliveries_df, batch_no)

    run_stream(feed, process_batch, output, limits)
    return table.read().drop("arrived_at")


def _get_latest_deliveries(rows: DataFrame) -> DataFrame:
    return max_row_per_key(
        rows,
        ["post_id"],
        ["arrived_at", "row_id"],
        delivery_count=F.sum("delivery_count"),
        first_arrived_at=F.min("first_arrived_at"),
    )


def _get_model_id_as_of(
    timestamp: Column, publish_times: dict[int, datetime]
) -> Column:
    """Return the id of the latest model published as of ``timestamp``; ties go to the highest id."""
    ids_newest_first = sorted(
        publish_times,
        key=lambda model_id: (publish_times[model_id], model_id),
        reverse=True,
    )
    candidates = [
        F.when(
            timestamp
            >= F.lit(publish_times[model_id].isoformat()).cast("timestamp_ntz"),
            model_id,
        )
        for model_id in ids_newest_first
    ]
    return F.coalesce(*candidates, F.lit(None).cast("bigint"))
