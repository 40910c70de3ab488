"""Backfill stored predictions when a new model is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.classify import Classifier
from postmood.sources.results import SnapshotTable


class StoredPredictions:
    """Persistent table with one prediction per ``row_id`` and the id of the model that made it.

    Preprocessed terms are stored with each row, so backfills need not join or re-clean the posts.
    """

    _SCHEMA = """row_id bigint, terms array<string>, model_id bigint, predicted string,
        probability double, old_predicted string"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, self._SCHEMA)

    def store(self, docs_df: DataFrame, model_id: int, classifier: Classifier) -> None:
        """Initialize the table with the given model's predictions."""
        scored_df = _classify_documents(docs_df, model_id, classifier)
        self._table.replace(scored_df.withColumn("old_predicted", F.col("predicted")))

    def rescore(self, model_id: int, classifier: Classifier) -> None:
        """Rescore rows from other models, saving the previous prediction as ``old_predicted``."""
        stored_df = self._table.read()
        is_current = F.col("model_id") == model_id
        stale_df = stored_df.filter(~is_current).selectExpr(
            "row_id", "terms", "predicted as old_predicted"
        )
        if not stale_df.isEmpty():
            rescored_df = _classify_documents(stale_df, model_id, classifier).select(
                *stored_df.columns
            )
            self._table.replace(stored_df.filter(is_current).union(rescored_df))

    def read(self) -> DataFrame:
        changed = F.col("predicted") != F.col("old_predicted")
        return self._table.read().drop("terms").withColumn("changed", changed)


def _classify_documents(
    docs_df: DataFrame, model_id: int, classifier: Classifier
) -> DataFrame:
    scored_df = classifier.classify(F.col("terms"))(docs_df)
    return scored_df.withColumn("model_id", F.lit(model_id).cast("bigint"))
