"""Model registries backed by the library's own model directories or by model tables."""

from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postmood.functions.valence import NEGATIVE, NEUTRAL, POSITIVE
from postmood.operators.classify import LinearModel
from postmood.session import create_small_df
from postmood.sources.folders import FileSystemClient
from postmood.sources.results import AppendTable
from postmood.sources.tables import read_table, table_path


class ModelRegistry(Protocol):
    """A collection of published models. The one with the highest id is current."""

    def published(self) -> dict[int, datetime]:
        """Return each model's publication time in UTC, keyed by model id."""

    def load(self, model_id: int) -> LinearModel:
        """Load the model with the given id."""

    def current_id(self) -> int:
        published = self.published()
        if not published:
            raise LookupError("No model has been published.")
        return max(published)

    def current(self) -> LinearModel:
        return self.load(self.current_id())


class TableModelRegistry(ModelRegistry):
    """A registry of three-class models in the ``saved_models`` and ``model_terms`` tables."""

    # Listed in tie-breaking order.
    CLASSES = (NEUTRAL, NEGATIVE, POSITIVE)

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._headers = {}

    def published(self) -> dict[int, datetime]:
        headers = read_table(self._spark, self._data_dir, "saved_models").collect()
        self._headers = {header.model_id: header for header in headers}
        return {header.model_id: header.saved_at for header in headers}

    def load(self, model_id: int) -> LinearModel:
        if model_id not in self._headers:
            self.published()
        suffixes = [name.lower() for name in self.CLASSES]
        intercepts = tuple(
            self._headers[model_id][f"intercept_{name}"] for name in suffixes
        )
        weights = F.array(*[f"weight_{name}" for name in suffixes])
        terms = (
            read_table(self._spark, self._data_dir, "model_terms")
            .filter(F.col("model_id") == model_id)
            .select("term", "idf", weights.alias("weights"))
        )
        return LinearModel(self.CLASSES, intercepts, terms)


class ModelFolder(ModelRegistry):
    """A registry of models with arbitrary classes. Interrupted saves leave earlier models intact.

    Each model is a separate Parquet table of its terms, plus a header row with a null term that
    holds the classes and intercepts.
    """

    _SCHEMA = "term string, idf double, weights array<double>, classes array<string>"
    _MARKER = "_PUBLISHED"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = FileSystemClient(spark, path)
        self._saved = AppendTable(spark, path, self._SCHEMA)

    def save(
        self, model: LinearModel, model_id: int | None = None, publish: bool = True
    ) -> int:
        """Save a model and return its id. By default, use the next id and publish it as current."""
        if model_id is None:
            model_id = self._saved.next_part()
        header = [(None, None, list(model.intercepts), list(model.classes))]
        model_df = create_small_df(self._spark, header, self._SCHEMA).unionByName(
            model.terms, allowMissingColumns=True
        )
        self._saved.append(model_df, model_id)
        if publish:
            self._files.touch(f"{self._saved.parts()[model_id]}/{self._MARKER}")
        return model_id

    def saved_ids(self) -> list[int]:
        """Return the ids of all saved models, including unpublished ones."""
        return list(self._saved.parts())

    def published(self) -> dict[int, datetime]:
        published_at = {}
        for model_id, model_dir in self._saved.parts().items():
            if self._files.exists(marker := f"{model_dir}/{self._MARKER}"):
                seconds = self._files.modified_millis(marker) / 1000
                published_at[model_id] = datetime.fromtimestamp(seconds, UTC).replace(
                    tzinfo=None
                )
        return published_at

    def load(self, model_id: int) -> LinearModel:
        model_df = self._saved.read_parts([self._saved.parts()[model_id]])
        header = model_df.filter("term is null").collect()[0]
        terms = model_df.filter("term is not null").drop("classes")
        return LinearModel(tuple(header.classes), tuple(header.weights), terms)


def open_model_registry(spark: SparkSession, path: str) -> ModelRegistry:
    """Open the registry at ``path``, detecting whether it uses model tables or directories."""
    if FileSystemClient(spark, path).exists(table_path(path, "saved_models")):
        return TableModelRegistry(spark, path)
    return ModelFolder(spark, path)
