"""Linear text classifiers, applied to documents without a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.arrays import evaluate_once, let, count_terms
from postmood.functions.text import text_words
from postmood.operators.lookup import Step, WordTable
from postmood.operators.words import TermPreprocessor
from postmood.session import create_small_df


@dataclass(frozen=True)
class LinearModel:
    """A common representation of logistic regression, naive Bayes and linear SVM models.

    A class's margin is its intercept plus ``idf`` times its weight for every occurrence of a term.
    The class with the highest margin is predicted, with ties broken by class order. ``terms`` has
    the columns ``term``, ``idf`` and ``weights``, an array in the order of ``classes``.
    """

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    terms: DataFrame

    @classmethod
    def from_arrays(
        cls,
        spark: SparkSession,
        classes: Sequence[str],
        intercepts: Sequence[float],
        terms: Sequence[str],
        idf: np.ndarray,
        weights: np.ndarray,
    ) -> "LinearModel":
        """Build a model from a weight matrix with one row per class and one column per term."""
        table = pa.table(
            {
                "term": pa.array(terms, pa.string()),
                "idf": pa.array(idf, pa.float64()),
                "weights": pa.array(weights.T.tolist(), pa.list_(pa.float64())),
            }
        )
        return cls(
            tuple(classes), tuple(map(float, intercepts)), spark.createDataFrame(table)
        )

    @classmethod
    def constant(cls, spark: SparkSession, class_name: str) -> "LinearModel":
        """Build a model that always predicts ``class_name``."""
        return cls.from_arrays(
            spark, [class_name], [0.0], [], np.zeros(0), np.zeros((1, 0))
        )

    def over_words(self, replacements: DataFrame) -> "LinearModel":
        """Return an equivalent model for raw words, before stop word removal and lemmatization.

        Each inflected form inherits its lemma's weights. This saves one of the two lookups per
        word, and about a third of the time from raw text to prediction.
        """
        word_forms = replacements.selectExpr("lemma as term", "word").join(
            self.terms, "term"
        )
        unchanged = self.terms.join(
            replacements.selectExpr("word as term"), "term", "left_anti"
        )
        terms = unchanged.unionByName(
            word_forms.selectExpr("word as term", "idf", "weights")
        )
        return replace(self, terms=terms)

    def best_class(self, margins: Column) -> Column:
        """Return the name of the class with the highest margin."""
        return F.get(
            F.lit(list(self.classes)), _index_of(margins, F.array_max(margins))
        )

    def of_class(self, values: Column, class_name: Column) -> Column:
        """Return a class's element of a per-class array, or null if the class is unknown."""
        return F.get(values, _index_of(F.lit(list(self.classes)), class_name))

    def probability(self, margins: Column, margin: Column) -> Column:
        """Return the softmax of one margin, subtracting the max to avoid overflow on long texts."""

        def softmax(max_margin: Column) -> Column:
            total = F.aggregate(
                margins, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_margin)
            )
            return F.exp(margin - max_margin) / total

        return let(F.array_max(margins), softmax)

    def used_terms(self) -> int:
        """Count the terms that have a nonzero weight for at least one class."""
        return self.terms.filter("exists(weights, weight -> weight != 0)").count()

    def weight_table(self) -> DataFrame:
        """Return ``category``, ``term`` and ``weight`` rows. Intercepts have an empty ``term``."""
        by_class = F.map_from_arrays(F.lit(list(self.classes)), "weights")
        intercepts = create_small_df(
            self.terms.sparkSession,
            [
                (name, "", value)
                for name, value in zip(self.classes, self.intercepts, strict=True)
            ],
            "category string, term string, weight double",
        )
        return intercepts.unionByName(
            self.terms.select("term", F.explode(by_class).alias("category", "weight"))
        )


class Classifier:
    """A model that is loaded once and reused to classify any number of DataFrames or batches."""

    def __init__(self, model: LinearModel):
        self.model = model
        # ``pulls`` holds the contribution of one occurrence of a term to each class's margin.
        value_expr = (
            "(idf, transform(weights, weight -> idf * weight) as pulls) as value"
        )
        self._table = WordTable(model.terms.selectExpr("term as word", value_expr))

    def margins(self, terms: Column) -> Step:
        """Return a step that adds ``margins``, an array with one margin per class."""

        def sum_contributions(contributions: Column) -> Column:
            return F.transform(
                F.lit(list(self.model.intercepts)),
                lambda bias, i: F.aggregate(
                    contributions, bias, lambda acc, x: acc + x[i]
                ),
            )

        return self._table.step(
            terms,
            lambda _, entries: let(
                F.array_compact(entries)["pulls"], sum_contributions
            ),
            "margins",
        )

    def classify(self, terms: Column) -> Step:
        """Return a step that adds ``margins``, the ``predicted`` class and its ``probability``."""
        add_margins = self.margins(terms)
        margins = F.col("margins")
        prediction_cols = (
            self.model.best_class(margins).alias("predicted"),
            self.model.probability(margins, F.array_max(margins)).alias("probability"),
        )
        return lambda df: add_margins(df).select("*", *prediction_cols)

    def known_count(self, terms: Column) -> Step:
        """Return a step that adds ``known_count``, the number of in-vocabulary term occurrences."""
        return self._table.step(
            terms, lambda _, entries: F.size(F.array_compact(entries)), "known_count"
        )

    def features(self, terms: Column) -> Step:
        """Return a step that adds ``features``, one struct per distinct in-vocabulary term.

        Each struct holds the ``term``, its ``tfidf`` and its ``contributions`` to each margin.
        """

        def build_feature(term_count: Column, entry: Column) -> Column:
            count = term_count["count"]
            fields = (
                term_count["term"].alias("term"),
                (count * entry["idf"]).alias("tfidf"),
                F.transform(entry["pulls"], lambda x: count * x).alias("contributions"),
            )
            return F.when(entry.isNotNull(), F.struct(*fields))

        bag_of_words = evaluate_once(count_terms(terms)).alias("_bag")
        add_features = self._table.step(
            F.col("_bag.term"),
            lambda _, entries: F.array_compact(
                F.zip_with("_bag", entries, build_feature)
            ),
            "features",
        )
        return lambda df: add_features(df.select("*", bag_of_words)).drop("_bag")


class Scorer:
    """A two-step pipeline that preprocesses and classifies the raw text in column ``text``."""

    def __init__(
        self,
        preprocessor: TermPreprocessor,
        classifier: Classifier,
        text: str = "raw_data",
    ):
        self.preparer = preprocessor
        self.classifier = classifier
        self.model = classifier.model
        self.prepare = preprocessor.terms(text_words(text))
        self.classify = classifier.classify(F.col("terms"))

    def __call__(self, df: DataFrame) -> DataFrame:
        """Add ``terms``, ``margins``, ``predicted`` and ``probability``."""
        return self.classify(self.prepare(df))


def classify(documents: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``margins``, ``predicted`` and ``probability`` to a single DataFrame of documents."""
    return Classifier(model).classify(F.col("terms"))(documents)


def multi_model_predictor(
    models: Mapping[int | str, LinearModel],
    model_col: str,
    replacements: DataFrame | None = None,
) -> Step:
    """Return a step that emits one row per document and model, with the ``predicted`` class.

    ``model_col`` holds the model's name. The models are concatenated into one model with all their
    classes, so each term is looked up once regardless of the number of models. With
    ``replacements``, the documents' ``terms`` are raw words; see ``LinearModel.over_words``.
    """
    if not models:
        raise ValueError("There are no models to classify with.")
    combined_model = _concatenate_models(list(models.values()))
    if replacements is not None:
        combined_model = combined_model.over_words(replacements)
    add_margins = Classifier(combined_model).margins(F.col("terms"))

    map_args, start = [], 1
    for name, model in models.items():
        map_args += [
            F.lit(name),
            model.best_class(F.slice("margins", start, len(model.classes))),
        ]
        start += len(model.classes)
    predictions = F.explode(F.create_map(*map_args)).alias(model_col, "predicted")
    return lambda documents: add_margins(documents).select(
        *documents.columns, predictions
    )


def _concatenate_models(models: Sequence[LinearModel]) -> LinearModel:
    term_dfs = [
        model.terms.selectExpr("*", f"{m} as model") for m, model in enumerate(models)
    ]
    weights_sql = ", ".join(
        f"sum(if(model = {m}, idf * weights[{i}], 0))"
        for m, model in enumerate(models)
        for i in range(len(model.classes))
    )
    return LinearModel(
        classes=tuple(name for model in models for name in model.classes),
        intercepts=tuple(value for model in models for value in model.intercepts),
        terms=reduce(DataFrame.unionByName, term_dfs)
        .groupBy("term")
        .agg(F.expr("1D as idf"), F.expr(f"array({weights_sql}) as weights")),
    )


def _index_of(values: Column, value: Column) -> Column:
    return F.array_position(values, value).cast("int") - 1
