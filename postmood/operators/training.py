"""Classifier training on documents with ``terms`` and ``category`` columns."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched
from statistics import median_low
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.classify import LinearModel
from postmood.operators.features import (
    MIN_DOCS,
    VOCABULARY_SIZE,
    select_vocabulary,
    class_term_statistics,
    term_statistics,
    with_idf,
)
from postmood.operators.penalty_grid import fit_together
from postmood.session import run_concurrently, execute, create_small_df

MAX_ITERATIONS = 100
MAX_CONCURRENT_FITS = 8

# Each task returns a model-sized gradient in every iteration, so the overhead of small tasks
# outweighs the extra parallelism.
MIN_DOCUMENTS_PER_TASK = 100_000
MAX_DOCUMENTS_PER_TASK = 1_500_000
# Maximum number of gradients summed by one node of the aggregation tree.
AGGREGATION_FAN_IN = 32
# Oversubscribe cores because a fit has tasks running only about half of the time.
FIT_TASKS_PER_CORE = 2
# Fraction of executor storage memory available to concurrent fits.
CACHE_MEMORY_FRACTION = 0.75
# Bytes that MLlib caches per document, and again per distinct term in it.
_CACHED_BYTES_PER_VALUE = 12

# From this size on, data passes dominate training time, so the fits of a grid share them.
MIN_DOCUMENTS_TO_SHARE_PASSES = 100_000
# A shared pass holds one margin per class and penalty for each document in a block.
MAX_SHARED_MARGINS = 64


class Penalty(NamedTuple):
    """Regularization strength and elastic net mixing parameter (L1 ratio)."""

    reg_param: float
    elastic_net: float


DEFAULT_REGULARIZATION = Penalty(0.01, 0.0)


class TrainingSet:
    """Classes, vocabulary and cached TF-IDF vectors, computed once and reused across fits.

    Use as a context manager to unpersist the cache. Only model-sized data reaches the driver.
    Pass precomputed ``term_statistics`` as ``statistics`` to avoid an extra scan.
    """

    def __init__(
        self,
        documents: DataFrame,
        vocabulary_size: int = VOCABULARY_SIZE,
        min_docs: int = MIN_DOCS,
        statistics: DataFrame | None = None,
    ):
        self.spark = documents.sparkSession
        class_counts = count_documents_by_class(documents)
        self.classes = list(class_counts)
        self._class_sizes = list(class_counts.values())
        self.document_count = sum(class_counts.values())

        if statistics is None:
            statistics = term_statistics(documents)
        vocabulary_df = select_vocabulary(statistics, vocabulary_size, min_docs)
        idf_df = with_idf(vocabulary_df, self.document_count, min_docs)
        term_rows = idf_df.select("term", "idf", "doc_freq").collect()
        idf_by_term = {term: idf for term, idf, _ in term_rows}
        self._value_count = sum(doc_freq for *_, doc_freq in term_rows)
        vectorizer = _build_count_vectorizer(self.spark, sorted(idf_by_term))
        self._terms = vectorizer.vocabulary if idf_by_term else []
        self._idf = np.array([idf_by_term[term] for term in self._terms])
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self._idf if idf_by_term else [0.0]),
            inputCol=vectorizer.getOutputCol(),
            outputCol="features",
        )
        label = F.array_position(F.lit(self.classes), F.col("category")) - 1.0
        examples_df = scaler.transform(vectorizer.transform(documents)).withColumn(
            "label", label
        )

        self._tasks = get_tasks_per_fit(self.spark, self.document_count)
        self._examples = (
            examples_df.select("label", "features").repartition(self._tasks).persist()
        )
        execute(self._examples)

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_: object) -> None:
        self._examples.unpersist()

    def fit_logistic(self, penalty: Penalty = DEFAULT_REGULARIZATION) -> LinearModel:
        """Fit multinomial logistic regression, penalizing the weights of standardized features."""
        return self._fit_logistic(penalty, self._tasks)

    def fit_logistic_grid(self, grid: Sequence[Penalty]) -> list[LinearModel]:
        """Fit one logistic regression model per penalty."""
        batch_size = min(len(grid), MAX_SHARED_MARGINS // len(self.classes))
        if (
            batch_size < 2
            or not self._terms
            or self.document_count < MIN_DOCUMENTS_TO_SHARE_PASSES
        ):
            return self._run_fits(
                [partial(self._fit_logistic, penalty) for penalty in grid]
            )
        fit_batch = partial(fit_together, self._examples, self._idf, self._class_sizes)
        return [
            self._model(*params)
            for penalties in batched(grid, batch_size)
            for params in fit_batch(
                penalties, MAX_ITERATIONS, _get_aggregation_depth(self._tasks)
            )
        ]

    def fit_linear_svm(
        self, reg_param: float = DEFAULT_REGULARIZATION.reg_param
    ) -> LinearModel:
        """Fit a one-vs-rest linear SVM with hinge loss."""

        def fit_one_vs_rest(label: int, num_tasks: int) -> tuple[float, np.ndarray]:
            binary_df = self._examples.withColumn(
                "label", (F.col("label") == label).cast("double")
            )
            estimator = LinearSVC(
                regParam=reg_param, **self._solver_settings(num_tasks)
            )
            model = estimator.fit(binary_df.coalesce(num_tasks))
            return model.intercept, model.coefficients.toArray()

        fits = [partial(fit_one_vs_rest, label) for label in range(len(self.classes))]
        intercepts, weights = zip(*self._run_fits(fits), strict=True)
        return self._model(intercepts, np.array(weights))

    def _fit_logistic(self, penalty: Penalty, num_tasks: int) -> LinearModel:
        estimator = LogisticRegression(
            family="multinomial",
            regParam=penalty.reg_param,
            elasticNetParam=penalty.elastic_net,
            **self._solver_settings(num_tasks),
        )
        model = estimator.fit(self._examples.coalesce(num_tasks))
        # With a single class, MLlib's intercept is infinite. Any finite value predicts the same.
        intercepts = np.nan_to_num(model.interceptVector.toArray(), posinf=0.0)
        return self._model(intercepts, model.coefficientMatrix.toArray())

    def _run_fits[T](self, fits: Sequence[Callable[[int], T]]) -> list[T]:
        """Run fits concurrently, passing each a task count based on its share of the cores.

        Much of an iteration goes to broadcasting weights, aggregating gradients and computing the
        next step. Other fits use the idle cores, and fewer tasks mean fewer gradients to transfer.
        """
        max_fits = get_max_concurrent_fits(
            self.spark, self.document_count, self._value_count
        )
        concurrency = max(1, min(MAX_CONCURRENT_FITS, max_fits, len(fits)))
        num_tasks = get_tasks_per_fit(self.spark, self.document_count, concurrency)
        return run_concurrently(
            self.spark, [partial(fit, num_tasks) for fit in fits], concurrency
        )

    def _model(self, intercepts: Sequence[float], weights: np.ndarray) -> LinearModel:
        weights = weights[:, : len(self._terms)]
        return LinearModel.from_arrays(
            self.spark, self.classes, intercepts, self._terms, self._idf, weights
        )

    def _solver_settings(self, num_tasks: int) -> dict[str, int]:
        return {
            "maxIter": MAX_ITERATIONS,
            "aggregationDepth": max(2, _get_aggregation_depth(num_tasks)),
        }


def count_documents_by_class(documents: DataFrame) -> dict[str, int]:
    """Return the document count for each category, most frequent first."""
    count_rows = documents.groupBy("category").count().collect()
    if not count_rows:
        raise ValueError("There are no documents to learn from.")
    return dict(sorted(count_rows, key=lambda row: (-row["count"], row.category)))


def get_tasks_per_fit(
    spark: SparkSession, document_count: int, concurrency: int = 1
) -> int:
    """Return the number of tasks per fit when ``concurrency`` fits run in parallel."""
    max_useful_tasks = math.ceil(document_count / MIN_DOCUMENTS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    task_quota = math.ceil(FIT_TASKS_PER_CORE * cores / concurrency)
    return max(
        1,
        min(max_useful_tasks, cores, task_quota),
        document_count // MAX_DOCUMENTS_PER_TASK,
    )


def get_max_concurrent_fits(
    spark: SparkSession, document_count: int, value_count: int
) -> int:
    """Return how many concurrent fits memory allows, as each caches its own copy of the data.

    ``value_count`` is the number of distinct terms per document, summed over all documents.
    """
    bytes_per_fit = _CACHED_BYTES_PER_VALUE * max(1, document_count + value_count)
    return max(1, int(CACHE_MEMORY_FRACTION * storage_bytes(spark)) // bytes_per_fit)


def storage_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory across all executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The driver is listed too, but it caches data only when there are no separate executors.
    return median_low(sizes) * max(1, len(sizes) - 1)


def fit_logistic(
    documents: DataFrame, penalty: Penalty = DEFAULT_REGULARIZATION
) -> LinearModel:
    """Fit the vocabulary, IDF and logistic regression weights on ``documents``."""
    with TrainingSet(documents) as training_set:
        return training_set.fit_logistic(penalty)


def fit_naive_bayes(documents: DataFrame) -> LinearModel:
    """Fit multinomial naive Bayes with add-one smoothing, in one pass over the terms."""
    class_counts = count_documents_by_class(documents)
    classes = sorted(class_counts)
    occurrences = F.transform(
        F.lit(classes), lambda name: F.zeroifnull(F.col("by_class")[name]["term_count"])
    )
    vocabulary = (
        select_vocabulary(class_term_statistics(documents))
        .select("term", occurrences.alias("occurrences"))
        .toArrow()
    )
    terms = vocabulary["term"].to_pylist()
    counts = (
        np.array(vocabulary["occurrences"].to_pylist()).reshape(-1, len(classes)).T
        + 1.0
    )
    priors = np.array([class_counts[name] for name in classes]) + 1.0
    return LinearModel.from_arrays(
        documents.sparkSession,
        classes,
        np.log(priors / priors.sum()),
        terms,
        np.ones(len(terms)),
        np.log(counts / counts.sum(axis=1, keepdims=True)),
    )


def _get_aggregation_depth(num_tasks: int) -> int:
    return max(1, math.ceil(math.log(num_tasks, AGGREGATION_FAN_IN)))


def _build_count_vectorizer(
    spark: SparkSession, terms: list[str]
) -> CountVectorizerModel:
    """Build a vectorizer whose vocabulary is exactly ``terms``, in no guaranteed order.

    ``from_vocabulary`` would make one JVM call per term, which takes seconds.
    """
    # MLlib needs at least one feature. The empty string is a placeholder that never matches.
    terms_df = create_small_df(spark, [(terms or [""],)], "terms array<string>")
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="counts", vocabSize=len(terms) + 1
    )
    return vectorizer.fit(terms_df)
