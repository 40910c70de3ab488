"""Queries that train, tune and compare classifiers on the labelled corpus."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postmood.jobs.chain import run_end_to_end
from postmood.jobs.experiments import compare_model_types, sweep_penalties
from postmood.jobs.training import (
    REPORTED_METRICS,
    retrain,
    train_from_files,
    train_from_lines,
    tune_from_files,
)
from postmood.operators.classify import Classifier, Scorer
from postmood.operators.rows import drop_incomplete
from postmood.operators.sampling import FOLDS, IS_TEST, with_folds, with_split
from postmood.operators.training import Penalty, fit_logistic, fit_naive_bayes
from postmood.operators.tuning import predict_out_of_fold, build_param_grid
from postmood.session import run_concurrently
from postmood.sources.corpus import write_corpus
from postmood.sources.folders import (
    materialize,
    materialized,
    scratch_folder,
    temporary_folder,
)
from postmood.sources.lines import extract_file_id_from_path, write_numbered_lines
from postmood.sources.models import ModelFolder, TableModelRegistry
from postmood.sources.resources import load_preparer
from postmood.sources.tables import read_documents, read_table, read_texts

SPARSE_REGULARIZATION = Penalty(0.01, 0.5)
NO_REGULARIZATION = Penalty(0.0, 0.0)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete corpus rows 70/30 deterministically and write out the test set."""
    corpus = with_split(drop_incomplete(read_table(spark, data_dir, "labelled_posts")))
    write_corpus(
        corpus.filter(IS_TEST).drop("split"), scratch_folder(spark, "test-rows")
    )
    return corpus.select("row_id", "category", "split")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on corpus files and return per-row predictions and test metrics."""
    output_dir = scratch_folder(spark, "training")
    with temporary_folder(spark, "corpus") as corpus_dir:
        write_corpus(read_texts(spark, data_dir, "labelled_posts"), corpus_dir)
        return train_from_files(
            spark, corpus_dir, f"{output_dir}/test-rows", f"{output_dir}/models"
        )


def train_from_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train directly on malformed corpus files without ids and report each line's outcome."""
    output_dir = scratch_folder(spark, "training")
    output_paths = (
        f"{output_dir}/{name}" for name in ("quarantine", "test-rows", "models")
    )
    with temporary_folder(spark, "shards") as corpus_dir:
        write_numbered_lines(read_table(spark, data_dir, "shard_lines"), corpus_dir)
        lines = train_from_lines(spark, corpus_dir, *output_paths, numbered=True)
    return lines.withColumn("file_id", extract_file_id_from_path()).select(
        "file_id",
        "line_no",
        "repaired",
        "role",
        "category",
        "predicted",
        *REPORTED_METRICS,
    )


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six regularization settings on corpus files (3 folds) and evaluate the best."""
    with temporary_folder(spark, "corpus") as corpus_dir:
        write_corpus(read_texts(spark, data_dir, "labelled_posts"), corpus_dir)
        return tune_from_files(spark, corpus_dir)


def label_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw posts, train on most, and score the rest in both batch and streaming mode."""
    posts = read_table(spark, data_dir, "raw_posts")
    return run_end_to_end(posts, data_dir, scratch_folder(spark, "chain"))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularized logistic regression on the full corpus and return its weights."""
    with materialized(read_documents(spark, data_dir), "documents") as documents:
        return fit_logistic(documents).weight_table()


def fit_sparse_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``fit_classifier``, with an elastic net penalty (50% L1) that zeroes most weights."""
    with materialized(read_documents(spark, data_dir), "documents") as documents:
        return fit_logistic(documents, SPARSE_REGULARIZATION).weight_table()


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions. A low ``label_probability`` suggests a mislabelled row."""
    columns = "row_id", "category", "fold", "predicted", "label_probability"
    with materialized(read_documents(spark, data_dir), "documents") as documents:
        predictions = predict_out_of_fold(with_folds(documents), FOLDS)
        return materialize(predictions.select(*columns), "predictions")


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size, overfitting and test metrics for seven penalties on one vocabulary."""
    with materialized(read_documents(spark, data_dir), "documents") as documents:
        return sweep_penalties(
            with_split(documents), [NO_REGULARIZATION, *build_param_grid()]
        )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression with naive Bayes, a linear SVM and a majority-class baseline."""
    with materialized(read_documents(spark, data_dir), "documents") as documents:
        return compare_model_types(with_split(documents))


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feed with a naive Bayes model trained in a single pass over the corpus."""

    def train_classifier() -> Classifier:
        return Classifier(fit_naive_bayes(read_documents(spark, data_dir)))

    scorer = Scorer(
        *run_concurrently(
            spark, [partial(load_preparer, spark, data_dir), train_classifier]
        )
    )
    predictions = scorer(read_texts(spark, data_dir, "feed_posts"))
    return predictions.select("row_id", "predicted", "probability")


def retrain_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the corpus and early feed posts, and publish the model only if it performs better.

    The model tables are read-only, so the job runs against a copy in a folder-based registry.
    """
    table_registry = TableModelRegistry(spark, data_dir)
    folder_registry = ModelFolder(spark, scratch_folder(spark, "models"))
    copy_tasks = [
        partial(folder_registry.save, table_registry.load(n), n)
        for n in table_registry.published()
    ]
    preparer, *_ = run_concurrently(
        spark, [partial(load_preparer, spark, data_dir), *copy_tasks]
    )
    corpus, feed = (
        read_texts(spark, data_dir, name) for name in ("labelled_posts", "feed_posts")
    )
    return retrain(corpus, feed, preparer, folder_registry)
