"""Model experiments that use the ``split`` column to fit on train rows and evaluate on test rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.operators.classify import LinearModel, multi_model_predictor
from postmood.operators.metrics import evaluate_groups
from postmood.operators.sampling import IS_TEST, IS_TRAIN
from postmood.operators.training import Penalty, TrainingSet, fit_naive_bayes
from postmood.session import run_concurrently, create_small_df

_SWEEP_SCHEMA = """reg_param double, elastic_net double, used_terms bigint, train_accuracy double,
    test_accuracy double, test_precision double, test_recall double"""
_COMPARISON_SCHEMA = """model_name string, train_count bigint, test_count bigint, accuracy double,
    weighted_f1 double"""


def sweep_penalties(docs_df: DataFrame, param_grid: Sequence[Penalty]) -> DataFrame:
    """Return logistic model size and train/test metrics for each regularization setting."""
    spark = docs_df.sparkSession
    with TrainingSet(docs_df.filter(IS_TRAIN)) as training_set:
        models = dict(enumerate(training_set.fit_logistic_grid(param_grid)))
    predictions_df = docs_df.transform(multi_model_predictor(models, "model"))
    metrics = evaluate_groups(
        predictions_df.withColumn("trial", F.struct("model", "split")), "trial"
    )
    model_sizes = run_concurrently(
        spark, [model.used_terms for model in models.values()]
    )

    rows = []
    for i, penalty in enumerate(param_grid):
        train = metrics[i, "train"]
        test = metrics[i, "test"]
        test_scores = test.accuracy, test.weighted_precision, test.weighted_recall
        rows.append((*penalty, model_sizes[i], train.accuracy, *test_scores))
    return create_small_df(spark, rows, _SWEEP_SCHEMA)


def compare_model_types(docs_df: DataFrame) -> DataFrame:
    """Return test metrics for each classifier type and a majority-class baseline."""
    spark = docs_df.sparkSession
    train_df = docs_df.filter(IS_TRAIN)
    with TrainingSet(train_df) as training_set:
        trainers = {
            "majority": partial(LinearModel.constant, spark, training_set.classes[0]),
            "naive_bayes": partial(fit_naive_bayes, train_df),
            "logistic": training_set.fit_logistic,
            "linear_svm": training_set.fit_linear_svm,
        }
        models = dict(
            zip(trainers, run_concurrently(spark, trainers.values()), strict=True)
        )
    metrics = evaluate_groups(
        docs_df.filter(IS_TEST).transform(multi_model_predictor(models, "model")),
        "model",
    )

    rows = []
    for name in models:
        counts = training_set.document_count, metrics[name].row_count
        rows.append((name, *counts, metrics[name].accuracy, metrics[name].weighted_f1))
    return create_small_df(spark, rows, _COMPARISON_SCHEMA)
