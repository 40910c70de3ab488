"""Cross-validation over documents with a ``fold`` column.

MLlib's ``CrossValidator`` would refit the vocabulary and IDF for every candidate. Neither depends
on the penalty, so here they are fitted once per fold, from a single term count over all folds.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.operators.classify import LinearModel, classify, multi_model_predictor
from postmood.operators.features import term_statistics
from postmood.operators.metrics import evaluate_groups
from postmood.operators.training import (
    DEFAULT_REGULARIZATION,
    Penalty,
    TrainingSet,
    get_max_concurrent_fits,
)
from postmood.session import run_concurrently
from postmood.sources.folders import materialized

REG_PARAMS = (0.01, 0.1)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
MAX_CONCURRENT_FOLDS = 3
# A fold's cached vectors take about twice the memory of one fit's packed copy of them.
_COPIES_PER_TRAINING_SET = 2


def build_param_grid(
    reg_params: Sequence[float] = REG_PARAMS,
    l1_ratios: Sequence[float] = ELASTIC_NET_PARAMS,
) -> list[Penalty]:
    """Return every combination of regularization strength and L1 ratio."""
    return [Penalty(*pair) for pair in product(reg_params, l1_ratios)]


def cross_validate(
    documents: DataFrame, grid: Sequence[Penalty], folds: int
) -> list[list[float]]:
    """Return each candidate's weighted F1 on each held-out fold."""

    def score_fold(
        validation_df: DataFrame, fitted_models: list[LinearModel]
    ) -> list[float]:
        models = dict(enumerate(fitted_models))
        predictions_df = validation_df.transform(
            multi_model_predictor(models, "candidate")
        )
        scores = evaluate_groups(predictions_df, "candidate")
        return [scores[candidate].weighted_f1 or 0.0 for candidate in models]

    scores_by_fold = _map_folds(documents, folds, grid, score_fold)
    return [list(scores) for scores in zip(*scores_by_fold, strict=True)]


def get_best_candidate_index(scores: Sequence[Sequence[float]]) -> int:
    """Return the index of the candidate with the highest mean score, or the first if tied."""
    return max(range(len(scores)), key=lambda candidate: fmean(scores[candidate]))


def predict_out_of_fold(
    documents: DataFrame, folds: int, penalty: Penalty = DEFAULT_REGULARIZATION
) -> DataFrame:
    """Classify each row with the model trained on the other folds.

    ``label_probability`` is the predicted probability of the row's label, or 0 for an unseen class.
    """

    def predict_fold(
        validation_df: DataFrame, fitted_models: list[LinearModel]
    ) -> DataFrame:
        model = fitted_models[0]
        margins = F.col("margins")
        label_prob = model.probability(
            margins, model.of_class(margins, F.col("category"))
        )
        return classify(validation_df, model).withColumn(
            "label_probability", F.zeroifnull(label_prob)
        )

    return reduce(
        DataFrame.unionByName, _map_folds(documents, folds, [penalty], predict_fold)
    )


def _map_folds[T](
    documents: DataFrame,
    folds: int,
    grid: Sequence[Penalty],
    func: Callable[[DataFrame, list[LinearModel]], T],
) -> list[T]:
    """Call ``func`` with each fold's rows and the grid's models, fitted on the other folds.

    Folds run concurrently as long as there is enough storage memory for all their fits.
    """

    def fit_and_apply(fold_stats_df: DataFrame, fold: int) -> T:
        is_held_out = F.col("fold") == fold
        agg_exprs = [F.sum(name).alias(name) for name in ("term_count", "doc_freq")]
        train_stats_df = (
            fold_stats_df.filter(~is_held_out).groupBy("term").agg(*agg_exprs)
        )
        with TrainingSet(
            documents.filter(~is_held_out), statistics=train_stats_df
        ) as training_set:
            models = training_set.fit_logistic_grid(grid)
        return func(documents.filter(is_held_out), models)

    spark = documents.sparkSession
    with materialized(
        term_statistics(documents, "fold"), "fold-terms"
    ) as fold_stats_df:
        counts = documents.count(), fold_stats_df.agg(F.sum("doc_freq")).first()[0] or 0
        max_fits = get_max_concurrent_fits(
            spark, *[count * (folds - 1) // folds for count in counts]
        )
        tasks = [
            partial(fit_and_apply, fold_stats_df, fold) for fold in range(1, folds + 1)
        ]
        max_folds = max_fits // (len(grid) + _COPIES_PER_TRAINING_SET)
        return run_concurrently(
            spark, tasks, max(1, min(MAX_CONCURRENT_FOLDS, max_folds))
        )
