"""Classification metrics, all derived from a confusion matrix computed in a single pass."""

from collections import defaultdict
from collections.abc import Hashable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Scores(NamedTuple):
    row_count: int = 0
    accuracy: float | None = None
    weighted_precision: float | None = None
    weighted_recall: float | None = None
    weighted_f1: float | None = None


def confusion(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's confusion matrix: ``row_count`` by true ``category`` and ``predicted``."""
    return predictions.groupBy(*group_cols, "category", "predicted").agg(
        F.count("*").alias("row_count")
    )


def class_scores(confusion_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-class precision, recall and F1, returning 0 where a denominator is 0."""
    stacked_counts = F.expr(
        """stack(2, category, row_count, 0L, if(category = predicted, row_count, 0L),
                    predicted, 0L, row_count, 0L)"""
    ).alias("category", "true_count", "predicted_count", "correct_count")
    actual, predicted, correct = map(
        F.col, ("true_count", "predicted_count", "correct_count")
    )
    return (
        confusion_df.select(*group_cols, stacked_counts)
        .groupBy(*group_cols, "category")
        .agg(
            F.sum(actual).alias("true_count"),
            F.sum(predicted).alias("predicted_count"),
            F.sum(correct).alias("correct_count"),
        )
        .withColumns(
            {
                "class_precision": _divide_or_zero(correct, predicted),
                "class_recall": _divide_or_zero(correct, actual),
                "class_f1": _divide_or_zero(2 * correct, actual + predicted),
            }
        )
    )


def weighted_scores(confusion_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1; null for empty input."""
    row_count = F.sum("true_count")
    accuracy = F.sum("correct_count") / row_count

    def weighted_mean(score_col: str) -> Column:
        # Decimal sums are order-independent, so models with identical predictions tie exactly.
        weighted_score = (F.col(score_col) * F.col("true_count")).cast(
            "decimal(38, 20)"
        )
        return F.sum(weighted_score).cast("double") / row_count

    return (
        class_scores(confusion_df, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(row_count).alias("row_count"),
            accuracy.alias("accuracy"),
            weighted_mean("class_precision").alias("weighted_precision"),
            accuracy.alias("weighted_recall"),
            weighted_mean("class_f1").alias("weighted_f1"),
        )
    )


def measure(predictions: DataFrame) -> Scores:
    """Return the overall ``weighted_scores`` of a DataFrame of predictions."""
    return Scores(*weighted_scores(confusion(predictions)).first())


def evaluate_groups(
    predictions: DataFrame, group_col: str
) -> defaultdict[Hashable, Scores]:
    """Return the scores for each of a small number of groups, such as models."""
    return collect_scores(confusion(predictions, group_col), group_col)


def collect_scores(
    confusion_df: DataFrame, group_col: str
) -> defaultdict[Hashable, Scores]:
    """Collect per-group scores from a confusion matrix. Missing groups get empty ``Scores``."""
    rows = weighted_scores(confusion_df, group_col).collect()
    return defaultdict(Scores, {group: Scores(*scores) for group, *scores in rows})


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
