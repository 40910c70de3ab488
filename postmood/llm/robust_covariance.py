"""Minimum covariance determinant (MCD) estimates for each group in a table of feature vectors.

An estimate is the mean and covariance of the most concentrated subset of a group. It is fitted with
the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the rows closest to
the current estimate and refit on them. Each step aggregates moments over all rows by group and
distance bucket (*shell*), so a task receives at most ``SHELLS`` rows for even the largest group.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement
from math import sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import broadcast_if_small, keep, workspace

SHELLS = 512
_SHELLS_PER_DOUBLING = 32
_CELLS_PER_FLOOR = 8
_ESTIMATE_SCHEMA = """group string, n_rows long, centre array<double>, whitening array<double>,
    log_determinant double, consistency double"""


def fit_estimates(
    vectors: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    max_iterations: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit one estimate per ``group`` from the ``vector`` column of a materialized DataFrame.

    ``support`` is the fraction of each group treated as inliers. ``floors`` are per-feature
    standard deviations that regularize the covariance, keeping it invertible when a feature is
    nearly constant. Iteration stops when no log-determinant decreases by more than ``tolerance``.
    """
    n_features = len(floors)
    moments = [f"vector[{i}]" for i in range(n_features)] + [
        f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(n_features), 2)
    ]
    sums = F.expr(f"array(double(count(*)), {', '.join(f'sum({m})' for m in moments)})")
    shell = F.floor(F.log2(1 + _raw_distance(n_features)) * _SHELLS_PER_DOUBLING)
    run_c_step = partial(_concentration_step, floors=np.array(floors), support=support)

    with workspace(vectors.sparkSession, "covariance") as staging:
        estimates = staging.store(_initial_estimates(vectors, floors))
        for _ in range(max_iterations):
            estimates = staging.store(
                vectors.join(
                    broadcast_estimates_if_small(estimates, n_features), "group"
                )
                .groupBy("group", F.least(shell, F.lit(SHELLS - 1)).alias("shell"))
                .agg(sums.alias("sums"), F.max("log_determinant").alias("before"))
                .groupBy("group")
                .applyInArrow(
                    lambda shells: run_c_step(shells),
                    f"{_ESTIMATE_SCHEMA}, gain double",
                )
            )
            if estimates.filter(F.col("gain") > tolerance).isEmpty():
                break
        return keep(estimates.drop("gain"), "estimates")


def broadcast_estimates_if_small(estimates: DataFrame, n_features: int) -> DataFrame:
    """Broadcast ``estimates`` if small enough, estimating the row size from ``n_features``."""
    return broadcast_if_small(estimates, 8 * n_features * (n_features + 1) + 256)


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from its joined estimate."""
    return _raw_distance(n_features) / F.col("consistency")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        dof * (1 - variance + NormalDist().inv_cdf(probability) * sqrt(variance)) ** 3
    )


def _raw_distance(n_features: int) -> Column:
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * n_features + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def _initial_estimates(vectors: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Compute robust initial estimates from each feature's median and interquartile range.

    Quartiles come from histograms, which unlike sketches can be summed before the shuffle.
    """
    n_features = len(floors)
    bin_width = F.get(
        F.lit([floor / _CELLS_PER_FLOOR for floor in floors]), F.col("coordinate")
    )
    quartiles = (
        vectors.select("group", F.posexplode("vector").alias("coordinate", "value"))
        .groupBy(
            "group",
            "coordinate",
            (F.rint(F.col("value") / bin_width) * bin_width).alias("cell"),
        )
        .count()
        .groupBy("group", "coordinate")
        .agg(F.expr("percentile(cell, array(.25, .5, .75), count) AS quartiles"))
        .groupBy("group")
        .agg(
            *[
                F.expr(f"max(quartiles) FILTER (WHERE coordinate = {i}) q{i}")
                for i in range(n_features)
            ]
        )
    )
    whitening = (
        f"1 / hypot((q{i}[2] - q{i}[0]) / 1.349, {floors[i]})" if i == j else "0d"
        for i in range(n_features)
        for j in range(n_features)
    )
    return quartiles.selectExpr(
        "group",
        f"array({', '.join(f'q{i}[1]' for i in range(n_features))}) AS centre",
        f"array({', '.join(whitening)}) AS whitening",
        "double('inf') AS log_determinant",
    )


def _concentration_step(
    shells: pa.Table, floors: np.ndarray, support: float
) -> pa.Table:
    """Refit the estimate on the innermost shells, giving the boundary shell a fractional weight."""
    shells = shells.sort_by("shell")
    n_features = len(floors)
    sums = np.stack(shells["sums"].to_numpy())
    counts = sums[:, 0]
    cum_counts = np.cumsum(sums[:, 0])
    n_support = np.ceil(support * cum_counts[-1])
    means = (
        np.clip((n_support - cum_counts + counts) / counts, 0, 1)
        @ sums[:, 1:]
        / n_support
    )
    centre = means[:n_features]
    products = np.zeros((n_features, n_features))
    products[np.triu_indices(n_features)] = products.T[np.triu_indices(n_features)] = (
        means[n_features:]
    )
    cholesky_factor = np.linalg.cholesky(
        products - np.outer(centre, centre) + np.diag(floors**2)
    )
    log_determinant = 2 * np.log(np.diag(cholesky_factor)).sum()

    # Trimming shrinks the covariance, so scale it up to match the expected median distance.
    median_shell = shells["shell"][
        int(np.searchsorted(cum_counts, cum_counts[-1] / 2))
    ].as_py()
    median_sq_distance = 2 ** ((median_shell + 0.5) / _SHELLS_PER_DOUBLING) - 1
    return pa.table(
        {
            "group": shells["group"][:1],
            "n_rows": [int(cum_counts[-1])],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_determinant": [log_determinant],
            "consistency": [
                max(1.0, median_sq_distance / chi_square_quantile(0.5, n_features))
            ],
            "gain": [shells["before"][0].as_py() - log_determinant],
        }
    )
