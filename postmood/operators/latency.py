"""Latency metrics computed from a timing log with one row per batch attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.times import micros_between
from postmood.operators.ordering import running_totals

STAGES = ("preprocessing", "prediction", "total")


def finished_batches(timings: DataFrame) -> DataFrame:
    """Return the last completed attempt's size and latencies per ``run_id`` and ``batch_no``."""
    started, preprocessed, predicted = map(
        F.col, ("started_at", "preprocessed_at", "predicted_at")
    )
    metrics = {
        "batch_size": F.col("batch_size"),
        "preprocessing_ms": micros_between(started, preprocessed) / 1000,
        "prediction_ms": micros_between(preprocessed, predicted) / 1000,
        "total_ms": micros_between(started, predicted) / 1000,
    }
    return (
        timings.filter((started <= preprocessed) & (preprocessed <= predicted))
        .groupBy("run_id", "batch_no")
        .agg(*[F.max_by(value, started).alias(name) for name, value in metrics.items()])
    )


def running_means(batches: DataFrame) -> DataFrame:
    """Compute the cumulative mean of each latency within a run, as of each batch."""
    # Sum integer microseconds so that totals are exact regardless of summation order.
    micros = {
        stage: F.rint(F.col(f"{stage}_ms") * 1000).cast("bigint") for stage in STAGES
    }
    totals = running_totals(
        batches, ["run_id"], "batch_no", batches_so_far=F.lit(1), **micros
    )
    count = F.col("batches_so_far")
    means = [
        (F.col(stage) / 1000 / count).alias(f"mean_{stage}_ms") for stage in STAGES
    ]
    return totals.select("run_id", "batch_no", count, *means)


def summary_by_size(batches: DataFrame) -> DataFrame:
    """Compute mean latencies and throughput per non-null batch size.

    ``warm_mean_total_ms`` excludes each run's first batch as warm-up.
    """
    warm_total_ms = F.when(F.col("batch_no") > 0, F.col("total_ms"))
    throughput = F.try_divide(1000.0 * F.col("batch_size"), F.avg("total_ms"))
    return (
        batches.filter("batch_size is not null")
        .groupBy("batch_size")
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count("*").alias("batch_count"),
            *[F.avg(f"{stage}_ms").alias(f"mean_{stage}_ms") for stage in STAGES],
            F.avg(warm_total_ms).alias("warm_mean_total_ms"),
            throughput.alias("rows_per_second"),
        )
    )


def fit_latency_regressions(batches: DataFrame) -> DataFrame:
    """Fit a least-squares line of latency on batch size per stage, excluding warm-up batches."""
    sizes_vary = F.min("batch_size") < F.max("batch_size")
    regressions = []
    for stage in STAGES:
        latency_col = f"{stage}_ms"
        both_vary = sizes_vary & (F.min(latency_col) < F.max(latency_col))
        regressions.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.count("*").alias("batch_count"),
                F.when(sizes_vary, F.regr_intercept(latency_col, "batch_size")).alias(
                    "fixed_ms"
                ),
                F.when(sizes_vary, F.regr_slope(latency_col, "batch_size")).alias(
                    "per_row_ms"
                ),
                F.when(both_vary, F.regr_r2(latency_col, "batch_size")).alias(
                    "r_squared"
                ),
            )
        )
    return (
        batches.filter("batch_size is not null and batch_no > 0")
        .agg(F.array(*regressions).alias("lines"))
        .select(F.inline("lines"))
    )


def percentiles_by_size(batches: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate total latency percentiles per non-null batch size, to a rank error of 1/accuracy."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx("total_ms", list(quantiles.values()), accuracy)
    return (
        batches.filter("batch_size is not null")
        .groupBy("batch_size")
        .agg(
            F.count("*").alias("batch_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
            F.max("total_ms").alias("max_ms"),
        )
    )
