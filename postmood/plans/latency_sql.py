"""DuckDB SQL equivalents of the queries in ``latency``."""

BATCH_LATENCY = """
SELECT run_id, batch_no, batch_size,
    (epoch_us(preprocessed_at) - epoch_us(started_at)) / 1000 AS preprocessing_ms,
    (epoch_us(predicted_at) - epoch_us(preprocessed_at)) / 1000 AS prediction_ms,
    (epoch_us(predicted_at) - epoch_us(started_at)) / 1000 AS total_ms
FROM batch_timings WHERE preprocessed_at BETWEEN started_at AND predicted_at
QUALIFY row_number() OVER (PARTITION BY run_id, batch_no ORDER BY started_at DESC) = 1
"""

RUNNING_MEAN_LATENCY = f"""
SELECT run_id, batch_no, count(*) OVER so_far AS batches_so_far,
    avg(preprocessing_ms) OVER so_far AS mean_preprocessing_ms,
    avg(prediction_ms) OVER so_far AS mean_prediction_ms, avg(total_ms) OVER so_far AS mean_total_ms
FROM ({BATCH_LATENCY}) WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_no)
"""

LATENCY_BY_BATCH_SIZE = f"""
SELECT batch_size, count(DISTINCT run_id) AS run_count, count(*) AS batch_count,
    avg(preprocessing_ms) AS mean_preprocessing_ms, avg(prediction_ms) AS mean_prediction_ms,
    avg(total_ms) AS mean_total_ms, avg(total_ms) FILTER (batch_no > 0) AS warm_mean_total_ms,
    1000 * batch_size::DOUBLE / nullif(mean_total_ms, 0) AS rows_per_second
FROM ({BATCH_LATENCY}) WHERE batch_size IS NOT NULL GROUP BY batch_size
"""

LATENCY_COST_FIT = " UNION ALL ".join(f"""
SELECT '{stage}' AS stage, count(*) AS batch_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS fixed_ms,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS per_row_ms,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ^ 2 END AS r_squared
FROM (SELECT batch_size AS x, {stage}_ms AS y FROM ({BATCH_LATENCY}) WHERE batch_no > 0)
WHERE x IS NOT NULL
""" for stage in ("preprocessing", "prediction", "total"))
