"""DuckDB SQL equivalents of the queries in ``predictions``."""

from postmood.plans.shared_sql import (
    FEED_PREDICTIONS_CTES,
    LATEST_POSTS_CTE,
    PREDICTIONS_CTES,
    SENTIMENT_CTES,
    build_tokenize_ctes,
)

_PROBABILITY_COLUMNS_SQL = """exp(m_negative - top) * probability AS p_negative,
    exp(m_neutral - top) * probability AS p_neutral,
    exp(m_positive - top) * probability AS p_positive"""

PREDICT_POSTS = f"""
WITH {build_tokenize_ctes("raw_posts")}, {PREDICTIONS_CTES}
SELECT post_id, predicted, {_PROBABILITY_COLUMNS_SQL} FROM predictions
"""

EXPORT_MODEL = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT row_id, predicted, {_PROBABILITY_COLUMNS_SQL} FROM predictions
"""

_CLASS_METRICS_CTES = f"""{FEED_PREDICTIONS_CTES},
judged AS (
    SELECT model_id, category AS truth, predicted FROM docs JOIN answers USING (doc)
    WHERE category IS NOT NULL
),
class_scores AS (
    SELECT model_id, category, count(*) FILTER (truth = category) AS true_count,
        count(*) FILTER (predicted = category) AS predicted_count,
        count(*) FILTER (truth = category AND predicted = category) AS correct,
        coalesce(correct / nullif(predicted_count, 0), 0) AS class_precision,
        coalesce(correct / nullif(true_count, 0), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0)
            AS class_f1
    FROM (SELECT *, unnest(list_distinct([truth, predicted])) AS category FROM judged)
    GROUP BY model_id, category
)"""

EVALUATE_MODELS = f"""
WITH {_CLASS_METRICS_CTES}
SELECT model_id, coalesce(sum(true_count), 0)::BIGINT AS row_count,
    sum(correct) / sum(true_count) AS accuracy,
    sum(class_precision * true_count) / sum(true_count) AS weighted_precision,
    sum(class_recall * true_count) / sum(true_count) AS weighted_recall,
    sum(class_f1 * true_count) / sum(true_count) AS weighted_f1
FROM saved_models LEFT JOIN class_scores USING (model_id) GROUP BY model_id
"""

CLASS_REPORT = (
    f"WITH {_CLASS_METRICS_CTES} SELECT * EXCLUDE (correct) FROM class_scores"
)

CONFUSION_MATRIX = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT category, predicted, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM predictions WHERE category IS NOT NULL GROUP BY category, predicted
"""

CALIBRATION_TABLE = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT predicted, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS row_count,
    avg(probability) AS mean_probability, avg((category = predicted)::INT) AS accuracy
FROM predictions WHERE category IS NOT NULL GROUP BY predicted, bin_no
"""

MODEL_LEXICON_AGREEMENT = f"""
WITH {LATEST_POSTS_CTE}, {build_tokenize_ctes("latest")}, {PREDICTIONS_CTES}, {SENTIMENT_CTES}
SELECT topic, post_count, agreement, opposite_count,
    (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM (
    SELECT topic, count(*) AS post_count, avg((mood = predicted)::INT) AS agreement,
        count(*) FILTER (list_sort([mood, predicted]) = ['Negative', 'Positive']) AS opposite_count,
        avg((mood = 'Negative')::INT) * avg((predicted = 'Negative')::INT)
            + avg((mood = 'Neutral')::INT) * avg((predicted = 'Neutral')::INT)
            + avg((mood = 'Positive')::INT) * avg((predicted = 'Positive')::INT) AS by_chance
    FROM predictions JOIN scored USING (doc) GROUP BY topic
)
"""

EXPLAIN_PREDICTIONS = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, term)::INT AS place,
    predicted, term, contribution
FROM (
    SELECT row_id, predicted, term, count(*) * any_value(idf) * any_value(CASE predicted
        WHEN 'Negative' THEN weight_negative WHEN 'Neutral' THEN weight_neutral
        ELSE weight_positive END) AS contribution
    FROM predictions JOIN terms USING (doc) JOIN model_terms USING (model_id, term)
    GROUP BY row_id, predicted, term
) WHERE contribution > 0 QUALIFY place <= 3
"""

CONFIDENT_ERRORS = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY round(margin_gap, 6) DESC, row_id)::INT
        AS place,
    row_id, predicted, margin_gap, raw_data
FROM (
    SELECT *, top - CASE category WHEN 'Negative' THEN m_negative WHEN 'Neutral' THEN m_neutral
        WHEN 'Positive' THEN m_positive END AS margin_gap
    FROM predictions WHERE predicted <> category
) WHERE margin_gap IS NOT NULL QUALIFY place <= 100
"""

RESCORE_PREDICTIONS = f"""
WITH {FEED_PREDICTIONS_CTES},
earlier AS (
    SELECT doc, predicted AS old_predicted FROM answers WHERE model_id =
        (SELECT min(model_id) FROM (FROM saved_models ORDER BY model_id DESC LIMIT 2))
)
SELECT row_id, model_id, predicted, probability, old_predicted,
    predicted <> old_predicted AS changed
FROM predictions JOIN earlier USING (doc)
"""
