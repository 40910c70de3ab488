"""DuckDB SQL for the expected output of the jobs in ``streams`` once all input is processed."""

from postmood.plans.labelling_sql import LABELLED_DOCS_JOIN, LABEL_COLUMNS_SQL
from postmood.plans.shards_sql import PARSED_LINES_CTES
from postmood.plans.shared_sql import (
    CURRENT_MODEL_FILTER,
    FEED_PREDICTIONS_CTES,
    SENTIMENT_CTES,
    TERMS_CTES,
    build_category_counts_sql,
    build_tokenize_ctes,
)

STREAM_INGEST_SHARDS = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id, line_no, status, tokens, sentiment, category FROM lines WHERE status <> 'skipped'
"""

STREAM_LABEL_POSTS = f"""
WITH {build_tokenize_ctes("(SELECT DISTINCT * FROM raw_posts)")}, {TERMS_CTES}, {SENTIMENT_CTES}
SELECT post_id, collected_at, {LABEL_COLUMNS_SQL} FROM {LABELLED_DOCS_JOIN}
"""

STREAM_HOURLY_SENTIMENT = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT date_trunc('hour', posted_at) AS hour_start, {build_category_counts_sql("predicted")},
    (positive_count - negative_count) / count(*) AS net_sentiment
FROM (
    SELECT DISTINCT post_id, posted_at, raw_data, predicted FROM predictions
    WHERE arrived_at <= posted_at + INTERVAL 6 HOURS
) GROUP BY hour_start
"""

STREAM_ACCURACY_OVER_TIME = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT *, correct_count / nullif(labelled_count, 0) AS accuracy,
    sum(correct_count) OVER so_far / nullif(sum(labelled_count) OVER so_far, 0) AS running_accuracy
FROM (
    SELECT file_id, count(*) AS row_count, count(category) AS labelled_count,
        count(*) FILTER (category = predicted) AS correct_count
    FROM predictions GROUP BY file_id
) WINDOW so_far AS (ORDER BY file_id)
"""

STREAM_MODEL_SWAP = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT row_id, model_id, predicted, probability
FROM (
    SELECT doc, row_id, first(model_id ORDER BY saved_at DESC, model_id DESC) AS model_id
    FROM docs LEFT JOIN saved_models ON saved_at <= arrived_at GROUP BY doc, row_id
) LEFT JOIN answers USING (doc, model_id)
"""

STREAM_UPSERT_PREDICTIONS = f"""
WITH {FEED_PREDICTIONS_CTES}
SELECT post_id, row_id, predicted, probability, count(*) OVER post AS delivery_count,
    min(arrived_at) OVER post AS first_arrived_at
FROM predictions WHERE post_id IS NOT NULL WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (post ORDER BY arrived_at DESC, row_id DESC) = 1
"""

STREAM_NEW_TERMS = f"""
WITH {build_tokenize_ctes("feed_posts", "raw_data")}, {TERMS_CTES}
SELECT term, count(DISTINCT doc) AS doc_freq, count(*) AS term_count,
    min(arrived_at) AS first_arrived_at
FROM docs JOIN terms USING (doc) ANTI JOIN (FROM model_terms WHERE {CURRENT_MODEL_FILTER}) USING (term)
GROUP BY term HAVING doc_freq >= 5
"""
