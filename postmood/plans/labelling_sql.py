"""DuckDB reference SQL for the queries in ``labelling``."""

from postmood.plans.shared_sql import (
    LATEST_POSTS_CTE,
    SENTIMENT_CTES,
    TERMS_CTES,
    build_tokenize_ctes,
)

LABEL_COLUMNS_SQL = "fresh_tokens AS tokens, score AS sentiment, mood AS category"
LABELLED_DOCS_JOIN = "docs JOIN prepared USING (doc) JOIN scored USING (doc)"

LABEL_CORPUS = f"""
WITH {build_tokenize_ctes("(SELECT DISTINCT * FROM raw_posts)")}, {TERMS_CTES}, {SENTIMENT_CTES}
SELECT post_id, coalesce(content, '') AS raw_data, {LABEL_COLUMNS_SQL} FROM {LABELLED_DOCS_JOIN}
"""

LATEST_POSTS = f"WITH {LATEST_POSTS_CTE} SELECT * FROM latest"

LABEL_INCREMENTAL_UPSERT = f"""
WITH {LATEST_POSTS_CTE}, {build_tokenize_ctes("latest")}, {TERMS_CTES}, {SENTIMENT_CTES}
SELECT post_id, collected_at, {LABEL_COLUMNS_SQL} FROM {LABELLED_DOCS_JOIN}
"""

RELABEL_CORPUS = f"""
WITH {build_tokenize_ctes("(FROM labelled_posts WHERE raw_data IS NOT NULL)", "raw_data")}, {TERMS_CTES}, {SENTIMENT_CTES}
SELECT row_id, {LABEL_COLUMNS_SQL}, docs.category AS old_category,
    mood IS DISTINCT FROM docs.category AS category_changed
FROM {LABELLED_DOCS_JOIN}
UNION ALL
SELECT row_id, tokens, sentiment, category, category, false
FROM labelled_posts WHERE raw_data IS NULL
"""

VALIDATE_LABELLED_CORPUS = r"""
SELECT row_id, problem FROM (
    SELECT row_id, unnest([
        CASE WHEN raw_data IS NULL THEN 'null_raw_data' END,
        CASE WHEN tokens IS NULL THEN 'null_tokens'
            WHEN regexp_full_match(tokens, '[\t-\r ]*') THEN 'blank_tokens' END,
        CASE WHEN sentiment IS NULL THEN 'null_sentiment'
            WHEN sentiment NOT BETWEEN -1 AND 1 THEN 'score_out_of_range' END,
        CASE WHEN category IS NULL THEN 'null_category'
            WHEN category NOT IN ('Negative', 'Neutral', 'Positive') THEN 'unknown_category'
            WHEN sentiment BETWEEN -1 AND 1 AND category <> CASE
                WHEN sentiment <= -0.5 THEN 'Negative' WHEN sentiment >= 0.5 THEN 'Positive'
                ELSE 'Neutral' END THEN 'category_mismatch' END
    ]) AS problem
    FROM labelled_posts
) WHERE problem IS NOT NULL
"""
