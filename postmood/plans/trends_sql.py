"""DuckDB SQL for the queries in ``trends``."""

from postmood.plans.shared_sql import (
    LATEST_POSTS_CTE,
    SENTIMENT_CTES,
    build_category_counts_sql,
    lowered,
    build_tokenize_ctes,
)

SCORED_POSTS_CTES = f"""{LATEST_POSTS_CTE}, {build_tokenize_ctes("latest")}, {SENTIMENT_CTES},
posts AS (FROM docs JOIN scored USING (doc))"""

SENTIMENT_BY_TOPIC_DAY = f"""
WITH {SCORED_POSTS_CTES},
days AS (
    SELECT topic, posted_at::DATE AS post_date, {build_category_counts_sql("mood")}, avg(score) AS mean_sentiment
    FROM posts WHERE posted_at IS NOT NULL GROUP BY topic, post_date
)
SELECT *, (
    SELECT avg(score) FROM posts WHERE posts.topic IS NOT DISTINCT FROM days.topic
        AND posted_at::DATE BETWEEN post_date - 6 AND post_date
) AS week_mean_sentiment
FROM days
"""

AUTHOR_SENTIMENT = f"""
WITH {SCORED_POSTS_CTES}
SELECT author_id, count(*) AS post_count, count(DISTINCT cleaned) AS distinct_texts,
    {build_category_counts_sql("mood", "Negative", "Positive")},
    avg(score) AS mean_sentiment, median(score) AS median_sentiment
FROM posts WHERE author_id IS NOT NULL GROUP BY author_id
"""

HASHTAG_SENTIMENT = rf"""
WITH {SCORED_POSTS_CTES}
SELECT hashtag, count(*) AS post_count, count(DISTINCT author_id) AS author_count,
    {build_category_counts_sql("mood", "Negative", "Positive")}, avg(score) AS mean_sentiment
FROM (
    SELECT DISTINCT post_id, author_id, score, mood,
        unnest(regexp_extract_all({lowered("content")}, '#([\p{{L}}\p{{N}}_]+)', 1)) AS hashtag
    FROM posts
) GROUP BY hashtag
"""

MOST_POLAR_POSTS = f"""
WITH {SCORED_POSTS_CTES}
SELECT topic, mood AS category, row_number() OVER (
        PARTITION BY topic, mood ORDER BY abs(score) DESC, like_count DESC NULLS LAST, post_id
    )::INT AS place, post_id, score AS sentiment, content
FROM posts WHERE mood <> 'Neutral' QUALIFY place <= 10
"""
