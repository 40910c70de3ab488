"""DuckDB reference SQL for the queries in ``files``."""

READ_RAW_CSV = """
SELECT post_id::VARCHAR AS post_id, author_id::VARCHAR AS author_id, topic, lang,
    like_count::VARCHAR AS like_count, content
FROM raw_posts
"""

WRITE_LABELLED_TSV = (
    "SELECT row_id, raw_data, tokens, sentiment, category FROM labelled_posts"
)

RECHUNK_CORPUS = """
SELECT row_id, row_num,
    CASE WHEN row_num > 19 * size THEN 20 ELSE (row_num - 1) // size + 1 END::INT AS chunk_no,
    sentiment, category
FROM (
    SELECT *, row_number() OVER (ORDER BY row_id) AS row_num, count(*) OVER () // 20 AS size
    FROM labelled_posts
)
"""

BALANCED_CHUNK_RANGES = """
SELECT chunk_no::INT AS chunk_no, count(*) AS row_count, min(row_num) AS first_row_num,
    max(row_num) AS last_row_num, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (
    SELECT row_id, row_number() OVER by_id AS row_num, ntile(20) OVER by_id AS chunk_no
    FROM labelled_posts WINDOW by_id AS (ORDER BY row_id)
) GROUP BY chunk_no
"""
