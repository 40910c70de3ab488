"""DuckDB SQL equivalents of the queries in ``shards``."""

_FIELD_PATTERN = r'([^\t"]*|"(?:[^"\\]|\\.)*")'
_LINE_PATTERN = "(?s)" + r"\t".join([_FIELD_PATTERN] * 4)
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_HEADER_SQL = "concat_ws(chr(9), 'rawData', 'tokens', 'sentiment', 'Category')"
_RAW_FIELDS_SQL = ", ".join(
    f"regexp_extract(reading, '^{_LINE_PATTERN}$', {n})" for n in range(1, 5)
)

# ``parsed`` holds the fields of each successful parse of a line; ``lines`` holds each line's status.
PARSED_LINES_CTES = rf"""
readings AS (
    SELECT file_id, line_no, 'accepted' AS verdict, line_text AS reading
    FROM shard_lines WHERE line_text <> {_HEADER_SQL}
    UNION ALL
    SELECT file_id, line_no, 'repaired', replace(line_text[2:-2], '""', '"')
    FROM shard_lines WHERE line_text LIKE '"%"'
),
parsed AS (
    SELECT file_id, line_no, verdict, list_transform([{_RAW_FIELDS_SQL}], lambda f: nullif(
        CASE WHEN f LIKE '"%' THEN regexp_replace(f[2:-2], '(?s)\\(.)', '\1', 'g') ELSE f END, ''
    )) AS fields
    FROM readings WHERE regexp_full_match(reading, '{_LINE_PATTERN}')
),
valid AS (
    SELECT file_id, line_no, verdict, fields[1] AS raw_data, fields[2] AS tokens,
        try_cast(fields[3] AS DOUBLE) AS sentiment, fields[4] AS category
    FROM parsed
    WHERE (fields[3] IS NULL
            OR regexp_full_match(fields[3], '{_DECIMAL_PATTERN}') AND sentiment BETWEEN -1 AND 1)
        AND (category IS NULL OR category IN ('Negative', 'Neutral', 'Positive'))
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY verdict) = 1
),
lines AS (
    SELECT *, coalesce(verdict,
        CASE WHEN line_text IN ('', {_HEADER_SQL}) THEN 'skipped' ELSE 'quarantined' END) AS status
    FROM shard_lines LEFT JOIN valid USING (file_id, line_no)
)"""

_TYPED_ROWS_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id, line_no, raw_data, tokens, sentiment, category FROM lines"""

READ_SHARDS = f"{_TYPED_ROWS_SQL} WHERE status = 'accepted'"

REPAIR_WRAPPED_LINES = f"{_TYPED_ROWS_SQL} WHERE status = 'repaired'"

SHARD_QUALITY_REPORT = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id, arg_min(line_text, line_no) = {_HEADER_SQL} AS has_header, count(*) AS line_count,
    count(*) FILTER (status = 'skipped') AS skipped_count,
    count(raw_data || tokens || sentiment || category) FILTER (status = 'accepted')
        AS complete_count,
    count(*) FILTER (status = 'accepted') - complete_count AS incomplete_count,
    count(*) FILTER (status = 'repaired') AS repairable_count,
    count(*) FILTER (status = 'quarantined') AS lost_count
FROM lines GROUP BY file_id
"""

INFER_SHARD_TYPES = f"""
WITH {PARSED_LINES_CTES},
file_columns AS (
    SELECT file_id, unnest(['raw_data', 'tokens', 'sentiment', 'category']) AS column_name,
        unnest([1, 2, 3, 4]) AS n
    FROM (SELECT DISTINCT file_id FROM shard_lines)
)
SELECT file_id, column_name, count(fields[n]) AS value_count,
    CASE WHEN bool_and(regexp_full_match(fields[n], '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(fields[n], '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM file_columns LEFT JOIN (FROM parsed WHERE verdict = 'accepted') USING (file_id)
GROUP BY file_id, column_name
"""
