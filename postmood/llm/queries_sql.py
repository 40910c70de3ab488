"""DuckDB equivalents of the queries in ``queries`` that can be expressed exactly in SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_WHITESPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingles
    FROM docs
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, b_id FROM reached JOIN links ON other_id = a_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE}) AS words FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (
    SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
),
kept AS (
    SELECT doc_id, place, word FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""

BENCHMARK_OVERLAP = f"""
WITH
docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC}) AS words FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
        array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items)
    WHERE len(words) > 0
),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place,
        unnest(list_transform(words, lambda word, i: words[i:i + 9])) AS ahead
    FROM docs
),
phrases AS (
    SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM places)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
