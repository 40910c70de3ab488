"""DuckDB SQL for the queries in ``vocabulary``."""

from postmood.plans.shared_sql import (
    CURRENT_MODEL_FILTER,
    LATEST_POSTS_CTE,
    STORED_TERMS_SQL,
    TERMS_CTES,
    VOCABULARY_CTES,
    build_tokenize_ctes,
)

INDEX_LABELS = f"""
WITH {VOCABULARY_CTES}
SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS label,
    count(*) AS row_count
FROM corpus GROUP BY category
"""

FIT_VOCABULARY = f"WITH {VOCABULARY_CTES} SELECT term, term_index, term_count, doc_freq FROM vocabulary"

FIT_IDF = f"WITH {VOCABULARY_CTES} SELECT term, doc_freq, idf FROM statistics"

TFIDF_FEATURES = f"""
WITH {VOCABULARY_CTES}
SELECT row_id, term, term_index, occurrences::INT AS term_count, occurrences * idf AS tfidf
FROM cells JOIN vocabulary USING (term)
"""

VOCABULARY_SIZE_SWEEP = f"""
WITH {VOCABULARY_CTES},
settings AS (
    SELECT vocab_size, unnest([1, 5, 20]) AS min_docs
    FROM (SELECT unnest([1000, 5000, 30000]) AS vocab_size)
),
kept AS (
    SELECT vocab_size, min_docs, term FROM settings JOIN statistics ON doc_freq >= min_docs
    QUALIFY row_number() OVER (PARTITION BY vocab_size, min_docs ORDER BY term_count DESC, term)
        <= vocab_size
)
SELECT vocab_size, min_docs, count(DISTINCT term) AS kept_terms, count(term) AS filled_cells,
    coalesce(sum(occurrences), 0) / (SELECT sum(occurrences) FROM cells) AS coverage,
    (SELECT count(*) FROM corpus) - count(DISTINCT row_id) AS empty_docs
FROM settings LEFT JOIN (FROM kept JOIN cells USING (term)) USING (vocab_size, min_docs)
GROUP BY vocab_size, min_docs
"""

TOP_TERMS_BY_CATEGORY = f"""
WITH {VOCABULARY_CTES}
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY ratio DESC, docs_inside DESC, term)::INT
        AS place,
    term, docs_inside, docs_outside, ratio
FROM (
    SELECT category, term, count(*) AS docs_inside, doc_freq - docs_inside AS docs_outside,
        (docs_inside + 1) / (docs_outside + 1) AS ratio
    FROM cells JOIN vocabulary USING (term) GROUP BY category, term, doc_freq
) QUALIFY place <= 25
"""

_POSTS_WITH_TEXT_AND_TOKENS_SQL = (
    "(FROM labelled_posts WHERE raw_data IS NOT NULL AND tokens IS NOT NULL)"
)

STORED_TOKEN_DRIFT = f"""
WITH {build_tokenize_ctes(_POSTS_WITH_TEXT_AND_TOKENS_SQL, "raw_data")}, {TERMS_CTES},
sides AS (
    SELECT doc, term, count(*) FILTER (is_stored) AS old, count(*) FILTER (NOT is_stored) AS new
    FROM (
        SELECT doc, unnest({STORED_TERMS_SQL}) AS term, true AS is_stored FROM docs
        UNION ALL SELECT doc, term, false FROM terms
    ) GROUP BY doc, term
)
SELECT term, sum(old)::BIGINT AS stored_count, sum(new)::BIGINT AS fresh_count,
    count(*) FILTER (old <> new) AS differing_rows
FROM sides GROUP BY term HAVING differing_rows > 0
"""

OUT_OF_VOCABULARY_BY_DAY = f"""
WITH {LATEST_POSTS_CTE}, {build_tokenize_ctes("latest")}, {TERMS_CTES},
known AS (
    SELECT doc, count(*) AS known_count FROM terms JOIN model_terms USING (term)
    WHERE {CURRENT_MODEL_FILTER} GROUP BY doc
)
SELECT posted_at::DATE AS post_date, count(*) AS post_count,
    sum(prepared.token_count)::BIGINT AS token_count,
    sum(prepared.token_count - coalesce(known_count, 0))::BIGINT AS unknown_count,
    unknown_count / nullif(sum(prepared.token_count), 0) AS unknown_share,
    count(*) - count(known_count) AS blind_count
FROM docs JOIN prepared USING (doc) LEFT JOIN known USING (doc) GROUP BY post_date
"""
