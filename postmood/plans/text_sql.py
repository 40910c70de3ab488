"""DuckDB SQL equivalents of the queries in ``text``."""

from postmood.plans.shared_sql import (
    LEMMAS_CTES,
    STOP_WORDS_CTES,
    TERMS_CTES,
    build_tokenize_ctes,
)

CLEAN_TEXT = (
    f"WITH {build_tokenize_ctes('raw_posts')} SELECT post_id, cleaned FROM docs"
)

BUILD_STOP_WORDS = f"WITH {STOP_WORDS_CTES} SELECT word FROM stops"

DERIVE_LEMMAS = f"""
WITH {build_tokenize_ctes("raw_posts")}, {LEMMAS_CTES}
SELECT word, lemma, count(*) AS occurrences FROM words JOIN lemmas USING (word) GROUP BY ALL
"""

PREPARE_WORDS = f"""
WITH {build_tokenize_ctes("raw_posts")}, {TERMS_CTES}
SELECT post_id, fresh_tokens AS tokens, token_count::INT AS token_count
FROM docs JOIN prepared USING (doc)
"""

CORPUS_PROFILE = f"""
WITH {build_tokenize_ctes("(SELECT *, count(*) AS copies FROM raw_posts GROUP BY ALL)")}, {STOP_WORDS_CTES}
SELECT lang, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    count(DISTINCT post_id) AS post_count,
    count(*) FILTER (content IS NULL) AS null_count,
    count(*) FILTER (cleaned = '') AS wordless_count,
    count(*) FILTER (doc NOT IN (SELECT doc FROM words ANTI JOIN stops USING (word)))
        AS tokenless_count,
    count(*) FILTER (doc NOT IN (SELECT doc FROM words SEMI JOIN valence_lexicon USING (word)))
        AS unrated_count
FROM docs GROUP BY lang
"""
