"""DuckDB SQL equivalents of the queries in ``sentiment``."""

from postmood.plans.shared_sql import SENTIMENT_CTES, build_tokenize_ctes

WORD_VALENCES = f"""
WITH {build_tokenize_ctes("raw_posts")}, {SENTIMENT_CTES}
SELECT post_id, word_no::INT AS word_no, word, adjusted FROM docs JOIN valences USING (doc)
"""

SCORE_SENTIMENT = f"""
WITH {build_tokenize_ctes("raw_posts")}, {SENTIMENT_CTES}
SELECT post_id, score AS sentiment, mood AS category FROM docs JOIN scored USING (doc)
"""

CATEGORY_THRESHOLD_SWEEP = f"""
WITH {build_tokenize_ctes("(SELECT DISTINCT * FROM raw_posts)")}, {SENTIMENT_CTES}
SELECT threshold,
    (SELECT count(*) FROM scored WHERE score <= -threshold) AS negative_count,
    (SELECT count(*) FROM scored WHERE abs(score) < threshold) AS neutral_count,
    (SELECT count(*) FROM scored WHERE score >= threshold) AS positive_count
FROM (SELECT unnest([0.05, 0.25, 0.5, 0.75])::DOUBLE AS threshold)
"""

LEXICON_WORD_IMPACT = f"""
WITH {build_tokenize_ctes("raw_posts")}, {SENTIMENT_CTES}
SELECT word, valence, count(adjusted) AS occurrences,
    count(*) FILTER (sign(adjusted) * sign(valence) < 0) AS reversed_count,
    coalesce(sum(adjusted), 0) AS total_adjusted
FROM lexicon LEFT JOIN valences USING (word, valence) GROUP BY word, valence
"""
