"""DuckDB SQL for the only query in ``training`` that has a closed-form solution."""

from postmood.plans.shared_sql import TERMS_CTES, VOCABULARY_CTES, build_tokenize_ctes

NAIVE_BAYES_BASELINE = f"""
WITH {VOCABULARY_CTES}, {build_tokenize_ctes("feed_posts", "raw_data")}, {TERMS_CTES},
class_terms AS (
    SELECT category, term, sum(occurrences) AS n FROM cells SEMI JOIN vocabulary USING (term)
    GROUP BY ALL
),
classes AS (
    SELECT category, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior,
        (SELECT coalesce(sum(n), 0) FROM class_terms WHERE category = corpus.category)
            + (SELECT count(*) FROM vocabulary) AS divisor
    FROM corpus GROUP BY category
),
scores AS (
    SELECT row_id, category, log_prior + coalesce(
        sum(CASE WHEN term IS NOT NULL THEN ln((coalesce(n, 0) + 1) / divisor) END), 0) AS score
    FROM (SELECT doc, row_id, unnest((SELECT list(category) FROM classes)) AS category FROM docs)
    JOIN classes USING (category)
    LEFT JOIN (FROM terms SEMI JOIN vocabulary USING (term)) USING (doc)
    LEFT JOIN class_terms USING (category, term)
    GROUP BY row_id, category, log_prior
)
SELECT row_id, first(category ORDER BY score DESC, category) AS predicted,
    1 / sum(exp(score - top)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY row_id) AS top FROM scores) GROUP BY row_id
"""
