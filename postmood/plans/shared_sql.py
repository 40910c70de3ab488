"""Pieces of DuckDB SQL that the statements beside the queries are assembled from.

Each piece is a list of common table expressions. They take the plain route, with one row per word,
joins and windows, so that they check the queries by other means than the queries use.
"""

LATEST_POSTS_CTE = """
latest AS (
    SELECT *, count(*) OVER (PARTITION BY post_id) AS row_count FROM raw_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY
        collected_at DESC NULLS LAST, like_count DESC NULLS LAST, content DESC NULLS LAST,
        topic DESC NULLS LAST, lang DESC NULLS LAST, author_id DESC NULLS LAST,
        posted_at DESC NULLS LAST) = 1
)"""

WHITESPACE = r"\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}"


def lowered(text: str) -> str:
    """Lower case by Unicode rules. DuckDB's own loses the dot of İ and knows no final sigma."""
    return rf"""lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)),
        '([\p{{Lu}}\p{{Ll}}])Σ([^\p{{Lu}}\p{{Ll}}]|$)', '\1ς\2', 'g'))"""


def build_tokenize_ctes(source: str, text: str = "content") -> str:
    """The rows of ``source`` as ``docs``, numbered and ``cleaned``, and their ``words``."""
    return rf"""
docs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS doc,
        trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce({text}, '')),
            '(http|www)[^{WHITESPACE}]+|@[\p{{L}}\p{{N}}_]+', '', 'g'),
            '[^a-z{WHITESPACE}]', '', 'g'),
            '[{WHITESPACE}]+', ' ', 'g')) AS cleaned
    FROM {source}
),
words AS (
    SELECT doc, unnest(split) AS word, generate_subscripts(split, 1) AS word_no
    FROM (SELECT doc, string_split(cleaned, ' ') AS split FROM docs WHERE cleaned <> '')
)"""


STOP_WORDS_CTES = """
stop_entries AS (
    SELECT lower(trim(word, ' ')) AS entry,
        CASE WHEN origin = 'base' THEN regexp_extract(
            lower(trim(word, ' ')), '(?s).(n''t|''s|''re|''ve|''ll|''d|''m)$', 1)
        ELSE '' END AS ending
    FROM stop_words
),
stops AS (
    SELECT left(entry, length(entry) - length(ending)) AS word FROM stop_entries WHERE entry <> ''
    UNION SELECT ending FROM stop_entries WHERE ending <> ''
)"""

LEMMAS_CTES = """
seen AS (SELECT DISTINCT word FROM words),
irregular AS (SELECT unnest(irregular_forms) AS word, noun FROM nouns),
endings(plural, singular) AS (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'),
    ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
candidates AS (
    SELECT word, word AS noun FROM seen
    UNION ALL SELECT word, noun FROM seen JOIN irregular USING (word)
    UNION ALL SELECT word, left(word, length(word) - length(plural)) || singular
        FROM seen ANTI JOIN irregular USING (word) JOIN endings ON ends_with(word, plural)
),
lemmas AS (
    SELECT word, coalesce(first(noun ORDER BY length(noun), noun <> word, noun), word) AS lemma
    FROM seen LEFT JOIN (FROM candidates SEMI JOIN nouns USING (noun)) USING (word)
    GROUP BY word
)"""

# ``terms`` has one row per token of ``words``, and ``prepared`` one row per document.
TERMS_CTES = f"""{STOP_WORDS_CTES}, {LEMMAS_CTES},
terms AS (
    SELECT doc, word_no, lemma AS term
    FROM words ANTI JOIN stops USING (word) JOIN lemmas USING (word)
),
prepared AS (
    SELECT doc, coalesce(string_agg(term, ' ' ORDER BY word_no), '') AS fresh_tokens,
        count(term) AS token_count
    FROM docs LEFT JOIN terms USING (doc) GROUP BY doc
)"""


def _build_modifier_sql(value: str, back: int, share: float) -> str:
    return f"""({value} + CASE WHEN {value} < 0 THEN -1 ELSE 1 END * coalesce(booster{back}, 0)
        * {share}::DOUBLE) * coalesce(negator{back}, 1)"""


# ``valences`` has one row per rated word of ``words``, and ``scored`` one row per document.
SENTIMENT_CTES = f"""
lexicon AS (SELECT word, arg_max(valence, entry_id) AS valence FROM valence_lexicon GROUP BY word),
roles AS (
    SELECT word, max(weight) FILTER (kind = 'booster') AS booster,
        max(weight) FILTER (kind = 'negator') AS negator,
        max(weight) FILTER (kind = 'emphasis') AS emphasis,
        max(weight) FILTER (kind = 'contrast') AS contrast
    FROM word_modifiers GROUP BY word
),
pivots AS (
    SELECT doc, min(word_no) AS pivot_no, arg_min(contrast, word_no) AS after_pivot
    FROM words JOIN roles USING (word) WHERE contrast IS NOT NULL GROUP BY doc
),
contexts AS (
    SELECT doc, word_no, word, lag(emphasis) OVER place AS emphasis1,
        lag(booster, 1) OVER place AS booster1, lag(negator, 1) OVER place AS negator1,
        lag(booster, 2) OVER place AS booster2, lag(negator, 2) OVER place AS negator2,
        lag(booster, 3) OVER place AS booster3, lag(negator, 3) OVER place AS negator3
    FROM words LEFT JOIN roles USING (word) WINDOW place AS (PARTITION BY doc ORDER BY word_no)
),
valences AS (
    SELECT doc, word_no, word, valence,
        {_build_modifier_sql("valence", 1, 1.0)} AS visit1,
        {_build_modifier_sql("visit1", 2, 0.95)} AS visit2,
        {_build_modifier_sql("visit2", 3, 0.9)} AS visit3,
        visit3 * CASE WHEN word_no >= 4 THEN coalesce(emphasis1, 1) ELSE 1 END
            * CASE WHEN word_no < pivot_no THEN 0.5 WHEN word_no > pivot_no THEN after_pivot
                ELSE 1 END AS adjusted
    FROM contexts JOIN lexicon USING (word) LEFT JOIN pivots USING (doc)
),
scored AS (
    SELECT doc, round(total / sqrt(total * total + 15), 4) AS score,
        CASE WHEN score <= -0.5 THEN 'Negative' WHEN score >= 0.5 THEN 'Positive'
            ELSE 'Neutral' END AS mood
    FROM (
        SELECT doc, coalesce(sum(adjusted ORDER BY word_no), 0) AS total
        FROM docs LEFT JOIN valences USING (doc) GROUP BY doc
    )
)"""

CURRENT_MODEL_FILTER = "model_id = (SELECT max(model_id) FROM saved_models)"

# ``answers`` has one row per document and saved model, and ``predictions`` the current model's.
PREDICTIONS_CTES = f"""{TERMS_CTES},
term_sums AS (
    SELECT doc, model_id, sum(idf * weight_negative) AS negative,
        sum(idf * weight_neutral) AS neutral, sum(idf * weight_positive) AS positive
    FROM terms JOIN model_terms USING (term) GROUP BY ALL
),
margins AS (
    SELECT doc, model_id, intercept_negative + coalesce(negative, 0) AS m_negative,
        intercept_neutral + coalesce(neutral, 0) AS m_neutral,
        intercept_positive + coalesce(positive, 0) AS m_positive,
        greatest(m_negative, m_neutral, m_positive) AS top
    FROM (SELECT doc, unnest((SELECT list(model_id) FROM saved_models)) AS model_id FROM docs)
    JOIN saved_models USING (model_id) LEFT JOIN term_sums USING (doc, model_id)
),
answers AS (
    SELECT *,
        1 / (exp(m_negative - top) + exp(m_neutral - top) + exp(m_positive - top)) AS probability,
        CASE top WHEN m_neutral THEN 'Neutral' WHEN m_negative THEN 'Negative'
            ELSE 'Positive' END AS predicted
    FROM margins
),
predictions AS (FROM docs JOIN answers USING (doc) WHERE {CURRENT_MODEL_FILTER})"""

FEED_PREDICTIONS_CTES = (
    f"{build_tokenize_ctes('feed_posts', 'raw_data')}, {PREDICTIONS_CTES}"
)

STORED_TERMS_SQL = rf"regexp_extract_all({lowered('tokens')}, '[^\t-\r ]+')"

# The complete corpus rows, their ``cells`` of term counts, term ``statistics`` and ``vocabulary``.
VOCABULARY_CTES = f"""
corpus AS (FROM labelled_posts WHERE COLUMNS(*) IS NOT NULL),
cells AS (
    SELECT row_id, category, term, count(*) AS occurrences
    FROM (SELECT row_id, category, unnest({STORED_TERMS_SQL}) AS term FROM corpus) GROUP BY ALL
),
statistics AS (
    SELECT term, sum(occurrences)::BIGINT AS term_count, count(*) AS doc_freq,
        CASE WHEN count(*) >= 5 THEN ln(((SELECT count(*) FROM corpus) + 1) / (count(*) + 1))
            ELSE 0 END AS idf
    FROM cells GROUP BY term
),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index
    FROM statistics WHERE doc_freq >= 5 QUALIFY term_index < 30000
)"""


def build_category_counts_sql(column: str, *categories: str) -> str:
    """Aggregates named ``negative_count`` and so on."""
    return ", ".join(
        f"count(*) FILTER ({column} = '{name}') AS {name.lower()}_count"
        for name in categories or ("Negative", "Neutral", "Positive")
    )
