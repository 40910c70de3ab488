"""Stop word removal and lemmatization, which convert words into model input terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.operators.lookup import Step, WordTable

# Suffixes split from contractions in the base stop word list.
CONTRACTION_SUFFIXES = ("n't", "'s", "'re", "'ve", "'ll", "'d", "'m")

# (plural, singular) suffix pairs for regular English nouns.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# Words never contain spaces, so a space is a safe sentinel for words to drop.
_STOP_WORD_SENTINEL = " "


def stop_list(stop_words_df: DataFrame) -> DataFrame:
    """Return the distinct lowercase ``word`` values of a ``(word, origin)`` table.

    Contractions with origin ``base`` are replaced by their stem and suffix.
    """
    word = F.lower(F.trim("word"))
    stem = F.regexp_extract(
        word, rf"(?s)\A(.+)(?:{'|'.join(CONTRACTION_SUFFIXES)})\z", 1
    )
    tokens = F.when(
        (F.col("origin") == "base") & (stem != ""),
        F.array(stem, F.substr(word, F.length(stem) + 1)),
    ).otherwise(F.array(word))
    return (
        stop_words_df.filter(word != "")
        .select(F.explode(tokens).alias("word"))
        .distinct()
    )


def build_lemma_table(nouns_df: DataFrame) -> DataFrame:
    """Build a ``(word, lemma)`` lookup from a ``(noun, irregular_forms)`` table.

    Suffix rules are applied in reverse to inflect each noun, so the lookup depends only on the
    dictionary and works for any corpus. The shortest candidate lemma is chosen; ties prefer the
    word itself, then code point order. Suffix rules do not apply to words listed as irregular
    forms. Words that are their own lemma are omitted.
    """
    regular_forms_sql = ", ".join(
        f"if(endswith(noun, '{singular}'), left(noun, length(noun) - {len(singular)})"
        f" || '{plural}', null)"
        for plural, singular in NOUN_SUFFIX_RULES
    )
    forms = F.expr(
        f"map('same', array(noun), 'regular', array({regular_forms_sql}), 'irregular', irregular_forms)"
    )
    candidates_df = (
        nouns_df.select("noun", F.explode(forms).alias("kind", "forms"))
        .select("noun", "kind", F.explode("forms").alias("word"))
        .filter("word is not null")
    )
    sort_key = "struct(length(noun), noun != word, noun)"
    best_lemma = F.expr(f"""if(any(kind = 'irregular'),
               min({sort_key}) filter (where kind != 'regular'),
               min({sort_key})).noun""")
    return (
        candidates_df.groupBy("word")
        .agg(best_lemma.alias("lemma"))
        .filter("lemma != word")
    )


def build_word_replacements(stop_words_df: DataFrame, nouns_df: DataFrame) -> DataFrame:
    """Map each ``word`` changed by preprocessing to its ``lemma``, or to null for a stop word."""
    stop_flags_df = stop_list(stop_words_df).withColumn("stop", F.lit(True))
    return (
        build_lemma_table(nouns_df)
        .join(stop_flags_df, "word", "full")
        .selectExpr("word", "if(stop, null, lemma) as lemma")
    )


class TermPreprocessor:
    """Removes stop words and lemmatizes using the lookup from ``build_word_replacements``."""

    def __init__(self, replacements_df: DataFrame):
        self._table = WordTable(
            replacements_df.fillna(_STOP_WORD_SENTINEL).withColumnRenamed(
                "lemma", "value"
            )
        )
        self.joins = not self._table.shipped

    def terms(self, words: Column, output_col: str = "terms") -> Step:
        """Return a step that removes stop words and lemmatizes the rest, preserving order."""
        return self._table.step(
            words,
            lambda _, lemmas: F.array_remove(lemmas, _STOP_WORD_SENTINEL),
            output_col,
            keep_unknown=True,
        )

    def without_stop_words(self, words: Column, output_col: str) -> Step:
        """Return a step that removes stop words without lemmatizing."""

        def remove_stop_words(tokens: Column, values: Column) -> Column:
            return F.filter(
                tokens, lambda _, i: ~F.get(values, i).eqNullSafe(_STOP_WORD_SENTINEL)
            )

        return self._table.step(words, remove_stop_words, output_col)
