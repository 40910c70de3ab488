"""Load word lists and models into the operators that use them.

``word_lists`` is a directory with the tables ``stop_words``, ``nouns``, ``valence_lexicon`` and
``word_modifiers``. If ``stop_words`` is missing, the default English list is used. When a job needs
several resources, they are loaded concurrently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postmood.functions.phrase_rules import IDIOMS
from postmood.functions.text import text_words
from postmood.operators.classify import Classifier, Scorer
from postmood.operators.lookup import Step
from postmood.operators.sentiment import Lexicon, make_labelling_step
from postmood.operators.words import TermPreprocessor, build_word_replacements
from postmood.session import run_concurrently
from postmood.sources.folders import FileSystemClient
from postmood.sources.models import open_model_registry
from postmood.sources.tables import read_table, table_path
from postmood.sources.word_files import build_english_stop_list


def read_replacements(spark: SparkSession, word_lists: str) -> DataFrame:
    load_table = partial(read_table, spark, word_lists)
    has_stop_list = FileSystemClient(spark, word_lists).exists(
        table_path(word_lists, "stop_words")
    )
    stop_words = (
        load_table("stop_words") if has_stop_list else build_english_stop_list(spark)
    )
    return build_word_replacements(stop_words, load_table("nouns"))


def load_preparer(spark: SparkSession, word_lists: str) -> TermPreprocessor:
    return TermPreprocessor(read_replacements(spark, word_lists))


def load_lexicon(
    spark: SparkSession, word_lists: str, full_rules: bool = False
) -> Lexicon:
    load_table = partial(read_table, spark, word_lists)
    return Lexicon(
        load_table("valence_lexicon"), load_table("word_modifiers"), full_rules
    )


def load_phrase_lexicon(spark: SparkSession, word_lists: str) -> Lexicon:
    """Load the lexicon with full rules. Words and idioms in ``phrase_lexicon`` take precedence."""
    load_table = partial(read_table, spark, word_lists)
    phrases = load_table("phrase_lexicon")
    words = phrases.selectExpr(f"{2**63 - 1} as entry_id", "phrase as word", "valence")
    idioms = IDIOMS | dict(phrases.filter("phrase like '% %'").collect())
    return Lexicon(
        load_table("valence_lexicon").union(words),
        load_table("word_modifiers"),
        True,
        idioms,
    )


def load_classifier(
    spark: SparkSession, models: str, model_id: int | None = None
) -> Classifier:
    """Load a classifier from the registry at ``models``, defaulting to the current model."""
    registry = open_model_registry(spark, models)
    return Classifier(
        registry.current() if model_id is None else registry.load(model_id)
    )


def load_word_classifier(
    spark: SparkSession, word_lists: str, models: str
) -> Classifier:
    """Load the current model as a classifier that takes words instead of preprocessed terms."""
    model = open_model_registry(spark, models).current()
    return Classifier(model.over_words(read_replacements(spark, word_lists)))


def load_predictor(
    spark: SparkSession, word_lists: str, models: str, text_col: str = "raw_data"
) -> Step:
    """Return the fastest step for classifying ``text_col`` with the current model."""
    return load_word_classifier(spark, word_lists, models).classify(
        text_words(text_col)
    )


def load_labeller(
    spark: SparkSession,
    word_lists: str,
    text_col: str = "content",
    full_rules: bool = False,
) -> Step:
    """Return a step that adds ``tokens``, ``sentiment`` and ``category`` from ``text_col``."""
    loaders = (
        partial(load_preparer, spark, word_lists),
        partial(load_lexicon, spark, word_lists, full_rules),
    )
    return make_labelling_step(*run_concurrently(spark, loaders), text_col)


def load_scorer(
    spark: SparkSession, word_lists: str, models: str, text_col: str = "raw_data"
) -> Scorer:
    """Like ``load_predictor``, but for jobs that need preprocessed terms or per-stage timings."""
    loaders = partial(load_preparer, spark, word_lists), partial(
        load_classifier, spark, models
    )
    return Scorer(*run_concurrently(spark, loaders), text_col)
