"""Tests for the default English stop list, used when the user does not provide one."""

import shutil
from collections import Counter

from postmood.functions.text import text_words
from postmood.plans import text, text_sql
from postmood.session import create_small_df
from postmood.sources.resources import load_preparer
from postmood.sources.tables import table_path
from postmood.sources.word_files import read_stop_list
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_reports_term_and_document_frequency_per_stop_word(spark, odd_dir):
    default_words = {word for word, _ in collect_tuples(read_stop_list(spark))}
    assert {"the", "would", "must", "wo"} <= default_words and not {
        "cannot",
        "ought",
        "i'm",
    } & default_words
    tokenized_posts = [
        cleaned.split()
        for _, cleaned in collect_tuples(run_sql(odd_dir, text_sql.CLEAN_TEXT))
    ]
    term_freq = Counter(word for words in tokenized_posts for word in words)
    doc_freq = Counter(word for words in tokenized_posts for word in set(words))
    stop_words = default_words | {"u", "cat", "news's", "very"}
    expected = [
        (word, word in default_words, term_freq[word], doc_freq[word])
        for word in stop_words
    ]
    assert_same_rows(text.default_stop_list(spark, odd_dir), expected)


def test_missing_stop_words_table_falls_back_to_default(spark, odd_dir, tmp_path):
    shutil.copy(table_path(odd_dir, "nouns"), tmp_path)
    add_terms = load_preparer(spark, str(tmp_path)).terms(text_words("text"))
    posts_df = create_small_df(
        spark, [("We must, but the cats cannot",)], "text string"
    )
    assert add_terms(posts_df).first().terms == ["cat", "cannot"]
