"""Parquet input tables for the queries, each a file or directory: ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postmood.operators.features import with_stored_terms
from postmood.operators.partitioning import spread
from postmood.operators.rows import drop_incomplete

SCHEMAS = {
    "raw_posts": """post_id bigint, author_id bigint, posted_at timestamp_ntz,
        collected_at timestamp_ntz, topic string, lang string, like_count bigint, content string""",
    "labelled_posts": """row_id bigint, raw_data string, tokens string, sentiment double,
        category string""",
    "feed_posts": """row_id bigint, file_id bigint, arrived_at timestamp_ntz, post_id bigint,
        posted_at timestamp_ntz, raw_data string, tokens string, sentiment double,
        category string""",
    "shard_lines": "file_id bigint, line_no bigint, line_text string",
    "batch_timings": """run_id bigint, batch_no bigint, batch_size int, started_at timestamp_ntz,
        preprocessed_at timestamp_ntz, predicted_at timestamp_ntz""",
    "stop_words": "word string, origin string",
    "nouns": "noun string, irregular_forms array<string>",
    "valence_lexicon": "entry_id bigint, word string, valence double",
    "word_modifiers": "word string, kind string, weight double",
    "saved_models": """model_id bigint, saved_at timestamp_ntz, intercept_negative double,
        intercept_neutral double, intercept_positive double""",
    "model_terms": """model_id bigint, term string, idf double, weight_negative double,
        weight_neutral double, weight_positive double""",
    "phrase_posts": "post_id bigint, content string",
    "phrase_lexicon": "phrase string, valence double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text processing, partitioned to use all cores even if it is one file."""
    return spread(read_table(spark, data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``row_id``, ``category`` and the stored ``terms`` of the complete labelled rows."""
    corpus = drop_incomplete(read_texts(spark, data_dir, "labelled_posts"))
    return with_stored_terms(corpus).select("row_id", "category", "terms")
