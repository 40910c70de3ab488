"""Remove benchmark contamination from a training corpus, using only DataFrame functions.

Texts are lowercased (A-Z only) and split on non-alphanumeric ASCII characters. The benchmark's word
n-grams form a hash table that every task probes while scanning its documents, and each hash match
is verified by comparing the words. Only matches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.documents import (
    columns_with_text,
    lower_ascii,
    row_key,
    sanitize_text,
)
from postmood.llm.staging import broadcast_if_small, keep

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 64
# Number of hash buckets for n-gram first words, which bounds the size of the width lookup table.
_FIRST_WORD_SLOTS = 1 << 18
# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find ``width``-word benchmark n-grams in documents. Shorter items must match in full.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Its n-grams are broadcast if they fit in
    ``max_broadcast_bytes``, and sort-merge joined otherwise. Returns ``doc_id``, the row's ``key``,
    ``n_words``, the sorted ``hit_words`` (zero-based positions) and ``item_ids``, sorted as strings.

    Null texts are treated as empty, and items without words match nothing. An item with a null id
    still matches, but is not listed. Rows with the same id and text are reported once; a ``doc_id``
    may be null or shared by several texts.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    ngrams_df = _benchmark_ngrams(benchmark_df, width)
    estimated_bytes = (
        ngrams_df.agg(F.sum(F.octet_length("phrase") + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )
    with_join_hint = (
        F.broadcast
        if estimated_bytes <= max_broadcast_bytes
        else lambda df: df.hint("merge")
    )

    widths_df = ngrams_df.select("slot", "width").distinct()
    phrases_df = ngrams_df.select("phrase_hash", "phrase").distinct()
    # Keep the first position of every document so that the same scan also yields its word count.
    is_first_position = F.coalesce("position", F.lit(0)) == 0
    ngram = F.slice("words", F.col("position") + 1, F.col("width"))
    candidates_df = (
        docs_df.select(row_key().alias("key"), _words().alias("words"))
        .select("key", "words", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("slot", _hash_slot(F.col("word")))
        .join(F.broadcast(widths_df), "slot", "left")
        .filter(is_first_position | F.col("width").isNotNull())
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            "position",
            "width",
            F.xxhash64(ngram).alias("window_hash"),
            ngram.alias("window"),
        )
    )
    # Avoid ==, which would make the words a join key and build the string for every n-gram.
    words_match = F.array_contains(F.array("phrase"), F.array_join("window", " "))
    matches_df = candidates_df.join(
        with_join_hint(phrases_df),
        (F.col("window_hash") == F.col("phrase_hash")) & words_match,
        "left",
    ).filter(is_first_position | F.col("phrase").isNotNull())

    span_positions = F.sequence("position", F.col("position") + F.col("width") - 1)
    phrase_matches_df = matches_df.groupBy("key", "n_words", "phrase").agg(
        F.flatten(
            F.collect_list(F.when(F.col("phrase").isNotNull(), span_positions))
        ).alias("covered")
    )
    items_df = ngrams_df.select("phrase", "item_id").distinct()
    return (
        phrase_matches_df.join(with_join_hint(items_df), "phrase", "left")
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("covered")))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select("key.doc_id", "*")
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 10
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, that have no ``find_contamination`` match."""
    keys_df = keep(
        _find_contaminated_docs(docs_df, benchmark_df, width).select("key"),
        "contaminated",
    )
    keys_df = broadcast_if_small(keys_df, _BYTES_PER_ENTRY)
    return docs_df.join(keys_df, row_key() == keys_df["key"], "left_anti")


def cut_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all rows."""
    matches_df = _find_contaminated_docs(docs_df, benchmark_df, width).select(
        "key", "hit_words"
    )
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    prev_positions = F.concat(F.array(F.lit(-1)), matches_df["hit_words"])
    # Build a mask: for each matched word, one false per word since the previous match, then a true.
    gaps = F.zip_with(
        matches_df["hit_words"], prev_positions, lambda pos, prev: pos - prev - 1
    )
    masks = F.transform(
        F.array_compact(gaps),
        lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True),
    )
    clean_tokens = F.zip_with(
        tokens,
        F.flatten(masks),
        lambda token, is_match: F.when(is_match, "").otherwise(token),
    )
    clean_text = F.concat(
        F.regexp_extract(sanitize_text(), f"^[{_SEPARATORS}]*", 0),
        F.array_join(clean_tokens, ""),
    )
    text = F.when(matches_df["hit_words"].isNull(), docs_df["text"]).otherwise(
        clean_text
    )
    joined_df = docs_df.join(matches_df, row_key() == matches_df["key"], "left")
    return joined_df.select(columns_with_text(docs_df, text))


def _find_contaminated_docs(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int
) -> DataFrame:
    return find_contamination(docs_df, benchmark_df, width).filter(
        F.size("hit_words") > 0
    )


def _benchmark_ngrams(benchmark_df: DataFrame, width: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    ngram = F.slice("words", F.col("start"), width)
    return (
        benchmark_df.select(F.col("item_id").cast("string"), _words().alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id",
            _hash_slot(F.element_at("words", F.col("start"))).alias("slot"),
            F.size(ngram).alias("width"),
            F.xxhash64(ngram).alias("phrase_hash"),
            F.array_join(ngram, " ").alias("phrase"),
        )
    )


def _words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(sanitize_text()), F.lit(r"[a-z0-9\x80-\x{10FFFF}]+"), 0
    )


def _hash_slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_FIRST_WORD_SLOTS))
