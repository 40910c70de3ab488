"""Corpus coverage metrics for vocabularies and stored tokens."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.arrays import let, count_terms
from postmood.operators.features import select_vocabulary, term_statistics
from postmood.operators.lookup import WordTable
from postmood.sources.folders import materialize

MAX_SETTINGS = 63


def sweep_vocabularies(
    documents: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the feature matrix size and corpus coverage for each ``(vocab_size, min_docs)``.

    All settings share two passes over the documents. Each term has a bitmask of the settings whose
    vocabulary includes it, and a document's bitmask is the bitwise OR of its terms' bitmasks.
    """
    if len(settings) > MAX_SETTINGS:
        raise ValueError(f"One sweep takes at most {MAX_SETTINGS} settings.")
    statistics = materialize(term_statistics(documents), "term-statistics")
    vocab_df = materialize(
        _select_vocabulary_terms(statistics, settings), "vocabularies"
    )
    term_masks = vocab_df.groupBy(F.col("term").alias("word")).agg(
        F.bit_or("bits").alias("value")
    )
    add_mask = WordTable(term_masks).step(
        F.col("terms"), lambda _, masks: _bitwise_or_all(masks), "bits"
    )

    terms_df = vocab_df.selectExpr("bits", "1 as kept", "doc_freq", "term_count")
    doc_lengths_df = add_mask(documents).selectExpr(
        "bits", "1 as docs", "size(terms) as length"
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(col_name))))

    metrics = []
    for bit, (vocab_size, min_docs) in enumerate(settings):
        bit_is_set = F.getbit("bits", F.lit(bit)) == 1
        metrics.append(
            F.struct(
                F.lit(vocab_size).alias("vocab_size"),
                F.lit(min_docs).alias("min_docs"),
                sum_if("kept", bit_is_set).alias("kept_terms"),
                sum_if("doc_freq", bit_is_set).alias("filled_cells"),
                F.try_divide(sum_if("term_count", bit_is_set), F.sum("length")).alias(
                    "coverage"
                ),
                sum_if("docs", ~bit_is_set).alias("empty_docs"),
            )
        )
    return (
        terms_df.unionByName(doc_lengths_df, allowMissingColumns=True)
        .agg(F.array(*metrics).alias("figures"))
        .select(F.inline("figures"))
    )


def term_drift(documents: DataFrame) -> DataFrame:
    """Return the terms whose counts differ between ``stored`` and ``fresh`` in at least one row."""

    def pair_counts(old: Column, new: Column) -> Column:
        return F.struct(
            old["term"].alias("term"),
            (old["count"] - 1).alias("old"),
            (new["count"] - 1).alias("new"),
        )

    def compare_counts(all_terms: Column) -> Column:
        # Append every term once to both sides so that the two count arrays align.
        stored, fresh = (
            count_terms(F.concat(side, all_terms)) for side in ("stored", "fresh")
        )
        return F.zip_with(stored, fresh, pair_counts)

    return (
        documents.select(
            F.inline(let(F.array_union("stored", "fresh"), compare_counts))
        )
        .groupBy("term")
        .agg(
            F.sum("old").alias("stored_count"),
            F.sum("new").alias("fresh_count"),
            F.count_if(F.col("old") != F.col("new")).alias("differing_rows"),
        )
        .filter("differing_rows > 0")
    )


def _select_vocabulary_terms(
    statistics: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Select only the largest vocabulary per ``min_docs``; the smaller ones are prefixes of it."""
    vocabularies = []
    for min_docs in sorted({docs for _, docs in settings}):
        sizes = {
            1 << bit: size
            for bit, (size, docs) in enumerate(settings)
            if docs == min_docs
        }
        mask = sum(
            F.when(F.col("term_index") < sizes[bit], bit).otherwise(0) for bit in sizes
        )
        largest_vocab = select_vocabulary(statistics, max(sizes.values()), min_docs)
        vocabularies.append(largest_vocab.withColumn("bits", mask.cast("bigint")))
    return reduce(DataFrame.union, vocabularies)


def _bitwise_or_all(values: Column) -> Column:
    return F.aggregate(
        F.array_compact(values), F.expr("0L"), lambda acc, x: acc.bitwiseOR(x)
    )
