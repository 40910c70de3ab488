"""Tests for repeated n-gram counts against a reference, and for memory usage on hot keys."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postmood.llm import shared_grams
from postmood.llm.batches import Words, segment_positions
from postmood.llm.shared_grams import NGrams, map_shared_ngrams
from postmood.session import create_small_df
from tests.support import assert_same_rows, settings

FIELDS = "gram", "doc_id", "tag", "count", "first_doc_id", "first_tag"


@pytest.mark.parametrize(
    "max_partitions", [64, 2], ids=["a task per bucket", "shared tasks"]
)
def test_each_occurrence_has_total_count_and_first_location(
    spark, monkeypatch, max_partitions
):
    monkeypatch.setattr(shared_grams, "TEXT_BYTES_PER_BUCKET", 2000)
    monkeypatch.setattr(shared_grams, "MAX_PARTITIONS", max_partitions)
    rng = random.Random(1)
    ids = rng.sample(range(-1000, 1000), 300)
    ngrams_by_doc = {
        n: [7, *rng.choices(range(3000), k=rng.randint(0, 20)), 7] for n in ids
    }
    rows = [(n, " ".join(map(str, ngrams))) for n, ngrams in ngrams_by_doc.items()] + [
        (5000, "")
    ]

    def extract_ngrams(batch):
        words = Words.of(batch)
        values = words.vocabulary.cast(pa.uint64()).to_numpy()[words.codes]
        return NGrams(values, words.owners(), segment_positions(words.lengths))

    def to_record_batches(shared):
        yield pa.record_batch({name: shared[name].astype(np.int64) for name in FIELDS})

    occurrences = sorted(
        (ngram, n, i)
        for n, ngrams in ngrams_by_doc.items()
        for i, ngram in enumerate(ngrams)
    )
    counts = Counter(ngram for ngram, *_ in occurrences)
    first_locations = {ngram: location for ngram, *location in reversed(occurrences)}
    expected = [
        (*row, counts[row[0]], *first_locations[row[0]])
        for row in occurrences
        if counts[row[0]] > 1
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    schema = ", ".join(f"{name} long" for name in FIELDS)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            map_shared_ngrams(docs_df, extract_ngrams, to_record_batches, schema),
            expected,
        )


def test_hot_ngram_results_are_streamed_in_chunks(monkeypatch):
    monkeypatch.setattr(shared_grams, "STREAMED_BYTES", 1)
    occurrences = np.zeros(100_000, shared_grams._SIGHTING)
    occurrences["doc_id"], occurrences["count"] = np.arange(100_000, 0, -1), 2**30
    combined = [
        shared_grams._pack(*shared_grams._combine_counts(batch))
        for batch in np.split(occurrences, 100)
    ]
    sorted_batches = pa.Table.from_batches(combined).sort_by("bucket").to_batches()

    chunks = list(shared_grams._aggregate_combined_buckets(sorted_batches))
    results = np.concatenate(chunks)
    assert max(map(len, chunks)) < 1000
    assert sorted(results["doc_id"]) == sorted(occurrences["doc_id"])
    assert set(results["count"]) == {100_000 * 2**30} and set(
        results["first_doc_id"]
    ) == {1}
