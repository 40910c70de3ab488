"""Find word n-grams that occur more than once in a corpus and group them by document.

A corpus has about as many n-grams as words, and most occur once. One Spark row per n-gram would
cost several times the text size, so n-grams are shuffled as packed blocks, in two stages:

1. Each batch of documents emits its distinct n-grams, with partial counts, to buckets chosen by
   fingerprint. A hot n-gram therefore reaches its bucket once per batch, not once per document.
   Its remaining occurrences go to the batch's return bucket.
2. Each bucket sums the counts and sends the totals, for repeated n-grams only, to the return bucket.

The bucket count scales with corpus size, which bounds task memory. With more buckets than
``MAX_PARTITIONS``, each task sorts its partition on disk and processes one bucket at a time.
At that scale a hot n-gram could still skew a bucket, so partial counts are combined again before
the sort. Only occurrences that retain a count are held in memory; the others are streamed.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import ceil, inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.batches import (
    MEGABYTE,
    split_by_text_size,
    combine_hashes,
    lengths_to_offsets,
    find_runs,
)
from postmood.llm.documents import map_texts

TEXT_BYTES_PER_BUCKET = 6 * MEGABYTE
# More partitions than this would leave only a few records in each block.
MAX_PARTITIONS = 16_384
STREAMED_BYTES = 16 * MEGABYTE

_BLOCKS = "bucket int, block binary"
_SIGHTING = np.dtype(
    [
        ("gram", "u8"),
        ("doc_id", "i8"),
        ("tag", "i4"),
        ("count", "i4"),
        ("return_to", "i4"),
    ]
)
_ANSWER = np.dtype(
    [
        ("gram", "u8"),
        ("doc_id", "i8"),
        ("tag", "i4"),
        ("count", "i8"),
        ("first_doc_id", "i8"),
        ("first_tag", "i4"),
        ("return_to", "i4"),
    ]
)


class NGrams(NamedTuple):
    """The n-grams of a batch in document order, each with a caller-defined integer tag."""

    fingerprints: np.ndarray
    owners: np.ndarray
    tags: np.ndarray


def map_shared_ngrams(
    texts: DataFrame,
    extract_ngrams: Callable[[pa.Array], NGrams],
    summarize: Callable[[np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to all occurrences of repeated n-grams, never splitting a document.

    ``texts`` has a unique ``doc_id`` and a ``text``. ``summarize`` receives an unordered record
    array with ``gram``, ``doc_id``, ``tag``, the n-gram's corpus-wide ``count``, and the
    ``first_doc_id`` and ``first_tag`` of its first occurrence in the document with the lowest id.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    min_buckets = 1 + max(
        text_bytes // TEXT_BYTES_PER_BUCKET, min(cores - 1, text_bytes // MEGABYTE)
    )
    num_partitions = min(min_buckets, MAX_PARTITIONS)
    num_buckets = num_partitions * ceil(min_buckets / num_partitions)
    needs_sort = num_buckets > num_partitions

    def assign_buckets(occurrences):
        hash_buckets = (occurrences["gram"] % num_buckets).astype(np.int32)
        return np.where(
            occurrences["count"] > 0, hash_buckets, occurrences["return_to"]
        )

    def emit_occurrences(batches):
        for batch in split_by_text_size(batches):
            occurrences = _build_occurrences(
                batch["doc_id"].to_numpy(), extract_ngrams(batch["text"]), num_buckets
            )
            yield _pack(occurrences, assign_buckets(occurrences) % num_partitions)

    def combine_partial_counts(batches):
        for batch in batches:
            occurrences = _unpack(batch["block"], _SIGHTING)
            records, is_merged = _combine_counts(occurrences)
            yield _pack(records, 2 * assign_buckets(occurrences) + is_merged)

    def aggregate_counts(batches):
        for results in (
            _aggregate_combined_buckets(batches)
            if needs_sort
            else _aggregate_raw_buckets(batches)
        ):
            yield _pack(results, results["return_to"] % num_partitions)

    def split_by_return_bucket(batches):
        for batch in batches:
            results = _unpack(batch["block"], _ANSWER)
            yield _pack(results, results["return_to"])

    def summarize_buckets(batches):
        for results in _iter_buckets(batches, _ANSWER):
            yield from summarize(_propagate_totals_within_batches(results))

    def shuffle_blocks(blocks, repack):
        shuffled = blocks.repartitionById(num_partitions, "bucket")
        return (
            shuffled.mapInArrow(repack, _BLOCKS).sortWithinPartitions("bucket")
            if needs_sort
            else shuffled
        )

    # Sort so that a retried task produces the same batches.
    occurrence_blocks = map_texts(
        texts.sortWithinPartitions("doc_id"), emit_occurrences, _BLOCKS
    )
    result_blocks = shuffle_blocks(
        occurrence_blocks, combine_partial_counts
    ).mapInArrow(aggregate_counts, _BLOCKS)
    return shuffle_blocks(result_blocks, split_by_return_bucket).mapInArrow(
        summarize_buckets, schema
    )


def _build_occurrences(
    doc_ids: np.ndarray, ngrams: NGrams, num_buckets: int
) -> np.ndarray:
    """Build occurrence records, with each n-gram's batch count on its first and 0 on the rest."""
    records = np.zeros(len(ngrams.fingerprints), _SIGHTING)
    records["gram"], records["tag"] = ngrams.fingerprints, ngrams.tags
    records["doc_id"] = doc_ids[ngrams.owners]
    records["return_to"] = (
        combine_hashes([doc_ids[:1].view(np.uint64)])[0] % num_buckets
    )
    order = np.argsort(ngrams.fingerprints)
    starts, lengths = find_runs(ngrams.fingerprints[order])
    records["count"][np.minimum.reduceat(order, starts)] = lengths
    return records


def _combine_counts(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each n-gram's partial counts into its record with the lowest ``doc_id``.

    Returns the records and a mask of those whose count was merged into another record.
    """
    records = np.zeros(len(occurrences), _ANSWER)
    records[list(_SIGHTING.names)] = occurrences
    counted_idx = np.flatnonzero(occurrences["count"])
    counted_idx = counted_idx[
        np.lexsort(
            (occurrences["doc_id"][counted_idx], occurrences["gram"][counted_idx])
        )
    ]
    starts, _ = find_runs(occurrences["gram"][counted_idx])
    totals = np.add.reduceat(records["count"][counted_idx], starts)
    records["count"] = 0
    records["count"][counted_idx[starts]] = totals
    return records, records["count"] < occurrences["count"]


def _aggregate_raw_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return map(_compute_ngram_totals, _iter_buckets(batches, _SIGHTING))


def _aggregate_combined_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Compute totals for sorted buckets whose partial counts were already combined.

    Each even key holds a bucket. The following odd key holds that bucket's records whose counts
    were merged into another record; these are streamed.
    """
    for key, blocks in _blocks_by_key(batches):
        if key % 2 == 0:
            results = _compute_ngram_totals(_unpack(blocks, _ANSWER))
            resolved = results[results["count"] > 0]
            yield results
        else:
            while len(pending := _unpack(blocks, _ANSWER, STREAMED_BYTES)):
                yield _propagate_totals_within_batches(
                    np.concatenate([pending, resolved])
                )[: len(pending)]


def _compute_ngram_totals(occurrences: np.ndarray) -> np.ndarray:
    """Compute totals for counted occurrences of repeated n-grams; pass zero-count ones through."""
    counted_idx = np.flatnonzero(occurrences["count"])
    counted_idx = counted_idx[np.argsort(occurrences["gram"][counted_idx])]
    starts, lengths = find_runs(occurrences["gram"][counted_idx])
    totals = np.add.reduceat(occurrences["count"][counted_idx], starts, dtype=np.int64)
    repeated_idx = counted_idx[np.repeat(totals > 1, lengths)]
    lengths = lengths[totals > 1]
    repeated_idx = repeated_idx[
        np.lexsort(
            (occurrences["doc_id"][repeated_idx], occurrences["gram"][repeated_idx])
        )
    ]
    first_idx = np.repeat(repeated_idx[lengths_to_offsets(lengths)[:-1]], lengths)

    # Preserve the input order, grouped by document, because it compresses best.
    output_mask = occurrences["count"] == 0
    output_mask[repeated_idx] = True
    results = np.zeros(np.count_nonzero(output_mask), _ANSWER)
    for field in ("gram", "doc_id", "tag", "return_to"):
        results[field] = occurrences[field][output_mask]
    resolved_idx = np.cumsum(output_mask)[repeated_idx] - 1
    results["count"][resolved_idx] = np.repeat(totals[totals > 1], lengths)
    results["first_doc_id"][resolved_idx] = occurrences["doc_id"][first_idx]
    results["first_tag"][resolved_idx] = occurrences["tag"][first_idx]
    return results


def _propagate_totals_within_batches(results: np.ndarray) -> np.ndarray:
    """Copy each n-gram's total and first occurrence to its zero-count records, in place."""
    resolved_idx = np.flatnonzero(results["count"])
    pending_idx = np.flatnonzero(results["count"] == 0)
    resolved_idx = resolved_idx[np.argsort(results["gram"][resolved_idx])]
    source_idx = resolved_idx[
        np.searchsorted(results["gram"][resolved_idx], results["gram"][pending_idx])
    ]
    for field in ("count", "first_doc_id", "first_tag"):
        results[field][pending_idx] = results[field][source_idx]
    return results


def _pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one block per bucket, byte-transposed for shuffle compression."""
    keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    buckets, order = keys >> 32, keys & 0xFFFFFFFF
    rows = records.take(order).view(np.uint8).reshape(len(records), records.itemsize)
    starts, lengths = find_runs(buckets)
    blocks = [
        rows[start : start + length].T.tobytes()
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[starts], pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _unpack(
    blocks: Iterable[pa.BinaryScalar], dtype: np.dtype, target_bytes: float = inf
) -> np.ndarray:
    """Deserialize blocks into records until ``target_bytes`` is reached; leave the rest unread."""
    buffer = bytearray()
    for block in blocks:
        byte_planes = np.frombuffer(block.as_buffer(), np.uint8).reshape(
            dtype.itemsize, -1
        )
        buffer += byte_planes.T.tobytes()
        if len(buffer) >= target_bytes:
            break
    return np.frombuffer(buffer, dtype)


def _iter_buckets(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    return (_unpack(blocks, dtype) for _, blocks in _blocks_by_key(batches))


def _blocks_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["block"])
    )
    for key, group in groupby(rows, itemgetter(0)):
        yield key, map(itemgetter(1), group)
