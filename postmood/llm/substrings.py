"""Deduplicate passages across documents using de Bruijn graph compaction.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. A
repeated edge is identified by its *source coordinates*, the document and position where it first
occurs. Consecutive edges and nodes in a source therefore have consecutive coordinates.

1. A *walk* is a run of edges that a later document shares with a source, in source order.
2. The graph branches at nodes where a walk enters or exits a source. The nonbranching paths
   between them are compacted into *unitigs*, which are joined to the source texts and hashed.
   However often a source is duplicated, it has no more unitigs than words and is read once.
3. A second join maps each walk to its unitigs. A unitig's words are removed from a document only
   if their digest matches the source digest, so a fingerprint collision removes nothing.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postmood.llm.batches import (
    Words,
    split_by_text_size,
    segment_positions,
    find_runs,
    window_hashes,
)
from postmood.llm.documents import select_id_and_text, map_texts, deduplicate_by_id
from postmood.llm.shared_grams import NGrams, map_shared_ngrams
from postmood.llm.staging import keep, prepare_aggregate_for_skew_join

# Paths are also split at multiples of this many source positions, to bound row size in the joins.
SECTION_EDGES = 256

_WALKS = "doc_id long, shift int, source_id long, section int, start int, stop int"
_SPELLED = pa.schema(
    {
        "source_id": pa.int64(),
        "section": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "digest": pa.binary(),
    }
)
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        "text": pa.string(),
    }
)


def remove_repeated_passages(docs: DataFrame, k: int = 13) -> DataFrame:
    """Remove every word in a ``k``-word window that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. For each row, returns
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans (zero-based, stop exclusive),
    and ``text`` with the remaining words joined by single spaces.

    Null text is treated as empty. Texts shorter than ``k`` words, repeats within one document and
    rows with a null id have nothing removed. Rows sharing an id count as one document and are not
    deduplicated against each other; if their texts differ, the greatest is used for matching.
    """
    if k < 1:
        raise ValueError("A window needs at least one word.")
    rows = select_id_and_text(docs)
    texts = deduplicate_by_id(rows)
    walks = keep(
        map_shared_ngrams(texts, partial(_build_edges, k=k), _build_walks, _WALKS),
        "walks",
    )
    candidates = _unitigs_by_document(
        walks, _add_source_digests(build_unitigs(walks), texts, k)
    )
    # Rows with a null id bypass the join, which would shuffle them all to one task.
    keyed_rows = rows.where(F.col("doc_id").isNotNull()).join(
        candidates, "doc_id", "left"
    )
    null_id_rows = rows.where(F.col("doc_id").isNull())
    all_rows = keyed_rows.unionByName(null_id_rows, allowMissingColumns=True)
    return map_texts(
        all_rows, partial(_verify_and_cut, k=k), from_arrow_schema(_RESULT)
    )


def build_unitigs(walks: DataFrame) -> DataFrame:
    """Return the paths between consecutive branch nodes that at least one walk covers."""
    start_event = F.struct(F.col("start").alias("node"), F.lit(1).alias("change"))
    stop_event = F.struct(F.col("stop").alias("node"), F.lit(-1).alias("change"))
    branch_nodes = (
        walks.select("source_id", "section", F.inline(F.array(start_event, stop_event)))
        .groupBy("source_id", "section", "node")
        .agg(F.sum("change").alias("change"))
    )
    section_window = Window.partitionBy("source_id", "section").orderBy("node")
    return branch_nodes.select(
        "source_id",
        "section",
        F.col("node").alias("start"),
        F.lead("node").over(section_window).alias("stop"),
        F.sum("change").over(section_window).alias("n_walks"),
    ).where("n_walks > 0")


def _build_edges(texts: pa.Array, k: int) -> NGrams:
    words = Words.of(texts)
    starts = words.window_starts(k)
    positions = segment_positions(np.maximum(words.lengths - k + 1, 0))
    return NGrams(
        window_hashes(words.hashes(), k)[starts], words.owners()[starts], positions
    )


def _build_walks(edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    edges = edges[edges["first_doc_id"] < edges["doc_id"]]
    edges = edges.take(np.lexsort((edges["tag"], edges["doc_id"])))
    shift = edges["tag"] - edges["first_tag"]
    section = edges["first_tag"] // SECTION_EDGES
    gaps = edges["tag"] - np.arange(len(edges))
    starts, lengths = find_runs(
        edges["doc_id"], gaps, edges["first_doc_id"], shift, section
    )
    yield pa.record_batch(
        {
            "doc_id": edges["doc_id"][starts],
            "shift": shift[starts],
            "source_id": edges["first_doc_id"][starts],
            "section": section[starts],
            "start": edges["first_tag"][starts],
            "stop": edges["first_tag"][starts] + lengths.astype(np.int32),
        }
    )


def _add_source_digests(unitigs: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Add the digest of each unitig's words in its source document."""

    def compute_digests(batches):
        for batch in split_by_text_size(batches):
            hashed_unitigs = [
                path
                | {
                    "source_id": source_id,
                    "digest": _digest(words[path["start"] : path["stop"] + k - 1]),
                }
                for source_id, words, paths in _iter_rows(batch)
                for path in paths
            ]
            yield pa.RecordBatch.from_pylist(hashed_unitigs, _SPELLED)

    paths_by_source = unitigs.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_list(F.struct("section", "start", "stop")).alias("paths")
    )
    sources = texts.join(paths_by_source.hint("shuffle_hash"), "doc_id")
    return map_texts(sources, compute_digests, from_arrow_schema(_SPELLED))


def _unitigs_by_document(walks: DataFrame, unitigs: DataFrame) -> DataFrame:
    """Collect each document's unitigs, converting source positions to document positions."""
    sections = unitigs.groupBy("source_id", "section").agg(
        F.collect_list(F.struct("start", "stop", "digest")).alias("unitigs")
    )
    covered_unitigs = F.filter(
        "unitigs", lambda u: (u.start >= F.col("start")) & (u.stop <= F.col("stop"))
    )
    shifted_unitigs = F.transform(
        covered_unitigs,
        lambda u: F.struct(
            (u.start + F.col("shift")).alias("start"),
            (u.stop + F.col("shift")).alias("stop"),
            u.digest.alias("digest"),
        ),
    )
    return (
        walks.join(prepare_aggregate_for_skew_join(sections), ["source_id", "section"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.flatten(F.collect_list(shifted_unitigs))).alias("paths"))
        .hint("shuffle_hash")
    )


def _verify_and_cut(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        results = []
        for doc_id, words, paths in _iter_rows(batch):
            spans = _verified_spans(words, paths or [], k)
            bounds = [0, *chain.from_iterable(spans), len(words)]
            retained_segments = [
                words[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            results.append(
                {
                    "doc_id": doc_id,
                    "n_words": len(words),
                    "n_removed": len(words) - sum(map(len, retained_segments)),
                    "removed": spans,
                    "text": b" ".join(
                        b" ".join(segment) for segment in retained_segments if segment
                    ),
                }
            )
        yield pa.RecordBatch.from_pylist(results, _RESULT)


def _verified_spans(
    words: list[bytes], paths: list[dict], k: int
) -> list[tuple[int, int]]:
    """Merge the word spans of paths that match their source digest. ``paths`` must be sorted."""
    spans = []
    for path in paths:
        start, stop = path["start"], path["stop"] + k - 1
        if _digest(words[start:stop]) == path["digest"]:
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, stop))
    return spans


def _iter_rows(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int | None, list[bytes], list[dict] | None]]:
    words = map(bytes.split, batch["text"].cast(pa.large_binary()).to_pylist())
    return zip(batch["doc_id"].to_pylist(), words, batch["paths"].to_pylist())


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))
