"""Exact Jaccard similarity join over the word shingles of documents.

Shingle frequencies are counted across the corpus, identical shingle sets are deduplicated, and the
remaining sets are indexed by prefix signature (see ``prefixes``). Sets that share a signature fall
into the same bucket and become candidate pairs for verification.

A large cluster of near-duplicates also shares its signatures, so its pairs are never enumerated.
Each set is first compared with one of its bucket centres and then, while buckets remain dense, with
two sets from other components per round. Finally, all remaining cross-component pairs are checked,
so no edge that affects connectivity is missed. Most of these pairs are pruned with small bitmaps
before any set is shuffled, following Sandes et al., "Bitmap Filter" (2017).
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.batches import (
    Words,
    split_by_text_size,
    lengths_to_offsets,
    find_runs,
    window_hashes,
)
from postmood.llm.components import connected_components
from postmood.llm.documents import select_id_and_text, map_texts, deduplicate_by_id
from postmood.llm.prefixes import signatures
from postmood.llm.shared_grams import NGrams, map_shared_ngrams
from postmood.llm.staging import (
    Workspace,
    broadcast_if_small,
    keep,
    prepare_aggregate_for_skew_join,
    workspace,
)

# Buckets with more sets than this are split into tiles to spread the comparisons across tasks.
TILE_SETS = 2048
# Each sampling round splits every bucket into random cells of roughly this many sets.
CELL_SETS = 8
BITMAP_WORDS = 16
_BYTES_PER_ID_ROW = 32


def similarity_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= ``threshold``.

    Each text is lowercased (A-Z only), split on ASCII whitespace and represented by its distinct
    ``width``-word shingles, which are compared as 64-bit hashes. A shorter text forms one shingle.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

    Null or blank texts have an empty set and match nothing. Rows with a null id get a null
    component. Rows with the same id are deduplicated, keeping the maximum text value.
    """
    texts = select_id_and_text(docs)
    with workspace(docs.sparkSession, "jaccard") as staging:
        index = _Index(deduplicate_by_id(texts), width, threshold, staging)
        roots = _find_components(index, staging)
        components = index.members.join(
            _broadcast_ids_if_small(roots.toDF("set_id", "root")), "set_id", "left"
        ).select(
            "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("component_id")
        )
        null_id_docs = _summarize_shingle_sets(
            texts.filter(F.col("doc_id").isNull()), width
        ).drop("digest")
        return keep(
            components.unionByName(null_id_docs, allowMissingColumns=True), "components"
        )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the document-to-set mapping.

    The pairs have columns ``a``, ``b`` and ``similarity``, with ``a`` < ``b``. The mapping has
    ``doc_id``, ``n_shingles`` and ``set_id``, the lowest document id with that set. Rows with a
    null id are excluded. The number of pairs can be quadratic in the size of a near-duplicate
    cluster, so prefer ``similarity_components`` when only the clusters are needed.
    """
    with workspace(docs.sparkSession, "jaccard") as staging:
        index = _Index(
            deduplicate_by_id(select_id_and_text(docs)), width, threshold, staging
        )
        empty_roots = docs.sparkSession.range(0).selectExpr("id AS node", "id AS root")
        similar_pairs = index.verified(index.all_pairs(index.open_buckets(empty_roots)))
        return keep(similar_pairs, "links"), keep(index.members, "members")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping rows with the lowest id in their component or a null id."""
    components = similarity_components(docs, width, threshold)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    return docs.join(
        _broadcast_ids_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _find_components(index: "_Index", staging: Workspace) -> DataFrame:
    """Return the components of the indexed sets in the ``connected_components`` output format."""

    def verify_edges(pairs: DataFrame) -> DataFrame:
        return index.verified(pairs).select("a", "b")

    roots = connected_components(verify_edges(index.central_pairs()), staging)
    previous_estimate = inf
    for seed in count():
        buckets = index.open_buckets(roots)
        sample = staging.store(index.trial_partners(buckets, seed))
        estimated_pairs = sample.agg(F.sum("stands_for")).first()[0] or 0
        # Sampling only speeds up the final exhaustive pass, so stop once that pass is small
        # or no longer shrinking enough.
        if (
            estimated_pairs <= buckets.count()
            or estimated_pairs > 0.75 * previous_estimate
        ):
            return connected_components(
                verify_edges(index.all_pairs(buckets)).union(roots), staging
            )
        sampled_pairs = sample.select("a", F.explode("partners").alias("b"))
        roots = connected_components(verify_edges(sampled_pairs).union(roots), staging)
        previous_estimate = estimated_pairs


class _Index:
    """Inverted index of distinct shingle sets, keyed by signatures shared by at least two sets."""

    def __init__(
        self, texts: DataFrame, width: int, threshold: float, staging: Workspace
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1."
            )
        self._space = staging
        self._threshold = Fraction(threshold).limit_denominator(10**6)

        summaries = staging.store(_summarize_shingle_sets(texts, width))
        has_shingles = F.col("n_shingles") > 0
        set_ids = (
            summaries.filter(has_shingles)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"))
        )
        self.members = staging.store(
            summaries.join(
                prepare_aggregate_for_skew_join(set_ids), "digest", "left"
            ).select(
                "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")
            )
        )
        prefixes = map_shared_ngrams(
            texts,
            partial(_tagged_shingles, width=width),
            partial(_prefix_signatures, threshold=self._threshold),
            "doc_id long, size long, signature array<long>, largest_partner array<long>",
        )
        duplicate_ids = self.members.filter("doc_id != set_id").select("doc_id")
        postings = staging.store(
            prefixes.join(_broadcast_ids_if_small(duplicate_ids), "doc_id", "left_anti")
        ).select(
            "doc_id", "size", F.inline(F.arrays_zip("signature", "largest_partner"))
        )
        self._postings = staging.store(self._in_shared_buckets(postings))
        indexed_ids = staging.store(self._postings.select("doc_id").distinct())
        self._sets = staging.store(
            _sets(
                texts.join(_broadcast_ids_if_small(indexed_ids), "doc_id", "left_semi"),
                width,
            )
        )

    @staticmethod
    def _in_shared_buckets(postings: DataFrame) -> DataFrame:
        """Keep postings that could have a match in their bucket, and attach the bucket centre.

        The centre is the set with the fewest rare tokens, e.g. the original of edited copies.
        """
        partner_size_ratio = F.col("largest_partner") / F.col("size")
        bucket_stats = postings.groupBy("signature").agg(
            F.count("*").alias("n_sets"),
            F.min("size").alias("min_size"),
            F.max("largest_partner").alias("max_partner"),
            F.min(F.struct((-partner_size_ratio).alias("rank"), "doc_id")).alias(
                "centre"
            ),
        )
        return (
            postings.join(
                prepare_aggregate_for_skew_join(bucket_stats.filter("n_sets > 1")),
                "signature",
            )
            .filter("largest_partner >= min_size AND size <= max_partner")
            .drop("min_size", "max_partner")
        )

    def central_pairs(self) -> DataFrame:
        """Pair each set with the top-ranked centre among its buckets, excluding itself."""
        return (
            self._postings.filter("doc_id != centre.doc_id")
            .groupBy(F.col("doc_id").alias("a"))
            .agg(F.min("centre")["doc_id"].alias("b"))
        )

    def open_buckets(self, roots: DataFrame) -> DataFrame:
        """Return the postings of buckets that span multiple components, joined with their bitmaps.

        Every cross-component pair has at least one set outside the centre's component, so only
        those sets are flagged as ``probes``.
        """
        postings = self._postings.withColumn("centre", F.col("centre.doc_id"))
        for node_col, component_col in (
            ("doc_id", "component"),
            ("centre", "central_component"),
        ):
            postings = postings.join(
                _broadcast_ids_if_small(roots.toDF(node_col, component_col)),
                node_col,
                "left",
            )
            postings = postings.withColumn(
                component_col, F.coalesce(component_col, node_col)
            )
        postings = postings.withColumn(
            "probes", F.expr("component != central_component")
        )
        probe_signatures = prepare_aggregate_for_skew_join(
            postings.filter("probes").select("signature").distinct()
        )
        return self._space.store(
            postings.join(probe_signatures, "signature", "left_semi")
            .join(self._sets.select("doc_id", "bitmap"), "doc_id")
            .drop("centre", "central_component")
        )

    def trial_partners(self, buckets: DataFrame, seed: int) -> DataFrame:
        """For each probe set ``a``, pick the nearest candidate and a random one from its cells.

        ``stands_for`` estimates the set's candidate count across its full buckets.
        """
        cells = buckets.withColumn(
            "n_cells", F.ceil(F.col("n_sets") / CELL_SETS)
        ).withColumn(
            "tile",
            F.pmod(F.xxhash64(F.lit(seed), "signature", "doc_id"), F.col("n_cells")),
        )
        sort_keys = _hamming_distance(), F.xxhash64(F.lit(seed), "x.doc_id", "y.doc_id")
        partners = [
            F.min(F.struct(sort_key, "y.doc_id"))["doc_id"] for sort_key in sort_keys
        ]
        return (
            self._plausible(cells.filter("probes"), cells)
            .groupBy(F.col("x.doc_id").alias("a"))
            .agg(
                F.array_distinct(F.array(*partners)).alias("partners"),
                F.sum(F.col("x.n_cells").cast("double")).alias("stands_for"),
            )
        )

    def all_pairs(self, buckets: DataFrame) -> DataFrame:
        """Return all distinct cross-component candidate pairs in ``buckets``."""
        n_tiles = F.ceil(F.col("n_sets") / TILE_SETS)
        tile_ids = F.explode(F.sequence(F.lit(0), n_tiles - 1))
        return (
            self._plausible(
                buckets.filter("probes").withColumn("tile", tile_ids),
                buckets.withColumn("tile", F.pmod(F.xxhash64("doc_id"), n_tiles)),
            )
            .filter("x.doc_id < y.doc_id OR NOT y.probes")
            .selectExpr(
                "least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b"
            )
            .distinct()
        )

    def _plausible(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the cross-component pairs in each tile that pass the size and bitmap filters."""
        numerator, denominator = self._threshold.as_integer_ratio()
        total_size = F.col("x.size") + F.col("y.size")
        return (
            probes.alias("x")
            .join(candidates.alias("y"), ["signature", "tile"])
            .filter("x.component != y.component")
            .filter("x.size <= y.largest_partner AND y.size <= x.largest_partner")
            .filter(
                _hamming_distance() * (denominator + numerator)
                <= total_size * (denominator - numerator)
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact Jaccard ``similarity``."""
        for side in ("a", "b"):
            pairs = pairs.join(
                self._sets.drop("bitmap").toDF(side, f"set_{side}"), side
            )
        overlap = F.size(F.array_intersect("set_a", "set_b")).cast("long")
        union_size = F.size("set_a").cast("long") + F.size("set_b") - overlap
        return pairs.filter(self._reaches(overlap)).select(
            "a", "b", (overlap / union_size).alias("similarity")
        )

    def _reaches(self, overlap: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (F.size("set_a").cast("long") + F.size("set_b")) * numerator
        )


def _hamming_distance() -> Column:
    bit_counts = (
        f"bit_count(x.bitmap[{n}] ^ y.bitmap[{n}])" for n in range(BITMAP_WORDS)
    )
    return F.expr(" + ".join(bit_counts)).cast("long")


def _broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    return broadcast_if_small(ids, _BYTES_PER_ID_ROW)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts, lower=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, stop in pairwise(lengths_to_offsets(words.lengths).tolist()):
        if stop - start >= width:
            shingles = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(window_hashes(word_hashes[start:stop], max(stop - start, 1)))
    return sets


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def summarize_partition(batches):
        for batch in split_by_text_size(batches):
            sets = _shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                }
            )

    return map_texts(
        texts, summarize_partition, "doc_id long, n_shingles long, digest binary"
    )


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def build_sets(batches: Iterable[pa.RecordBatch]):
        for batch in split_by_text_size(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in _shingle_sets(batch["text"], width)
            ]
            columns = {
                "shingles": _to_int64_list_array(sets),
                "bitmap": _to_int64_list_array([*map(_bitmap, sets)]),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    return map_texts(
        texts, build_sets, "doc_id long, shingles array<long>, bitmap array<long>"
    )


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    flip_counts = np.bincount(
        shingles % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def _tagged_shingles(texts: pa.Array, width: int) -> NGrams:
    """Return the shingles of each text, tagged with the size of their set."""
    sets = _shingle_sets(texts, width)
    sizes = [len(shingles) for shingles in sets]
    return NGrams(
        np.concatenate(sets),
        np.arange(len(sets)).repeat(sizes),
        np.repeat(sizes, sizes),
    )


def _prefix_signatures(
    shared_ngrams: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield prefix signatures for sets with enough shared shingles to possibly have a match."""
    shared_ngrams = shared_ngrams.take(np.argsort(shared_ngrams["doc_id"]))
    starts, lengths = find_runs(shared_ngrams["doc_id"])
    sizes = shared_ngrams["tag"][starts].astype(np.int64)
    can_match = lengths * threshold.denominator >= sizes * threshold.numerator
    starts, stops, sizes = (
        starts[can_match],
        (starts + lengths)[can_match],
        sizes[can_match],
    )
    set_signatures = [
        signatures(
            shared_ngrams["gram"][start:stop],
            shared_ngrams["count"][start:stop],
            size,
            threshold,
        )
        for start, stop, size in zip(starts, stops, sizes.tolist())
    ]
    yield pa.record_batch(
        {
            "doc_id": shared_ngrams["doc_id"][starts],
            "size": sizes,
            "signature": _to_int64_list_array(
                [keys.view(np.int64) for keys, _ in set_signatures]
            ),
            "largest_partner": _to_int64_list_array(
                [max_sizes for _, max_sizes in set_signatures]
            ),
        }
    )


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(arrays, pa.list_(pa.int64()))
