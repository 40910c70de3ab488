"""Prefix filtering with token combinations: similar sets are guaranteed to share a signature.

Tokens follow a global order, by frequency class and then by hash. A *group* is a hash range within
one class. Groups in the rarest class are indexed by single tokens, and groups in frequent classes
by k-token combinations, which unrelated sets rarely share. Two sets with no common combination
share at most k - 1 tokens per group, so each additional token guarantees one mismatch. The prefix
is extended until it guarantees more mismatches than the threshold allows.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016).
"""

from fractions import Fraction
from math import ceil

import numpy as np

from postmood.llm.batches import combine_hashes, segment_positions, find_runs

# Class c holds tokens with document frequency in (16^c, 16^(c + 1)] and uses combinations of c + 1.
CLASS_LIMITS = 16 ** np.arange(1, 16)
MAX_COMBINED = 3


def signatures(
    tokens: np.ndarray, frequencies: np.ndarray, set_size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and the maximum candidate set size each one needs to match.

    The set has ``set_size`` tokens. ``tokens`` and ``frequencies`` cover only those that also occur
    in other sets; the rest sort first and count as mismatches against every candidate.
    """
    min_candidate_size = ceil(threshold * set_size)
    max_mismatches = len(tokens) - min_candidate_size
    frequency_classes = np.searchsorted(CLASS_LIMITS, frequencies)
    order = np.lexsort((tokens, frequency_classes))
    tokens = tokens[order]
    frequency_classes = frequency_classes[order]
    combination_sizes = np.minimum(frequency_classes + 1, MAX_COMBINED)

    chunks = []
    # Each hash range holds a few tokens. A pair of sets uses the ranges sized for the smaller set.
    for level in range(min_candidate_size.bit_length(), set_size.bit_length() + 1):
        hash_ranges = tokens >> np.uint64(min(66 - level, 63))
        ranks = segment_positions(find_runs(frequency_classes, hash_ranges)[1])
        chunks += _prefix(tokens, ranks, combination_sizes, max_mismatches)
        # Sets too small to guarantee enough mismatches fall back to single-token signatures.
        # Combinations can only miss a pair when both sets are this small.
        if np.count_nonzero(ranks >= combination_sizes - 1) <= max_mismatches:
            chunks += _prefix(
                tokens, ranks, np.ones_like(combination_sizes), max_mismatches
            )

    keys, mismatches = (np.concatenate(column) for column in zip(*chunks))
    order = np.lexsort((mismatches, keys))
    unique_indices = order[find_runs(keys[order])[0]]
    overlap = len(tokens) - mismatches[unique_indices]
    return (
        keys[unique_indices],
        overlap + overlap * threshold.denominator // threshold.numerator - set_size,
    )


def _prefix(
    tokens: np.ndarray,
    ranks: np.ndarray,
    combination_sizes: np.ndarray,
    max_mismatches: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each prefix combination's hash and the mismatches guaranteed before its last token."""
    end_positions = np.flatnonzero(ranks >= combination_sizes - 1)[
        : max(max_mismatches + 1, 0)
    ]
    chunks = []
    for k in range(1, MAX_COMBINED + 1):
        mismatches = np.flatnonzero(combination_sizes[end_positions] == k)
        members = [end_positions[mismatches]]
        for _ in range(k - 1):
            n_preceding = ranks[members[-1]]
            mismatches, *members = (
                np.repeat(column, n_preceding) for column in (mismatches, *members)
            )
            members.append(members[-1] - 1 - segment_positions(n_preceding))
        chunks.append(
            (combine_hashes(tokens[member] for member in members), mismatches)
        )
    return chunks
