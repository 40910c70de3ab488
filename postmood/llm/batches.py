"""Array views of the texts in an Arrow batch, for vectorised processing on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MEGABYTE = 1024 * 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of ``values``. True counts as 1."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def combine_hashes(hash_columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of 64-bit hashes into one order-dependent hash per row."""
    state = np.uint64(0)
    for hashes in hash_columns:
        state = state ^ hashes
        state *= _ODD_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        lengths = np.diff(lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()])
        encoded = (
            words if non_empty.all() else words.filter(non_empty)
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary entry, over the words of each text."""
        return segment_sums(values[self.codes], lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word n-gram that lies within a single text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return np.repeat(
            lengths_to_offsets(self.lengths)[:-1], counts
        ) + segment_positions(counts)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, ignoring text boundaries."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    return combine_hashes(
        word_hashes[shift : shift + num_windows] for shift in range(width)
    )
