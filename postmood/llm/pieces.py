"""SentencePiece backtracking encoder and decoder.

BPE merging by score produces the unique sequence of pieces in which every adjacent pair is
*compatible*: re-encoding the pair's characters yields the same two pieces. The encoder searches for
that sequence directly. At each position it tries pieces from longest to shortest. If none is
compatible, it backtracks and marks the position as failed so that it is never retried.
"""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.batches import split_by_text_size, lengths_to_offsets, utf8_bytes
from postmood.llm.documents import select_id_and_text, map_texts
from postmood.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

SPACE = "▁"
WORD_CACHE_SIZE = 400_000
PAIR_CACHE_SIZE = 200_000
_MAX_CACHED_WORD_LENGTH = 64
_DECODE_BATCH_SIZE = 256
_WORD = re.compile(" +[^ ]*|[^ ]+")
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``ids``, without BOS or EOS tokens.

    If ``decode`` is set, the ids are also decoded into a ``decoded`` column. Null or empty text
    yields no ids. Rows are processed independently with no shuffle, so duplicate rows and null
    document ids are preserved. Runtime is linear in the text length.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_partition(batches):
        for batch, ids in encoder.encode_batches(split_by_text_size(batches)):
            decoded = {"decoded": decoder.decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return map_texts(select_id_and_text(docs), encode_partition, schema)


def decode_documents(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Nulls decode to the empty string."""
    decoder = Decoder(model)

    def decode_partition(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                doc_ids, ids = batch.slice(start, _DECODE_BATCH_SIZE).columns
                yield pa.record_batch({"doc_id": doc_ids, "text": decoder.decode(ids)})

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    ids_df = encoded_docs.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return ids_df.mapInArrow(decode_partition, "doc_id long, text string")


class Encoder:
    """Encodes text as token ids, with byte fallback for out-of-vocabulary characters.

    Pieces and texts use plain spaces instead of ``SPACE``, which keeps most strings compact.
    """

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        normal_ids = {
            piece.replace(SPACE, " "): i
            for i, (piece, kind) in entries
            if kind == NORMAL
        }
        self._ids = {piece: _pack_id(i) for piece, i in normal_ids.items()}
        self._bytes = {
            _parse_byte_piece(piece): _pack_id(i)
            for i, (piece, kind) in entries
            if kind == BYTE
        }
        self._scores = {piece: model.scores[i] for piece, i in normal_ids.items()}
        self._prefix = " " if model.dummy_prefix else ""
        # Words can be encoded and cached independently unless a piece spans a word boundary.
        self._by_word = not any(" " in piece.lstrip(" ") for piece in self._ids)

        reachable = {piece for piece in self._ids if self._merge(piece) == [piece]}
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in reachable:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            if len(piece) > 1:
                prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
                self._next_shorter[piece] = next(
                    (p for p in prefixes if p in reachable), piece[0]
                )
        self._matcher.make_automaton()

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield each batch with the token ids of its ``text`` column."""
        compatibility_cache = _Memo(self._compatible, PAIR_CACHE_SIZE)

        def encode_word(word: str) -> bytes:
            pieces = self._search(word, compatibility_cache)
            return b"".join(
                [self._ids.get(piece) or self._fall_back(piece) for piece in pieces]
            )

        encode_cached = _Memo(encode_word, WORD_CACHE_SIZE).__getitem__
        for batch in batches:
            texts = batch["text"].to_pylist()
            packed_ids = [
                b"".join(map(encode_cached, self._words(text))) for text in texts
            ]
            offsets = lengths_to_offsets([len(ids) // 4 for ids in packed_ids]).astype(
                np.int32
            )
            ids = np.frombuffer(b"".join(packed_ids), np.int32)
            yield batch, pa.ListArray.from_arrays(offsets, ids)

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        normalized = self._prefix + text.replace(SPACE, " ")
        return _WORD.findall(normalized) if self._by_word else [normalized]

    def _search(self, word: str, compatibility_cache: "_Memo") -> list[str]:
        longest_matches = list(word)
        for last_index, (offset, piece) in self._matcher.iter(word):
            longest_matches[last_index - offset] = piece
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces = []
        position = 0
        piece = longest_matches[0]
        while True:
            end = position + len(piece)
            end_failed = failed_bitset[end >> 3] >> (end & 7) & 1
            if not end_failed and (
                not pieces or compatibility_cache[f"{pieces[-1]}{SPACE}{piece}"]
            ):
                pieces.append(piece)
                if end == len(word):
                    return pieces
                position, piece = end, longest_matches[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def _compatible(self, pair: str) -> bool:
        left, right = pair.split(SPACE)
        return self._merge(left + right) == [left, right]

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def _fall_back(self, character: str) -> bytes:
        return b"".join([self._bytes[byte] for byte in character.encode()])


class _Memo(dict):
    """Memoizes a function for short string keys. The cache is cleared when it reaches capacity."""

    def __init__(self, function: Callable[[str], object], capacity: int):
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: str) -> object:
        result = self._function(key)
        if len(self) >= self._capacity:
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = result
        return result


class Decoder:
    """Decodes token ids, skipping control tokens and replacing each invalid byte with U+FFFD."""

    def __init__(self, model: PieceModel):
        inner_surfaces, leading_surfaces = [], []
        for piece, kind in zip(model.pieces, model.kinds):
            if kind == NORMAL:
                surface = piece.replace(SPACE, " ").encode()
            elif kind == BYTE:
                surface = bytes([_parse_byte_piece(piece)])
            else:
                surface = model.unknown_surface.encode() if kind == UNKNOWN else b""
            inner_surfaces.append(surface)
            has_dummy_prefix = kind == NORMAL and model.dummy_prefix
            leading_surfaces.append(
                surface.removeprefix(b" ") if has_dummy_prefix else surface
            )
        self._visible = np.array([bool(surface) for surface in inner_surfaces])
        self._surfaces = pa.array(inner_surfaces + leading_surfaces, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        row_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        surface_ids = ids.flatten().to_numpy().copy()
        if ((surface_ids < 0) | (surface_ids >= len(self._visible))).any():
            raise ValueError("An id is outside the model's vocabulary.")
        visible_positions = np.append(
            np.flatnonzero(self._visible[surface_ids]), len(surface_ids)
        )
        first_visible = visible_positions[
            np.searchsorted(visible_positions, row_offsets[:-1])
        ]
        surface_ids[first_visible[first_visible < row_offsets[1:]]] += len(
            self._visible
        )
        data, byte_offsets = utf8_bytes(self._surfaces.take(surface_ids))
        texts = (
            data[start:stop].tobytes()
            for start, stop in pairwise(byte_offsets[row_offsets])
        )
        return pa.array([_decode_utf8(encoded) for encoded in texts], pa.string())


def _decode_utf8(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", encoded.decode(errors="surrogateescape"))


def _parse_byte_piece(piece: str) -> int:
    """Parse the byte value of a piece such as ``<0x0A>``."""
    return int(piece.strip("<>"), 16)


def _pack_id(piece_id: int) -> bytes:
    return array("i", [piece_id]).tobytes()
