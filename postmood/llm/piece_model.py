"""Reader for the vocabulary and settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """Piece texts, scores and types, indexed by token id. Higher-scoring pieces merge first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool
    unknown_surface: str


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback, rejecting settings that would encode incorrectly."""
    fields = list(_parse_fields(Path(path).read_bytes()))
    entries = [
        dict(_parse_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer_spec, normalizer_spec = (
        dict(_parse_fields(dict(fields).get(n, b""))) for n in (_TRAINER, _NORMALIZER)
    )
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    unsupported = {
        "is not of the merge type": trainer_spec.get(_MODEL_TYPE) != _BPE,
        "has no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer_spec.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normalizer_spec.get(_CHARACTER_MAP),
        "removes extra spaces": normalizer_spec.get(_SQUEEZE_SPACES, True),
        "does not escape spaces": not normalizer_spec.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(kinds),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Cannot use {path}: the model {' and '.join(reasons)}.")
    return PieceModel(
        pieces=tuple(entry[_TEXT].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        kinds=kinds,
        dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            if wire_type == 2:
                size, position = _read_varint(message, position)
            else:
                size = 8 if wire_type == 1 else 4
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
