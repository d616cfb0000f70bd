"""Read the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

SPACE_MARKER = "▁"

# Piece type enum values, as defined by the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Field numbers of the SentencePiece protobuf messages.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer", 5: "denormalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "algorithm",
    24: "space_as_suffix",
    35: "byte_fallback",
    44: "unknown_text",
}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "leading_space",
    4: "squeeze_spaces",
    5: "mark_spaces",
}
_BPE_MODEL_TYPE = 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary indexed by piece ID, with ``SPACE_MARKER`` replaced by a plain space."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    leading_space: bool
    unknown_text: str


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and no input normalization. Raise ``ValueError`` for any other model."""
    fields = [
        (_MODEL_FIELDS.get(field_number), value)
        for field_number, value in _iter_fields(Path(path).read_bytes())
    ]
    pieces = [
        _parse_message(value, _PIECE_FIELDS)
        for name, value in fields
        if name == "piece"
    ]
    fields_by_name = dict(fields)
    trainer = _parse_message(fields_by_name.get("trainer", b""), _TRAINER_FIELDS)
    normalizer = _parse_message(
        fields_by_name.get("normalizer", b""), _NORMALIZER_FIELDS
    )
    denormalizer = _parse_message(
        fields_by_name.get("denormalizer", b""), _NORMALIZER_FIELDS
    )
    kinds = [piece.get("kind", NORMAL) for piece in pieces]
    unsupported_conditions = {
        "is not of the merge type": trainer.get("algorithm") != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get("byte_fallback"),
        "maps characters": normalizer.get("character_map")
        or denormalizer.get("character_map"),
        "squeezes spaces": normalizer.get("squeeze_spaces", True),
        "does not mark spaces before words": trainer.get("space_as_suffix")
        or not normalizer.get("mark_spaces", True),
        "has user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
    }
    errors = [reason for reason, applies in unsupported_conditions.items() if applies]
    if errors:
        raise ValueError(f"the model {path} is not supported: it {', '.join(errors)}")
    return PieceModel(
        [piece["text"].decode().replace(SPACE_MARKER, " ") for piece in pieces],
        [struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces],
        kinds,
        bool(normalizer.get("leading_space", True)),
        trainer.get("unknown_text", " ⁇ ".encode()).decode(),
    )


def _parse_message(data: bytes, field_names: dict[int, str]) -> dict[str, int | bytes]:
    return {
        field_names[number]: value
        for number, value in _iter_fields(data)
        if number in field_names
    }


def _iter_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(data):
        tag, position = _read_varint(data, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_WIDTHS:
            value = _FIXED_WIDTHS[wire_type]
        else:
            value, position = _read_varint(data, position)
        if wire_type:
            value, position = data[position : position + value], position + value
        yield field_number, value


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1
