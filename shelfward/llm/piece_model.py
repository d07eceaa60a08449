"""Parser for the parts of a SentencePiece model file needed for encoding and decoding."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

SPACE_MARK = "▁"

# Piece types, model types and field numbers from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with its model type and its character and whitespace normalization settings."""

    pieces: tuple[Piece, ...]
    model_type: int
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model with byte fallback.

        Raises ``ValueError`` if the model uses unsupported features, rather than risk encoding text incorrectly.
        """
        model_fields = list(_fields(content))

        def parse_spec(field_number: int) -> dict:
            return dict(
                _fields(
                    b"".join(
                        value for field, value in model_fields if field == field_number
                    )
                )
            )

        trainer = parse_spec(_TRAINER)
        normalizer = parse_spec(_NORMALISER)
        pieces = tuple(
            Piece(
                piece[_TEXT].decode(),
                *struct.unpack("<f", piece.get(_SCORE, bytes(4))),
                piece.get(_KIND, NORMAL),
            )
            for piece in (
                dict(_fields(value))
                for field, value in model_fields
                if field == _PIECES
            )
        )
        unsupported = {
            "a type other than BPE or unigram": trainer.get(_MODEL_TYPE, UNIGRAM)
            not in (UNIGRAM, BPE),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rules that rewrite decoded text": parse_spec(_DENORMALISER).get(
                _CHARACTER_MAP
            ),
            "spaces unmarked or as suffixes": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "user-defined or unused pieces": {piece.kind for piece in pieces}
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "pieces that span words": any(
                re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece.text)
                for piece in pieces
            ),
        }
        if any(unsupported.values()):
            raise ValueError(
                f"the model has {', '.join(feature for feature, found in unsupported.items() if found)}"
            )
        return cls(
            pieces,
            trainer.get(_MODEL_TYPE, UNIGRAM),
            normalizer.get(_CHARACTER_MAP, b""),
            bool(normalizer.get(_DUMMY_PREFIX, 1)),
            bool(normalizer.get(_SQUEEZE_SPACES, 1)),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else (byte & 0x7F) | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
