"""The vocabulary and the options in a SentencePiece model file, which is a protocol buffer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tillbridge.settings import require

# The symbol SentencePiece uses to escape a space.
SPACE_MARK = "\u2581"

# Protobuf enum values for the piece types and the model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE = 2

# Protobuf field numbers, one line each for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5


@dataclass(frozen=True)
class SentencePieceModel:
    """Holds each id's text, score and type, whether a leading space is added, and the unknown id's decoded text."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    unknown_text: str


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def parse_model(model_bytes: bytes) -> SentencePieceModel:
    """Parse a BPE model with byte fallback and no input normalization. Raise an error for any other model."""
    try:
        fields = list(_fields(model_bytes))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
    except (LookupError, TypeError):
        raise ValueError("the file is no SentencePiece model") from None
    piece_types = [piece.get(_KIND, NORMAL) for piece in pieces]
    require(
        trainer.get(_MODEL_TYPE) == _BPE and trainer.get(_BYTE_FALLBACK),
        "the model is no BPE with byte fallback",
    )
    require(
        set(piece_types) <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "the model has user-defined or unused pieces",
    )
    normalizes_text = (
        normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZES_SPACES, 1)
    )
    require(not normalizes_text, "the model normalises its input")
    require(
        normalizer.get(_MARKS_SPACES, 1) and not trainer.get(_SPACE_AS_SUFFIX),
        "the model has unusual spaces",
    )
    return SentencePieceModel(
        pieces=[piece[_TEXT].decode() for piece in pieces],
        scores=[
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ],
        kinds=piece_types,
        adds_space=bool(normalizer.get(_ADDS_SPACE, 1)),
        unknown_text=trainer.get(_UNKNOWN_TEXT, " \u2047 ".encode()).decode(),
    )
