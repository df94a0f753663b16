"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARKER = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_SURFACE = 41, 42, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_VARINT = 0
_FIXED_64 = 1
_DELIMITED = 2
_FIXED_32 = 5


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Pieces are stored with plain spaces instead of `SPACE_MARKER`."""

    ids: dict[str, int]
    # Merge priority, keyed by the merged piece. Lower ranks are merged first.
    ranks: dict[str, float]
    byte_ids: list[int]
    control_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    dummy_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no normalization, or raise `ValueError`."""
        sections = list(_fields(content))
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(sections).get(section, b"")))
            for section in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("only BPE models with byte fallback are supported")
        if (
            normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or not normalizer.get(_ESCAPE_SPACES, True)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "models that rewrite characters or spaces are not supported"
            )

        ids = {}
        ranks = {}
        byte_ids = [0] * 256
        control_ids = []
        surfaces = []
        pieces = (
            dict(_fields(value)) for section, value in sections if section == _PIECE
        )
        for token_id, piece in enumerate(pieces):
            text = piece[_TEXT].decode().replace(SPACE_MARKER, " ")
            kind = piece.get(_KIND, _NORMAL)
            if kind == _NORMAL:
                ids[text], ranks[text] = (
                    token_id,
                    -struct.unpack("<f", piece[_SCORE])[0],
                )
                surfaces.append(text.encode())
            elif kind == _BYTE:
                value = int(text.strip("<>"), 16)
                byte_ids[value] = token_id
                surfaces.append(bytes([value]))
            elif kind == _CONTROL:
                control_ids.append(token_id)
                surfaces.append(b"")
            elif kind == _UNKNOWN:
                surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
            else:
                raise ValueError("user-defined and unused pieces are not supported")
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        return cls(
            ids,
            ranks,
            byte_ids,
            control_ids,
            surfaces,
            begin_id=trainer.get(_BEGIN_ID, 1),
            end_id=trainer.get(_END_ID, 2),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == _DELIMITED:
            size, position = _read_varint(message, position)
        else:
            size = {_FIXED_64: 8, _FIXED_32: 4}[wire_type]
        yield field_number, message[position : position + size]
        position += size


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
