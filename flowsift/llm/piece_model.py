"""The vocabulary of a SentencePiece BPE model, parsed from its ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. ``pieces`` maps each normal piece, with spaces unescaped, to its id.

    ``scores`` holds the merge priorities, ``byte_ids`` the byte fallback ids for out-of-vocabulary characters, and
    ``surfaces`` the bytes that each id decodes to.
    """

    pieces: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    dummy_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a BPE model with byte fallback and no text normalisation. Raise ``ValueError`` for any other model."""
        fields = list(_fields(content))
        fields_by_number = dict(fields)
        trainer, normalizer, denormalizer = (
            dict(_fields(fields_by_number.get(number, b"")))
            for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if (
            trainer.get(_MODEL_TYPE) != _BPE
            or not trainer.get(_BYTE_FALLBACK)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "only merge-type models with byte fallback and leading spaces are supported"
            )
        character_map = normalizer.get(_CHARACTER_MAP) or denormalizer.get(
            _CHARACTER_MAP
        )
        if (
            character_map
            or normalizer.get(_SQUEEZE_SPACES, 1)
            or not normalizer.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError("only models that leave text unnormalised are supported")

        model = cls({}, {}, [0] * 256, [], bool(normalizer.get(_DUMMY_PREFIX, 1)))
        for piece_id, entry in enumerate(
            dict(_fields(value)) for number, value in fields if number == _PIECES
        ):
            text = entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
            kind = entry.get(_PIECE_TYPE, _NORMAL)
            if kind == _NORMAL:
                model.pieces[text] = piece_id
                (model.scores[text],) = struct.unpack(
                    "<f", entry.get(_PIECE_SCORE, bytes(4))
                )
                model.surfaces.append(text.encode())
            elif kind == _BYTE:
                value = int(text.strip("<>"), 16)
                model.byte_ids[value] = piece_id
                model.surfaces.append(bytes([value]))
            elif kind in (_UNKNOWN, _CONTROL):
                model.surfaces.append(
                    trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                    if kind == _UNKNOWN
                    else b""
                )
            else:
                raise ValueError(
                    "models with user-defined or unused pieces are not supported"
                )
        if not set("".join(model.pieces)) <= model.pieces.keys():
            raise ValueError("every character of a piece must be a piece itself")
        return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
