"""SentencePiece BPE model parsing and score-based symbol merging."""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator

SPACE_MARK = "▁"

# Field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
# Sizes in bytes of the fixed-width protobuf wire types.
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceModel:
    """A BPE vocabulary with byte fallback and identity normalization.

    Other model types are rejected. Pieces are stored with `SPACE_MARK` replaced by a plain space.
    """

    def __init__(self, serialized: bytes):
        fields = list(_iter_protobuf_fields(serialized))
        sections = dict(fields)
        trainer, normalizer = (
            dict(_iter_protobuf_fields(sections.get(n, b"")))
            for n in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        self.types = [piece.get(_PIECE_TYPE, NORMAL) for piece in pieces]
        requirements = {
            "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
            "keep all characters": not normalizer.get(_CHARACTER_MAP),
            "keep all spaces": not normalizer.get(_SQUEEZE_SPACES, True),
            "mark spaces": normalizer.get(_ESCAPE_SPACES, True),
            "have no custom or unused pieces": set(self.types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, met in requirements.items() if not met
        ]:
            raise ValueError(f"the model must {', '.join(unmet)}")

        self.serialized = serialized
        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self.ids: dict[str, int] = {}
        self.costs: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces = [b""] * len(pieces)
        for piece_id, (piece, piece_type) in enumerate(zip(pieces, self.types)):
            text = piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
            if piece_type == NORMAL:
                self.ids[text], self.surfaces[piece_id] = piece_id, text.encode()
                self.costs[text] = -struct.unpack(
                    "<f", piece.get(_PIECE_SCORE, bytes(4))
                )[0]
            elif piece_type == BYTE:
                self.surfaces[piece_id] = bytes.fromhex(text[3:5])
                self.byte_ids[self.surfaces[piece_id][0]] = piece_id
            elif piece_type == UNKNOWN:
                self.surfaces[piece_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())

    def unprefixed(self) -> bytes:
        """Return the serialized model with an appended override that disables the dummy prefix."""
        return self.serialized + bytes(
            [_NORMALIZER << 3 | 2, 2, _DUMMY_PREFIX << 3, False]
        )

    def merge(self, text: str) -> list[int]:
        """Encode normalized text as piece ids by applying BPE merges.

        Each character starts as a symbol. A priority queue holds adjacent pairs that form a piece,
        highest score first, with ties going to the leftmost. Each merge adds up to two new pairs
        and invalidates overlapping entries. Out-of-vocabulary symbols fall back to bytes.
        """
        costs, length = self.costs, len(text)
        # Symbols are indexed by start offset. `ends` is 0 where none starts; `starts` is its inverse.
        ends = list(range(1, length + 1))
        starts = list(range(-1, length))
        heap = [
            (cost, left, left + 1, left + 2)
            for left in range(length - 1)
            if (cost := costs.get(text[left : left + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, middle, right = heapq.heappop(heap)
            if ends[left] != middle or ends[middle] != right:
                continue
            ends[left], ends[middle], starts[right] = right, 0, left
            if left and (cost := costs.get(text[starts[left] : right])) is not None:
                heapq.heappush(heap, (cost, starts[left], left, right))
            if (
                right < length
                and (cost := costs.get(text[left : ends[right]])) is not None
            ):
                heapq.heappush(heap, (cost, left, right, ends[right]))
        ids, left = [], 0
        while left < length:
            symbol, left = text[left : ends[left]], ends[left]
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.byte_ids[byte] for byte in symbol.encode())
        return ids


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = _WIRE_TYPE_SIZES.get(tag & 7)
            size, offset = (size, offset) if size else _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
