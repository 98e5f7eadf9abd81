"""Varint encoding (seven bits per byte) for integer lists, to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from syncframe.llm.batches import RaggedArray, sizes_to_offsets, as_byte_sequences

_CONTINUATION_BIT = 0x80
_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def pack(lists: RaggedArray) -> pa.Array:
    """Encode each list of non-negative integers as one binary value."""
    remaining = lists.values.astype(np.uint64)
    offsets = sizes_to_offsets(1 + np.searchsorted(_LIMITS, remaining, side="right"))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        has_more = remaining >= _CONTINUATION_BIT
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    data[offsets[1:] - 1] ^= _CONTINUATION_BIT
    buffers = map(pa.py_buffer, (offsets[lists.bounds].astype(np.int32), data))
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, *buffers])


def unpack(packed: pa.Array) -> RaggedArray:
    """Decode the lists encoded by `pack`."""
    data = as_byte_sequences(packed)
    ends = np.flatnonzero(data.values < _CONTINUATION_BIT) + 1
    values = np.zeros(len(ends), np.uint64)
    active_indices = np.arange(len(ends))
    positions, shift = np.append(0, ends)[:-1], 0
    while len(active_indices):
        current_bytes = data.values[positions]
        values[active_indices] |= (current_bytes & (_CONTINUATION_BIT - 1)).astype(
            np.uint64
        ) << shift
        has_more = current_bytes >= _CONTINUATION_BIT
        active_indices = active_indices[has_more]
        positions = positions[has_more] + 1
        shift = shift + 7
    return RaggedArray(values, np.searchsorted(ends, data.bounds, side="right"))


def pack_ascending(lists: RaggedArray) -> pa.Array:
    """Delta-encode and `pack` the lists, which must be ascending and non-empty."""
    deltas = np.diff(lists.values, prepend=np.uint64(0))
    starts = lists.bounds[:-1]
    deltas[starts] = lists.values[starts]
    return pack(RaggedArray(deltas, lists.bounds))


def unpack_ascending(packed: pa.Array) -> RaggedArray:
    """Decode the lists encoded by `pack_ascending`."""
    deltas = unpack(packed)
    sums = deltas.values.cumsum()
    starts = deltas.bounds[:-1]
    return RaggedArray(
        sums - np.repeat(sums[starts] - deltas.values[starts], deltas.sizes),
        deltas.bounds,
    )
