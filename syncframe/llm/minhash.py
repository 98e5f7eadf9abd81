"""Shingle set sketches: circulant MinHash to find candidate pairs, parity sketches to prune them.

Circulant MinHash (Li and Li, 2022) needs only two permutations, regardless of signature length.
The first maps elements to positions in a circular array. The second ranks those positions and is
circularly shifted by one for each signature coordinate. An element's ranks for all coordinates are
therefore contiguous, and a signature is the column-wise minimum of one slice per element.

A parity sketch has one bit per bin, set if an odd number of elements hash to it. The Hamming
distance between two sketches is at most the size of the sets' symmetric difference, so pruning
produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from syncframe.llm.batches import (
    sizes_to_offsets,
    hash_shingles,
    hash_words,
    permute_hashes,
)

RING_BITS = 20
SKETCH_BITS_PER_SHINGLE = 4

_ELEMENT_BATCH_SIZE = 256


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text."""
    for shingles in hash_shingles(hash_words(texts), width):
        hashes = np.sort(permute_hashes(shingles, 0))
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class CirculantMinHash:
    """Computes MinHash signatures of length `bands * rows`, with one LSH bucket per band."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.scatter, self.ranks = (
            rng.permutation(1 << RING_BITS).astype(np.uint32) for _ in range(2)
        )
        wrapped_ranks = np.concatenate([self.ranks, self.ranks[: bands * rows]])
        self.turns = sliding_window_view(wrapped_ranks, bands * rows)
        self.multipliers = rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | 1

    def signature(self, elements: np.ndarray) -> np.ndarray:
        """Return the minimum ``ranks[scatter[element] + k]`` per coordinate k, with wraparound."""
        positions = self.scatter[elements >> (64 - RING_BITS)]
        min_ranks = np.full(self.multipliers.size, 1 << RING_BITS, np.uint32)
        for start in range(0, len(positions), _ELEMENT_BATCH_SIZE):
            batch_ranks = self.turns[positions[start : start + _ELEMENT_BATCH_SIZE]]
            np.minimum(min_ranks, batch_ranks.min(axis=0), out=min_ranks)
        return min_ranks

    def summarize(self, sets: list[np.ndarray]) -> pa.Array:
        """Return the `size` and LSH `buckets` of each set. Empty sets have no buckets."""
        sizes = np.array([len(elements) for elements in sets])
        signatures = np.array(
            [self.signature(elements) for elements in sets if len(elements)], np.uint64
        )
        banded = (
            signatures.reshape(-1, *self.multipliers.shape) + 1
        ) * self.multipliers
        offsets = sizes_to_offsets((sizes > 0) * len(self.multipliers))
        buckets = pa.ListArray.from_arrays(
            offsets, banded.sum(axis=2).ravel().view(np.int64)
        )
        return pa.StructArray.from_arrays([sizes, buckets], ["size", "buckets"])


def parity_sketch(elements: np.ndarray) -> bytes:
    """Build a sketch with a power-of-two length, so it can be XOR-folded to match shorter ones."""
    num_bits = 1 << max(8, (SKETCH_BITS_PER_SHINGLE * len(elements)).bit_length())
    parities = np.zeros(num_bits, np.uint8)
    np.add.at(parities, (elements % num_bits).astype(np.int64), np.uint8(1))
    return np.packbits(parities & 1).tobytes()


def find_candidate_pairs(
    members: list[tuple[int, int, int, bytes]], threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int]]:
    """Yield cross-group node pairs whose sketches indicate they could reach `threshold`.

    Members are (node, group, set size, sketch) tuples. With `spanning`, yield only a spanning
    forest per sketch width, which preserves connectivity with fewer pairs than members.
    """
    members = sorted(members)
    for width in sorted({len(sketch) for *_, sketch in members}):
        max_size = (
            max(size for *_, size, sketch in members if len(sketch) == width)
            // threshold
        )
        eligible = [
            member
            for member in members
            if len(member[3]) >= width and member[2] <= max_size
        ]
        if len(eligible) > 1:
            comparator = _SketchComparator(eligible, width, threshold)
            pairs = comparator.forest() if spanning else comparator.between_groups()
            yield from (
                (eligible[min(pair)][0], eligible[max(pair)][0]) for pair in pairs
            )


class _SketchComparator:
    """Compares the pairs of members whose shorter sketch has `width` bytes."""

    def __init__(self, members: list[tuple], width: int, threshold: Fraction):
        _, groups, sizes, sketches = zip(*members)
        self.groups = np.array(groups)
        self.sizes = np.array(sizes)
        self.unfolded = np.array([len(sketch) == width for sketch in sketches])
        chunked = (
            np.frombuffer(sketch, np.uint64).reshape(-1, width // 8)
            for sketch in sketches
        )
        self.bits = np.array([np.bitwise_xor.reduce(chunks) for chunks in chunked])
        # Maximum symmetric difference of two similar sets, as a fraction of their summed sizes.
        self.slack = (1 - threshold) / (1 + threshold)

    def forest(self) -> Iterator[tuple[int, int]]:
        unvisited = np.arange(len(self.sizes))
        while len(unvisited):
            queue, unvisited = [unvisited[0]], unvisited[1:]
            for member in queue:
                if not len(unvisited):
                    break
                is_candidate = self._close(member, unvisited)
                yield from ((member, other) for other in unvisited[is_candidate])
                queue.extend(unvisited[is_candidate])
                unvisited = unvisited[~is_candidate]

    def between_groups(self) -> Iterator[tuple[int, int]]:
        groups, counts = np.unique(self.groups, return_counts=True)
        others = np.arange(len(self.sizes))
        for group in groups[np.argsort(counts)][:-1]:
            in_group = self.groups[others] == group
            group_members, others = others[in_group], others[~in_group]
            for member in group_members:
                yield from (
                    (member, other) for other in others[self._close(member, others)]
                )

    def _close(self, member: int, others: np.ndarray) -> np.ndarray:
        size = self.sizes[member]
        other_sizes = self.sizes[others]
        hamming = np.bitwise_count(self.bits[others] ^ self.bits[member]).sum(
            1, dtype=np.int64
        )
        lower_bound = np.maximum(hamming, abs(other_sizes - size))
        is_candidate = (
            lower_bound * self.slack.denominator
            <= (size + other_sizes) * self.slack.numerator
        )
        return is_candidate & (self.unfolded[member] | self.unfolded[others])
