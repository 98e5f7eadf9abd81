"""Compact windows (Peng, Wang and Deng, 2023): the subsequences of a text that share a min-hash.

The Cartesian tree of a sequence of token hashes has the minimum hash at its root, and the trees of
the left and right ranges as children. All subsequences that lie within a node's range and contain
its token have that token as their min-hash, so one row represents all of them. Only nodes spanning
at least `width` tokens are needed, and a text of n tokens has about 2n / width of those.

A subsequence is identified by its start position. An *interval* is an inclusive range of starts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from syncframe.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    permute_hashes,
)

Interval = tuple[int, int]


def compact_windows(hashes: RaggedArray, width: int) -> np.ndarray:
    """Return compact windows as three rows: min-hash position, first start and last start.

    The trees of all sequences are built together using nearest smaller values: a node's range ends
    at its nearest ancestor on either side. For tied minima, the leftmost is the ancestor.
    """
    nodes = _rolling_min_positions(hashes.values, width)
    values = hashes.values[nodes]
    sequence_idx = hashes.owners(nodes)
    left = -_next_ancestors(-nodes[::-1], values[::-1], np.less_equal, width)[::-1]
    right = _next_ancestors(nodes, values, np.less, width)
    first = np.maximum(left + 1, hashes.bounds[sequence_idx])
    last = np.minimum(right, hashes.bounds[sequence_idx + 1]) - width
    return np.array([nodes, first, last])[:, first <= last]


def merge_periodic_windows(
    windows: np.ndarray, hashes: RaggedArray, width: int
) -> np.ndarray:
    """Sort windows by position and merge periodic repeats into the preceding window.

    Text that repeats a short phrase produces one window per repetition. These collapse into two
    windows. The second then includes starts past its own token, each equivalent to the start one
    *period* earlier. The period is the distance between the two windows' tokens, which equals
    ``node - first + 1`` for the second window.
    """
    node, first, last = windows[:, np.argsort(windows[0])]
    period, end = node - first + 1, last + width
    is_adjacent = (np.roll(node, 1) == first - 1) & (
        np.diff(hashes.owners(node), prepend=-1) == 0
    )
    candidates = np.flatnonzero(
        is_adjacent & np.roll(is_adjacent, 1) & (period == np.roll(period, 1))
    )
    keep_mask = np.ones(len(node), bool)
    if len(candidates):
        keep_mask[candidates] = ~_repeats_at_lag(
            hashes.values, first[candidates] - 1, end[candidates], period[candidates]
        )
    return np.array([node[keep_mask], first[keep_mask], last[np.roll(keep_mask, -1)]])


def find_overlaps(intervals: Iterable[Interval], min_depth: int = 1) -> list[Interval]:
    """Return the maximal ranges covered by at least `min_depth` intervals."""
    deltas = Counter()
    for first, last in intervals:
        deltas[first] += 1
        deltas[last + 1] -= 1
    overlaps, depth, start = [], 0, 0
    for position, delta in sorted(deltas.items()):
        if depth < min_depth <= depth + delta:
            start = position
        elif depth + delta < min_depth <= depth:
            overlaps.append((start, position - 1))
        depth += delta
    return overlaps


def find_overlaps_vectorized(
    starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> np.ndarray:
    """Compute `find_overlaps` on large arrays. Return two rows: starts and inclusive ends."""
    positions, inverse = np.unique(np.append(starts, ends + 1), return_inverse=True)
    start_counts, end_counts = (
        np.bincount(idx, minlength=len(positions)) for idx in np.split(inverse, 2)
    )
    low, high = _mask_to_intervals((start_counts - end_counts).cumsum() >= min_depth).T
    return np.array([positions[low], positions[high + 1] - 1])


def find_similar_starts(
    left: Sequence[int], right: Sequence[int], width: int, threshold: Fraction
) -> np.ndarray:
    """Return the start intervals where aligned `width`-token windows meet a Jaccard `threshold`."""
    count = min(len(left), len(right))
    if count < width:
        return np.empty((0, 2), np.int64)
    interleaved = pa.array(np.column_stack([left[:count], right[:count]]).ravel())
    tokens = interleaved.dictionary_encode().indices.to_numpy()
    union = rolling_distinct_count(tokens, 2 * width)[::2]
    intersection = (
        rolling_distinct_count(tokens[::2], width)
        + rolling_distinct_count(tokens[1::2], width)
        - union
    )
    return _mask_to_intervals(
        intersection * threshold.denominator >= union * threshold.numerator
    )


def find_similar_pairs(
    left: np.ndarray,
    right: np.ndarray,
    sizes: np.ndarray,
    width: int,
    threshold: Fraction,
) -> np.ndarray:
    """Compute `find_similar_starts` per pair. Return three rows: pair, first start and last start.

    `left` and `right` hold the pairs' concatenated token hashes, and all `sizes` must be at least
    `width`. Exact Jaccard similarity is skipped for identical or clearly dissimilar windows.
    """
    bounds = sizes_to_offsets(sizes)
    is_start = np.ones(len(left), bool)
    is_start[bounds[1:, None] - np.arange(1, width)] = False
    is_similar = is_start & (_rolling_sum(left != right, width) == 0)
    is_candidate = (
        is_start & ~is_similar & _may_be_similar(left, right, sizes, width, threshold)
    )

    first, last = _mask_to_intervals(is_candidate).T
    positions = concat_ranges(first, last - first + width)
    low, high = find_similar_starts(
        left[positions], right[positions], width, threshold
    ).T
    meets_threshold = np.zeros(len(positions), bool)
    meets_threshold[concat_ranges(low, high + 1 - low)] = True
    is_similar[is_candidate] = meets_threshold[
        concat_ranges(sizes_to_offsets(last - first + width)[:-1], last + 1 - first)
    ]

    padded_mask = RaggedArray(
        np.insert(is_similar, bounds[1:], False), sizes_to_offsets(sizes + 1)
    )
    intervals = _mask_to_intervals(padded_mask.values).T
    pair_idx = padded_mask.owners(intervals[0])
    return np.array([pair_idx, *(intervals - padded_mask.bounds[pair_idx])])


def _rolling_min_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Locate rolling minima of the top 16 bits. Only these nodes can span `width` tokens."""
    high_bits = np.right_shift(
        values, 48, out=np.empty(len(values), np.uint16), casting="unsafe"
    )
    minima = np.pad(rolling_reduce(np.minimum, high_bits, width), width - 1)
    return np.flatnonzero(
        high_bits == rolling_reduce(np.maximum, minima, width)[: len(high_bits)]
    )


def _next_ancestors(
    positions: np.ndarray, values: np.ndarray, is_ancestor: np.ufunc, width: int
) -> np.ndarray:
    """For each sorted position, find the next satisfying `is_ancestor`, capped at `width` ahead."""
    ends = np.append(positions, np.iinfo(np.int64).max)
    next_idx = np.arange(len(positions)) + 1
    pending = np.arange(len(positions))
    while len(pending := pending[ends[next_idx[pending]] < positions[pending] + width]):
        pending = pending[~is_ancestor(values[next_idx[pending]], values[pending])]
        next_idx[pending] = next_idx[next_idx[pending]]
    return np.minimum(ends[next_idx], positions + width)


def _may_be_similar(
    left: np.ndarray,
    right: np.ndarray,
    sizes: np.ndarray,
    width: int,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask that excludes windows with too many tokens absent from the paired sequence.

    Tokens are compared by hash table slot, so collisions can only overestimate similarity.
    """
    positions = np.arange(len(left), dtype=np.int32)
    bits = len(left).bit_length() + 2
    salts = np.repeat(permute_hashes(np.arange(len(sizes), dtype=np.uint64), 0), sizes)
    slots = [
        ((hashes + salts) >> np.uint64(64 - bits)).view(np.int64)
        for hashes in (left, right)
    ]
    tables = np.full((2, 1 << bits), -1, np.int32)
    for table, side_slots in zip(tables, slots):
        table[side_slots] = positions
    is_shared = [
        table.take(side_slots) >= 0 for table, side_slots in zip(tables[::-1], slots)
    ]
    dedup_masks = [
        table.take(side_slots) == positions for table, side_slots in zip(tables, slots)
    ]
    unmatched = np.add(
        dedup_masks[0] & ~is_shared[0], dedup_masks[1] & ~is_shared[1], dtype=np.int8
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        _rolling_sum(is_shared[0], width) * (denominator - numerator)
        >= _rolling_sum(unmatched, width) * numerator
    )


def _rolling_sum(values: np.ndarray, width: int) -> np.ndarray:
    """Sum the `width` values starting at each position, using partial windows at the end."""
    prefix_sums = np.pad(values, (1, width - 1)).cumsum(dtype=np.int64)
    return prefix_sums[width:] - prefix_sums[:-width]


def _mask_to_intervals(mask: np.ndarray) -> np.ndarray:
    """Return one row with the first and last index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2) - [
        0,
        1,
    ]


def _repeats_at_lag(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, lag: np.ndarray
) -> np.ndarray:
    """Check whether each range equals the one `lag` positions earlier, using polynomial hashes."""
    powers = np.full(len(values), 0x9E3779B97F4A7C15, np.uint64).cumprod()
    sums = np.append(np.uint64(0), (values * powers).cumsum())
    return (
        sums[end] - sums[start]
        == (sums[end - lag] - sums[start - lag]) * powers[lag - 1]
    )


def rolling_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each window of `width` values by doubling. Some values may be combined twice."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the position of each token's previous occurrence, or -1 if there is none."""
    order = np.argsort(tokens, kind="stable")
    previous = np.full(len(tokens), -1)
    previous[order[1:]] = np.where(
        tokens[order[1:]] == tokens[order[:-1]], order[:-1], -1
    )
    return previous


def rolling_distinct_count(
    tokens: np.ndarray, width: int, previous: np.ndarray | None = None
) -> np.ndarray:
    """Count distinct tokens per window, skipping those whose `previous` occurrence is inside it."""
    positions = np.arange(len(tokens))
    previous = previous_occurrences(tokens) if previous is None else previous
    cumulative_counts = np.bincount(
        np.maximum(previous, positions - width) + 1, minlength=len(tokens)
    ).cumsum()
    return (cumulative_counts - positions)[: len(tokens) - width + 1]
