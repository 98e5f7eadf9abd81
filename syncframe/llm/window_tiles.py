"""Batched comparison of word runs against all earlier windows with the same min-hash.

A *tile* is a list of *segments* ordered by position (`place`). A segment is a group of adjacent
windows with the same min-hash, sharing an `excerpt` that starts `lead` words before its position.
Its `asks` field lists the query runs around its tokens, and `offers` lists its source tokens;
both are word offsets from its position. A query run is compared with the candidate run that
starts the same distance before the source token as the query run does before its own token.

Most pairs are pruned using upper bounds on their similarity, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from syncframe.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    extend_hashes,
    hash_shingles,
    hash_words,
    concat_ranges,
)
from syncframe.llm.compact_windows import (
    rolling_distinct_count,
    rolling_reduce,
    previous_occurrences,
)

_SOURCES_AT_ONCE = 256
_RUNS_AT_ONCE = 1024
_TRIES_AT_ONCE = 4
# Tiles with at most this many sources are batched together: a token index is not worth building.
_FEW_SOURCES = 32


class Tiles:
    """The concatenated tokens of all segments. A run is identified by its start offset."""

    def __init__(
        self, tiles: pa.ListArray, shingle_words: int, width: int, threshold: Fraction
    ):
        segments = tiles.flatten()
        self.width = width
        self.threshold = threshold
        self.tile_bounds = sizes_to_offsets(_list_lengths(tiles))
        self.tile = np.repeat(np.arange(len(tiles)), np.diff(self.tile_bounds))

        hashes = hash_shingles(hash_words(segments.field("excerpt")), shingle_words)
        self.hashes = hashes.values
        self.low = hashes.bounds[:-1]
        self.length = hashes.sizes
        anchor = self.low + segments.field("lead").to_numpy()
        self.owner = np.repeat(np.arange(len(segments)), self.length)
        self.place = concat_ranges(
            segments.field("place").to_numpy() + self.low - anchor, self.length
        )
        tile_hashes = extend_hashes(
            self.hashes, self.tile[self.owner].astype(np.uint64)
        )
        self.tokens = pa.array(tile_hashes).dictionary_encode().indices.to_numpy()
        previous = previous_occurrences(self.tokens)
        self.run_tokens = sliding_window_view(self.tokens, width)
        self.run_previous = sliding_window_view(previous, width)
        self.sizes = rolling_distinct_count(self.tokens, width, previous)
        self.bits = _window_bitmasks(self.tokens, width)

        source_offsets = segments.field("offers")
        queries = segments.field("asks")
        self.n_offers = _list_lengths(source_offsets)
        self.first_offer = sizes_to_offsets(self.n_offers)
        self.offers = (
            np.repeat(anchor, self.n_offers) + source_offsets.flatten().to_numpy()
        )
        query_anchors = np.repeat(anchor, _list_lengths(queries))
        token, first, last = (
            query_anchors + field.to_numpy() for field in queries.flatten().flatten()
        )
        self.asked, self.back = concat_ranges(first, last + 1 - first), np.zeros(
            len(self.tokens), int
        )
        self.back[self.asked] = np.repeat(token, last + 1 - first) - self.asked

    def repeats(self) -> list[np.ndarray]:
        """Return three position arrays: each repeat's first start, last start and source."""
        runs = self._hopeful_runs()
        matches = [np.empty((2, 0), np.int64)]
        source_segments = np.flatnonzero(self.n_offers)
        sources = RaggedArray(
            source_segments, np.searchsorted(source_segments, self.tile_bounds)
        )
        has_few_sources = sources.sizes[self.tile[self.owner[runs]]] <= _FEW_SOURCES
        for run_batch in _iter_chunks(runs[has_few_sources], _RUNS_AT_ONCE):
            matches.append(self._first_of_few(run_batch, sources))
        tiles, tile_starts = np.unique(
            self.tile[self.owner[runs[~has_few_sources]]], return_index=True
        )
        for tile, run_batch in zip(
            tiles, np.split(runs[~has_few_sources], tile_starts[1:])
        ):
            low, high = sources.bounds[tile : tile + 2]
            matches.extend(self._first_sources(run_batch, source_segments[low:high]))
        matches = np.hstack(matches)
        starts, sources = self.place[matches[:, np.argsort(matches[0])]]
        is_first = (np.diff(starts, prepend=-2) != 1) | (
            np.diff(sources, prepend=-1) != 0
        )
        return [starts[is_first], starts[np.roll(is_first, -1)], sources[is_first]]

    def rare_tokens(self) -> pa.ListArray:
        """Return the prefix-filter tokens for each segment of a single tile.

        Each `token` could be the rarest one shared by a similar pair. In that case the source
        run's size, rounded down to its `_size_class`, must be between `least` and `most`.

        No segment may be both a query and a source here. Segments that are neither supply the
        token frequencies. Any token ordering finds all pairs, as long as it is the same for all
        tiles of a min-hash.
        """
        is_sample = self.n_offers == 0
        is_sample[self.owner[self.asked]] = False
        hashes = np.zeros(self.tokens.max() + 1, np.int64)
        hashes[self.tokens] = self.hashes.view(np.int64)
        counts = np.bincount(self.tokens[is_sample[self.owner]], minlength=len(hashes))
        order = np.lexsort([hashes, counts])
        ranks = sliding_window_view(
            np.argsort(order).astype(np.int32)[self.tokens], self.width
        )
        shape = len(self.low), len(order), self.width + 1
        numerator, denominator = self.threshold.as_integer_ratio()
        results = [np.empty((2, 0), np.int64)]
        for runs in _iter_chunks(np.append(self.asked, self._answers()), _RUNS_AT_ONCE):
            sizes = self.sizes[runs]
            sorted_ranks = np.sort(ranks[runs])
            distinct = sorted_ranks[np.diff(sorted_ranks, prepend=np.int32(-1)) != 0]
            prefix_len = sizes - self._least_common(sizes) + 1
            rank = distinct[concat_ranges(sizes_to_offsets(sizes)[:-1], prefix_len)]
            segment = np.repeat(self.owner[runs], prefix_len)
            size = np.repeat(sizes, prefix_len)
            overlap = size - concat_ranges(np.zeros_like(prefix_len), prefix_len)
            is_source = self.n_offers[segment] > 0
            min_size = self._size_class(
                np.where(is_source, size, self._least_common(size))
            )
            max_size = np.where(
                is_source,
                min_size,
                overlap * (numerator + denominator) // numerator - size,
            )
            results.append(
                _max_by_label(
                    np.ravel_multi_index((segment, rank, min_size), shape), max_size
                )
            )
        labels, max_size = _max_by_label(*np.hstack(results))
        segment, rank, min_size = np.unravel_index(labels, shape)
        columns = {"token": hashes[order[rank]], "least": min_size, "most": max_size}
        bounds = np.searchsorted(segment, np.arange(len(self.low) + 1))
        return pa.ListArray.from_arrays(
            bounds, pa.record_batch(columns).to_struct_array()
        )

    def _reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _least_common(self, sizes: np.ndarray | int) -> np.ndarray | int:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _size_class(self, sizes: np.ndarray) -> np.ndarray:
        """Round sizes down to `width`, the minimum overlap required for `width`, or 0.

        As a window slides into repetitive text, its distinct count passes through every size.
        With one class per size, the same two segments would be compared in that many tiles.
        """
        classes = np.array([0, self._least_common(self.width), self.width])
        return classes[np.searchsorted(classes, sizes, side="right") - 1]

    def _answers(self) -> np.ndarray:
        """Return the runs that lie within a single segment and contain a source token."""
        source_cumsum = sizes_to_offsets(
            np.bincount(self.offers, minlength=len(self.tokens))
        )
        is_complete = self.owner[: len(self.sizes)] == self.owner[self.width - 1 :]
        return np.flatnonzero(
            is_complete & (source_cumsum[self.width :] > source_cumsum[: -self.width])
        )

    def _hopeful_runs(self) -> np.ndarray:
        """Return the query runs that share enough tokens with all earlier sources combined."""
        runs = self.asked
        is_source = self.n_offers[self.owner] > 0
        earliest = np.full(len(self.tokens), np.iinfo(np.int64).max)
        first_source_offsets = self.offers[self.first_offer[self.owner[is_source]]]
        np.minimum.at(
            earliest, self.tokens[is_source], self.place[first_source_offsets]
        )
        latest = np.zeros(len(self.low), np.int64)
        np.maximum.at(latest, self.owner[runs], self.place[runs] + self.back[runs])
        seen_cumsum = sizes_to_offsets(earliest[self.tokens] < latest[self.owner])
        overlap = np.minimum(
            seen_cumsum[runs + self.width] - seen_cumsum[runs], self.sizes[runs]
        )

        candidates = self._answers()
        min_size = np.full(len(self.tile_bounds), self.width)
        np.minimum.at(
            min_size, self.tile[self.owner[candidates]], self.sizes[candidates]
        )
        min_unmatched = np.maximum(min_size[self.tile[self.owner[runs]]] - overlap, 0)
        return runs[self._reaches(overlap, self.sizes[runs] + min_unmatched)]

    def _first_of_few(self, runs: np.ndarray, sources: RaggedArray) -> np.ndarray:
        """Like `_first_sources`, but for runs from several tiles, given each tile's `sources`."""
        tiles = self.tile[self.owner[runs]]
        counts = sources.sizes[tiles]
        candidate_sources = sources.values[concat_ranges(sources.bounds[tiles], counts)]
        matches = self._first_similar(
            runs, np.repeat(np.arange(len(runs)), counts), candidate_sources
        )
        return np.array([runs, self.low[matches]])[:, matches >= 0]

    def _first_sources(
        self, runs: np.ndarray, sources: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield two-row arrays: matched runs and the start offset of their first similar source."""
        for source_batch in _iter_chunks(sources, _SOURCES_AT_ONCE):
            runs = runs[self.place[runs] > self.place[self.low[source_batch[0]]]]
            if not len(runs):
                return
            tokens = self.tokens[
                concat_ranges(self.low[source_batch], self.length[source_batch])
            ]
            vocab = np.unique(tokens)
            token_to_row = np.zeros(len(self.tokens), np.int32)
            token_to_row[vocab] = np.arange(1, len(vocab) + 1)
            incidence = np.zeros(
                (len(vocab) + 1, len(source_batch)), np.min_scalar_type(self.width)
            )
            incidence[
                token_to_row[tokens],
                np.repeat(np.arange(len(source_batch)), self.length[source_batch]),
            ] = 1
            matches = []
            for run_batch in _iter_chunks(runs, _RUNS_AT_ONCE):
                distinct = token_to_row[self.run_tokens[run_batch]] * (
                    self.run_previous[run_batch] < run_batch[:, None]
                )
                overlap = incidence.take(distinct.T, axis=0).sum(
                    axis=0, dtype=incidence.dtype
                )
                min_overlap = self._least_common(self.sizes[run_batch]).astype(
                    overlap.dtype
                )
                run_indices, source_indices = np.nonzero(
                    overlap >= min_overlap[:, None]
                )
                matches.append(
                    self._first_similar(
                        run_batch, run_indices, source_batch[source_indices]
                    )
                )
            matches = np.concatenate(matches)
            yield np.array([runs, self.low[matches]])[:, matches >= 0]
            runs = runs[matches < 0]

    def _first_similar(
        self, runs: np.ndarray, run_indices: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return each run's first similar source, or -1 if it has none.

        `run_indices` (sorted) and `sources` are parallel arrays of the pairs to compare.
        """
        matches = np.full(len(runs), -1)
        for batch in _iter_candidate_batches(run_indices, matches, _TRIES_AT_ONCE):
            pair_idx, candidates = self._likely_answers(
                runs[run_indices[batch]], sources[batch]
            )
            query_idx = run_indices[batch[pair_idx]]
            for selected in _iter_candidate_batches(query_idx, matches, 1):
                run = runs[query_idx[selected]]
                candidate = candidates[selected]
                pair_tokens = np.hstack(
                    [self.run_tokens[run], self.run_tokens[candidate]]
                )
                union = 1 + np.count_nonzero(np.diff(np.sort(pair_tokens)), axis=1)
                is_similar = self._reaches(
                    self.sizes[run] + self.sizes[candidate] - union, union
                )
                matches[query_idx[selected[is_similar]]] = self.owner[
                    candidate[is_similar]
                ]
        return matches

    def _likely_answers(self, runs: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a two-row array: pair indices and earlier source runs that may be similar."""
        pair_idx = np.repeat(np.arange(len(runs)), self.n_offers[sources])
        run = runs[pair_idx]
        low = self.low[sources]
        high = self.low[sources] + self.length[sources]
        source_offsets = self.offers[
            concat_ranges(self.first_offer[sources], self.n_offers[sources])
        ]
        candidate = source_offsets - self.back[run]
        end = np.minimum(
            high - self.width + 1, low + self.place[runs] - self.place[low]
        )
        in_bounds = np.flatnonzero(
            (low[pair_idx] <= candidate) & (candidate < end[pair_idx])
        )
        pair_idx = pair_idx[in_bounds]
        run = run[in_bounds]
        candidate = candidate[in_bounds]
        size_sum = self.sizes[run] + self.sizes[candidate]
        hamming = np.bitwise_count(self.bits[run] ^ self.bits[candidate])
        return np.array([pair_idx, candidate])[
            :, self._reaches(size_sum - hamming, size_sum + hamming)
        ]


def _window_bitmasks(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit mask per window, in which each token sets one bit.

    The Hamming distance between two masks is a lower bound on the number of differing tokens.
    """
    return rolling_reduce(
        np.bitwise_or, np.uint64(1) << (tokens & 63).astype(np.uint64), width
    )


def _iter_candidate_batches(
    run_indices: np.ndarray, matches: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield the next `size` positions per run in sorted `run_indices`, until it has a match."""
    pending = np.arange(len(run_indices))
    while len(pending := pending[matches[run_indices[pending]] < 0]):
        in_batch = np.ones(len(pending), bool)
        in_batch[size:] = run_indices[pending[size:]] != run_indices[pending[:-size]]
        yield pending[in_batch]
        pending = pending[~in_batch]


def _max_by_label(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a two-row array: the sorted distinct labels and the maximum value for each."""
    distinct, inverse = np.unique(labels, return_inverse=True)
    max_values = np.zeros_like(distinct)
    np.maximum.at(max_values, inverse, values)
    return np.array([distinct, max_values])


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
