"""An index for finding word windows of a text within a small edit distance of a known item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the word at the pointer, and a random bit derived from the step and that word
decides whether the pointer advances. Walks over similar sequences quickly resynchronize, so their
embeddings differ in few coordinates. This maps edit distance to Hamming distance.

Bit-sampling LSH then finds similar embeddings. Each table keys items by a few sampled coordinates,
and a window with the same key is a candidate. Two optimizations allow a lookup at every word:

- Mismatched coordinates are clustered, so each table samples within one *band* of adjacent ones.
  An item is indexed in the bands its own walk reaches, so the window size matches the item size.
- Walks from nearby start positions are identical once they converge. They are deduplicated before
  each band, so the cost grows only with the square root of the length of the longest item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from syncframe.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)

BAND_STEPS = 16
TABLES_PER_BAND = 4
SAMPLES_PER_TABLE = 4
# Keys with fewer distinct words would produce too many false positives.
DISTINCT_WORDS_PER_KEY = 3
RECALL_PROBES = 2000
MAX_WALKS = 200

_START_BATCH_SIZE = 1 << 16
_CELL_BATCH_SIZE = 1 << 17
_KEY_MULTIPLIER = np.uint32(0x9E3779B1)


def embed(
    symbols: np.ndarray, pointers: np.ndarray, multipliers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one step per multiplier from each pointer. Return coordinates by step and new pointers."""
    coordinates = np.empty((len(multipliers), len(pointers)), np.uint32)
    pointers = pointers.copy()
    for step_symbols, multiplier in zip(coordinates, multipliers):
        symbols.take(pointers, out=step_symbols, mode="clip")
        pointers += _pointer_increments(step_symbols, multiplier)
    return coordinates, pointers


def _pointer_increments(symbols: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    return (symbols * multipliers) >> 31


class _LshTable:
    """A table of items keyed by their embedding coordinates at the sampled `steps` of one band."""

    def __init__(
        self, steps, coordinates: np.ndarray, items: np.ndarray, offsets: np.ndarray
    ):
        self.steps = steps
        keys = self._keys(coordinates)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = items[order]
        self.offsets = offsets[order]
        self.shift = 32 - max(15, len(keys).bit_length() + 4)
        self.occupied = np.zeros(1 << (32 - self.shift), bool)
        self.occupied[keys >> self.shift] = True

    def collisions(self, coordinates: np.ndarray, pointers: np.ndarray) -> np.ndarray:
        """Return key collisions as three rows: item, query position and offset within the item."""
        keys = self._keys(coordinates)
        walks = np.flatnonzero(self.occupied.take(keys >> self.shift))
        bucket_starts = np.searchsorted(self.keys, keys[walks])
        counts = np.searchsorted(self.keys, keys[walks], side="right") - bucket_starts
        entries = concat_ranges(bucket_starts, counts)
        positions = np.repeat(pointers[walks], counts)
        return np.array([self.items[entries], positions, self.offsets[entries]])

    def _keys(self, coordinates: np.ndarray) -> np.ndarray:
        keys = np.zeros(coordinates.shape[1], np.uint32)
        for step in self.steps:
            keys += coordinates[step]
            keys *= _KEY_MULTIPLIER
        return keys


class _RandomWalk:
    """One independent CGK embedding, with random hash multipliers and LSH tables for each band."""

    def __init__(self, items: RaggedArray, rng: np.random.Generator):
        self.bands: list[tuple[np.ndarray, list[_LshTable]]] = []
        symbols = items.values.astype(np.uint32)
        stride = BAND_STEPS // SAMPLES_PER_TABLE
        active = np.arange(len(items))
        pointers = items.bounds[:-1]
        is_indexed = np.zeros(len(items), bool)
        while len(active):
            multipliers = rng.integers(2**32, size=BAND_STEPS, dtype=np.uint32) | 1
            coordinates, next_pointers = embed(symbols, pointers, multipliers)
            increments = _pointer_increments(coordinates, multipliers[:, None]).astype(
                np.int64
            )
            ends = items.bounds[active + 1]
            offsets = pointers - items.bounds[active]
            valid_steps = (
                pointers + increments.cumsum(axis=0) - increments < ends
            ).sum(axis=0)
            if not self.bands:
                first_band = coordinates
                first_band_steps = valid_steps
            tables = []
            for sample_offsets in rng.integers(
                stride, size=(TABLES_PER_BAND, SAMPLES_PER_TABLE)
            ):
                steps = np.arange(0, BAND_STEPS, stride) + sample_offsets
                num_distinct = 1 + np.count_nonzero(
                    np.diff(np.sort(coordinates[steps], 0), axis=0), 0
                )
                eligible = (valid_steps > steps[-1]) & (
                    num_distinct >= DISTINCT_WORDS_PER_KEY
                )
                if eligible.any():
                    tables.append(
                        _LshTable(
                            steps,
                            coordinates[:, eligible],
                            active[eligible],
                            offsets[eligible],
                        )
                    )
                    is_indexed[active[eligible]] = True
            self.bands.append((multipliers, tables))
            active = active[next_pointers < ends]
            pointers = next_pointers[next_pointers < ends]
        # Items too short or too repetitive for any sample are keyed by their entire first band.
        for num_steps in np.unique(first_band_steps[~is_indexed]):
            unindexed = np.flatnonzero(~is_indexed & (first_band_steps == num_steps))
            self.bands[0][1].append(
                _LshTable(
                    range(num_steps), first_band[:, unindexed], unindexed, 0 * unindexed
                )
            )

    def collisions(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Embed the window at every word and look it up in every table."""
        for batch_start in range(0, len(symbols), _START_BATCH_SIZE):
            pointers = np.arange(
                batch_start, min(batch_start + _START_BATCH_SIZE, len(symbols))
            )
            for multipliers, tables in self.bands:
                coordinates, next_pointers = embed(symbols, pointers, multipliers)
                yield from (table.collisions(coordinates, pointers) for table in tables)
                pointers = next_pointers.compress(
                    (np.diff(next_pointers, prepend=-1) > 0)
                    & (next_pointers < len(symbols))
                )


class EditDistanceIndex:
    """Finds `items` in texts with up to `edit_share` of their words inserted, deleted or replaced.

    Walks are added until the fraction of probes colliding with their source item reaches `recall`.
    A probe is an item with the maximum allowed number of random edits. Exact matches collide in
    every walk.
    """

    def __init__(
        self, items: RaggedArray, edit_share: float, recall: float, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self.items = items
        self.limits = (items.sizes * edit_share + 1e-9).astype(np.int64)
        self.walks: list[_RandomWalk] = []
        sources = rng.integers(len(items), size=RECALL_PROBES)
        probes = self._edited(sources, rng)
        found = np.zeros(RECALL_PROBES, bool)
        while not self.walks or found.mean() < recall:
            if len(self.walks) == MAX_WALKS:
                raise ValueError(
                    f"recall {recall} is out of reach at edit share {edit_share}"
                )
            self.walks.append(_RandomWalk(items, rng))
            probe_idx, item_idx, _ = _find_candidates(self.walks[-1:], probes)
            found[probe_idx[item_idx == sources[probe_idx]]] = True

    def search(self, texts: RaggedArray) -> np.ndarray:
        """Return each item's best match per text as five rows: text, item, edits, start and end."""
        text_idx, item_idx, start = _find_candidates(self.walks, texts)
        margin = self.limits[item_idx] + BAND_STEPS
        region_starts = np.maximum(start - margin, texts.bounds[text_idx])
        region_ends = np.minimum(
            start + self.items.sizes[item_idx] + margin, texts.bounds[text_idx + 1]
        )
        by_width = np.argsort(region_ends - region_starts)
        # Verify regions of similar width together to minimize padding.
        width_bucket = np.log2(region_ends - region_starts)[by_width].astype(int)
        matches = [np.empty((5, 0), np.int64)]
        for bucket in np.split(by_width, np.flatnonzero(np.diff(width_bucket)) + 1):
            for batch_slice in slice_by_size(
                (region_ends - region_starts)[bucket], _CELL_BATCH_SIZE
            ):
                batch = bucket[batch_slice]
                regions = texts.values, region_starts[batch], region_ends[batch]
                matched, edits, *span = self._verify(*regions, item_idx[batch])
                matched_texts = text_idx[batch[matched]]
                matches.append(
                    [
                        matched_texts,
                        item_idx[batch[matched]],
                        edits,
                        *(span - texts.bounds[matched_texts]),
                    ]
                )
        ranked = _distinct_columns(np.hstack(matches))
        return ranked[:, np.diff(ranked[:2], prepend=-1).any(axis=0)]

    def _verify(
        self,
        words,
        region_starts: np.ndarray,
        region_ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute each item's exact edit distance to the closest span in its region of `words`.

        Returns four rows for regions within the edit limit: region, edits, start word and end word.
        Each DP cell encodes ``edits * radix + start``, so the minimum also gives the match start.
        """
        radix = (region_ends - region_starts).max() + 1
        columns = np.arange(radix)
        positions = region_starts[:, None] + columns[:-1]
        regions = np.where(
            positions < region_ends[:, None], words.take(positions, mode="clip"), 0
        )
        cells = np.tile(columns, (len(item_idx), 1))
        active = np.arange(len(item_idx))
        pointers = self.items.bounds[item_idx]
        matches = [np.empty((4, 0), np.int64)]
        while len(active):
            substitution_costs = cells[:, :-1] + radix * (
                regions != self.items.values[pointers, None]
            )
            cells += radix
            np.minimum(cells[:, 1:], substitution_costs, out=cells[:, 1:])
            cells = (
                np.minimum.accumulate(cells - columns * radix, axis=1) + columns * radix
            )
            edits, starts = np.divmod(cells.min(axis=1), radix)
            within_limit = edits <= self.limits[item_idx[active]]
            done = within_limit & (
                pointers + 1 == self.items.bounds[item_idx[active] + 1]
            )
            if done.any():
                low = region_starts[active[done]]
                high = region_ends[active[done]]
                ends = np.minimum(low + cells[done].argmin(axis=1), high)
                matches.append([active[done], edits[done], low + starts[done], ends])
            pending = within_limit & ~done
            cells = cells[pending]
            regions = regions[pending]
            active = active[pending]
            pointers = pointers[pending] + 1
        return np.hstack(matches)

    def _edited(self, sources: np.ndarray, rng: np.random.Generator) -> RaggedArray:
        """Build probes by randomly editing items and prepending `BAND_STEPS` random words."""
        originals, probes = list(self.items), []
        for source in sources:
            words = originals[source].tolist()
            for deletions, insertions in rng.choice(
                [(1, 0), (0, 1), (1, 1)], self.limits[source]
            ):
                position = rng.integers(len(words))
                words[position : position + deletions] = rng.integers(
                    2**63, size=insertions
                ).tolist()
            probes.append(
                np.array(rng.integers(2**63, size=BAND_STEPS).tolist() + words, "u8")
            )
        return RaggedArray(
            np.concatenate(probes), sizes_to_offsets([len(probe) for probe in probes])
        )


def _find_candidates(walks: list[_RandomWalk], texts: RaggedArray) -> np.ndarray:
    """Return distinct candidates as three rows: text, item and estimated start position."""
    symbols = texts.values.astype(np.uint32)
    hits = [hit for walk in walks for hit in walk.collisions(symbols)]
    item_idx, position, offset = np.hstack([np.empty((3, 0), np.int64), *hits])
    return _distinct_columns(
        np.array([texts.owners(position), item_idx, position - offset])
    )


def _distinct_columns(matrix: np.ndarray) -> np.ndarray:
    ordered = matrix[:, np.lexsort(matrix[::-1])]
    return ordered[:, np.diff(ordered, prepend=-1).any(axis=0)]
