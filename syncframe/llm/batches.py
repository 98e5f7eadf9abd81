"""Working on Arrow batches of texts inside a task, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from syncframe.llm.corpus import sanitize_utf8

SLICE_BYTES = 1 << 20

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class RaggedArray:
    """Several sequences in one array: the i-th is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[low:high] for low, high in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The number of the sequence that holds each place of `values`."""
        return np.searchsorted(self.bounds, places, side="right") - 1


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where sequences of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def as_byte_sequences(values: pa.Array) -> RaggedArray:
    """A view of the bytes of strings or binaries that are not null."""
    _, offsets, data = values.cast(pa.binary()).buffers()
    bounds = np.frombuffer(offsets, np.int32, values.offset + len(values) + 1)[
        values.offset :
    ]
    return RaggedArray(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to less than `limit` plus the size of one row."""
    firsts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (slice(low, high) for low, high in pairwise([*firsts.tolist(), len(sizes)]))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def map_texts(
    column: str,
    start_task: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply the function that `start_task` makes, once per task, to slices of `readable_text`."""

    @arrow_udf(result_type)
    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start_task()
        for batch in batches:
            for run in slice_texts(batch, slice_bytes):
                yield work(batch[run].cast(pa.string()))

    return over_texts(sanitize_utf8(column))


def iter_struct_rows(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Each list of structs as a list of tuples; a null list is empty."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    for low, high in pairwise(
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    ):
        yield list(zip(*(field[low:high].tolist() for field in fields)))


def split_words(text: str) -> list[bytes]:
    """The words of a text: runs without ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split()


def word_shingles(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    """Every run of `width` words. Fewer words make one shingle, and no words none."""
    return list(zip(*(words[skip:] for skip in range(min(width, len(words))))))


def hash_words(texts: pa.Array) -> RaggedArray:
    """`split_words` for many texts at once, with each word as a 64-bit hash."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    indices = words.indices.to_numpy()
    bounds = lists.offsets.to_numpy()
    blanks = np.flatnonzero(indices == words.dictionary.index("").as_py())
    return RaggedArray(
        hashes[np.delete(indices, blanks)], bounds - np.searchsorted(blanks, bounds)
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """`word_shingles` for many texts at once, with each shingle as a 64-bit hash."""
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    count = max(len(padded) - width + 1, 0)
    hashes = padded[:count]
    for skip in range(1, width):
        hashes = extend_hashes(hashes, padded[skip : skip + count])
    sizes = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    starts = words.bounds[:-1] + np.arange(len(words)) * (width - 1)
    return RaggedArray(hashes[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def extend_hashes(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more word is appended to each."""
    return prefixes * np.uint64(_MIX_1) + words


def permute_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random permutation of 64-bit values, another one for each seed."""
    mixed = hashes + np.uint64((seed + 1) * _GOLDEN % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_1)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_2)
    return mixed ^ (mixed >> 31)
