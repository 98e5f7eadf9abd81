import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from syncframe.llm.batches import (
    hash_shingles,
    hash_words,
    slice_by_size,
    split_words,
    word_shingles,
)
from tests.llm.texts import lowercase_ascii, split_into_words

text_lists = st.lists(st.text("aAbÉé \n\x0b\x1c ", max_size=24), max_size=6)


@given(text_lists, st.integers(1, 4))
def test_shingle_hashes_map_one_to_one_to_word_shingles(texts, width):
    hashed = hash_shingles(hash_words(pa.array(texts, pa.string())), width)
    unhashed = [word_shingles(split_words(text), width) for text in texts]
    assert hashed.sizes.tolist() == [len(shingles) for shingles in unhashed]
    pairs = set(zip(hashed.values.tolist(), sum(unhashed, [])))
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


@given(st.text())
def test_splits_words_on_ascii_whitespace_only(text):
    assert [word.decode() for word in split_words(text)] == split_into_words(
        lowercase_ascii(text)
    )


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_slices_cover_all_rows_and_respect_size_limit(sizes, limit):
    chunks = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) < limit for chunk in chunks)
