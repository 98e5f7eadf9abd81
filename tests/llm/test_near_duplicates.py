from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from syncframe.llm.minhash import (
    RING_BITS,
    CirculantMinHash,
    parity_sketch,
    find_candidate_pairs,
)
from syncframe.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.texts import (
    TextGenerator,
    make_documents_df,
    to_sorted_tuples,
    lowercase_ascii,
    make_edge_case_documents,
    shingle_set,
    split_into_words,
)


def corpus():
    """Build exact duplicates, near-threshold variants, a transitive chain and texts sharing only a passage."""
    generator = TextGenerator(1)
    base_words = generator.words(100)
    passage = generator.words(40)
    chain = generator.words(400, 10**9)
    texts = [base_words] * 30 + [generator.edited(base_words, n % 9) for n in range(90)]
    texts += [passage + generator.words(4 + n % 6) for n in range(40)]
    texts += [chain[start : start + 80] for start in range(0, 300, 8)]
    texts += [generator.words(n) for n in range(1, 20)]
    # With two-word shingles, Jaccard similarity is exactly 0.8 for the first pair and just below for the second.
    texts += [list("abcde"), list("abcdef"), list("klmn"), list("klmno")]
    generator.shuffle(texts)
    return [
        (n, " ".join(words)) for n, words in enumerate(texts)
    ] + make_edge_case_documents()


def brute_force_groups(rows, width):
    shingle_sets = [
        shingle_set(split_into_words(lowercase_ascii(text)), width) for _, text in rows
    ]
    groups = [{n} for n in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return shingle_sets, groups


def min_group_id(rows, group):
    return min((rows[n][0] for n in group if rows[n][0] is not None), default=None)


def test_groups_match_brute_force_when_buckets_span_many_tiles(shuffled):
    rows = corpus()
    expected = [
        (
            doc_id,
            len(shingles),
            min_group_id(rows, group),
            min_group_id(rows, group) == doc_id,
        )
        for (doc_id, _), shingles, group in zip(rows, *brute_force_groups(rows, 2))
    ]
    result = group_near_duplicates(
        make_documents_df(shuffled, rows), SimilarityConfig(2, tile_nodes=3)
    )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = corpus()
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs).collect()
    groups = set(map(frozenset, brute_force_groups(rows, 5)[1]))
    assert to_sorted_tuples(row[:1] for row in deduplicated) == to_sorted_tuples(
        [min_group_id(rows, group)] for group in groups
    )
    assert set(deduplicated) <= set(docs.collect())


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signatures_rotate_one_permutation_and_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    hasher = CirculantMinHash(bands=100, rows=6)
    left = hasher.signature(elements[:800])
    right = hasher.signature(elements[200:])
    positions = hasher.scatter[elements[:800] >> (64 - RING_BITS)]
    assert [np.roll(hasher.ranks, -k)[positions].min() for k in (0, 1, 599)] == [
        *left[[0, 1, 599]]
    ]
    assert (left == right).mean() == pytest.approx(0.6, abs=0.06)


@pytest.mark.parametrize("spanning", [True, False])
@pytest.mark.parametrize("size", [5, 65, 70, 300, 5000])
def test_sketches_keep_pairs_at_threshold_and_prune_dissimilar_pairs(size, spanning):
    elements = np.random.default_rng(size).integers(
        2**64, size=2 * size, dtype=np.uint64
    )
    hash_sets = [
        elements[:size],
        elements[: size * 4 // 5],
        elements[size // 2 :][:size],
    ]
    members = [
        (n, n, len(hashes), parity_sketch(hashes)) for n, hashes in enumerate(hash_sets)
    ]
    assert list(find_candidate_pairs(members, Fraction(4, 5), spanning)) == [(0, 1)]
