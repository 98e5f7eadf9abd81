from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syncframe.llm import repeated_passages
from syncframe.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    hash_shingles,
    hash_words,
    permute_hashes,
)
from syncframe.llm.compact_windows import (
    compact_windows,
    find_overlaps_vectorized,
    find_overlaps,
    find_similar_pairs,
    find_similar_starts,
    merge_periodic_windows,
)
from syncframe.llm.repeated_passages import (
    RepetitionConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.texts import (
    TextGenerator,
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
    shingle_set,
)

small_lists = st.lists(st.integers(0, 6), max_size=30)


def expand_intervals(intervals):
    return [start for first, last in intervals for start in range(first, last + 1)]


@given(st.lists(small_lists, max_size=4), st.integers(1, 7))
def test_each_subsequence_belongs_only_to_its_min_hash_window(lists, width):
    hashes = RaggedArray(
        np.array(sum(lists, []), np.uint64),
        sizes_to_offsets([len(values) for values in lists]),
    )
    expected = [
        (start, start + hashes.values[start : start + width].argmin())
        for low, high in zip(hashes.bounds, hashes.bounds[1:])
        for start in range(low, high - width + 1)
    ]
    windows = compact_windows(hashes, width).T
    assert (
        sorted(
            (s, min_pos)
            for min_pos, *starts in windows
            for s in expand_intervals([starts])
        )
        == expected
    )


@given(small_lists, st.lists(st.integers(0, 6), min_size=1, max_size=4), small_lists)
def test_merging_periodic_windows_bounds_window_count_and_skips_only_exact_repeats(
    prefix, phrase, suffix
):
    tokens, width = prefix + phrase * 200 + suffix, 5
    hashes = RaggedArray(
        permute_hashes(np.array(tokens, np.uint64), 0), sizes_to_offsets([len(tokens)])
    )
    windows = merge_periodic_windows(compact_windows(hashes, width), hashes, width).T
    assert expand_intervals(windows[:, 1:]) == list(range(len(tokens) - width + 1))
    assert len(windows) < 80 or len(set(phrase)) < len(phrase)
    for min_pos, first, last in windows[windows[:, 2] > windows[:, 0]]:
        assert (
            tokens[min_pos + 1 : last + width]
            == tokens[first:][: last + width - min_pos - 1]
        )


@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)).map(sorted)),
    st.integers(1, 3),
)
def test_overlaps_match_brute_force_interval_counts(intervals, min_depth):
    expected = [
        start
        for start in range(21)
        if expand_intervals(intervals).count(start) >= min_depth
    ]
    assert expand_intervals(find_overlaps(intervals, min_depth)) == expected
    vectorized = find_overlaps_vectorized(
        *np.array(intervals, int).reshape(-1, 2).T, min_depth
    )
    assert list(zip(*vectorized)) == find_overlaps(intervals, min_depth)


@given(small_lists, small_lists, st.integers(1, 8))
def test_similar_starts_match_exact_jaccard_similarity(left, right, width):
    starts = range(min(len(left), len(right)) - width + 1)
    set_pairs = [(set(left[s : s + width]), set(right[s : s + width])) for s in starts]
    expected = [
        s for s, (a, b) in zip(starts, set_pairs) if 3 * len(a & b) >= 2 * len(a | b)
    ]
    assert (
        expand_intervals(find_similar_starts(left, right, width, Fraction(2, 3)))
        == expected
    )


@given(st.data(), st.integers(1, 8), st.sampled_from(["1/3", "4/5", "1"]).map(Fraction))
def test_batched_pair_verification_matches_exact_jaccard_similarity(
    data, width, threshold
):
    token = st.integers(0, 12)
    token_pair = st.tuples(token, token) | token.map(lambda x: (x, x))
    pairs = data.draw(
        st.lists(st.lists(token_pair, min_size=width, max_size=30), max_size=5)
    )
    expected = [
        (pair_index, start)
        for pair_index, pair in enumerate(pairs)
        for start in range(len(pair) - width + 1)
        for left, right in [map(set, zip(*pair[start : start + width]))]
        if len(left & right) >= threshold * len(left | right)
    ]
    pair_hashes = permute_hashes(
        np.array(sum(pairs, []), np.uint64).reshape(-1, 2).T, 0
    )
    matches = find_similar_pairs(
        *pair_hashes, np.array([len(pair) for pair in pairs], int), width, threshold
    ).T
    assert [
        (n, start) for n, *starts in matches for start in expand_intervals([starts])
    ] == expected


def test_passages_cover_all_exact_repeats_and_no_dissimilar_spans(shuffled):
    generator, span_length = TextGenerator(1), 20
    passages = [generator.words(size, 10**6) for size in (20, 21, 24, 30, 45, 60)]
    # Put fragments first so that the hashes of the full passages point to them.
    texts = [
        passage[i : i + 14] + generator.words(20, 10**6)
        for passage in passages[:3]
        for i in (0, 5, 10)
    ]
    for n in range(60):
        variant = generator.edited(passages[n % 6], n % 5 // 2)
        texts.append(
            generator.words(generator.randint(0, 15))
            + variant
            + generator.words(generator.randint(0, 15))
        )
    texts += [
        ["la"] * 60,
        ["la", "le", "lu"] * 20,
        ["la"] * 25,
        generator.words(25) * 2,
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    result = find_repeated_passages(
        make_documents_df(shuffled, rows),
        RepetitionConfig(span_length, shingle_words=2),
    )
    actual = {
        (row.doc_id, word_pos)
        for row in result.collect()
        for start, end, _ in row.passages
        for word_pos in range(start, end)
    }

    # A similar span may have a few unmatched words at either end; `shared` excludes them.
    verbatim = set()
    similar = set()
    shared = set()
    seen_spans = {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - span_length + 1):
            span = tuple(words[start : start + span_length])
            shingles = shingle_set(span, 2)
            covered = {(doc_id, start + i) for i in range(span_length)}
            if span in seen_spans:
                verbatim |= covered
            # Skip the two spans that start just before this one: they are similar, but are not repeats.
            for location, other in seen_spans.values():
                if location < (doc_id, start - 2) and 5 * len(
                    shingles & other
                ) >= 4 * len(shingles | other):
                    similar |= covered
                    bigram_starts = (
                        i for i in range(span_length) if span[i : i + 2] in other
                    )
                    shared |= {
                        (doc_id, start + i + offset)
                        for i in bigram_starts
                        for offset in (0, 1)
                    }
            seen_spans.setdefault(span, ((doc_id, start), shingles))
    assert verbatim < actual <= verbatim | similar
    assert len(actual & shared) >= 0.95 * len(shared)


def reference_repeated_words(rows, config):
    """Compare each span with enough min-hash matches to every earlier span aligned on a shared min-hash."""
    width = config.width
    positions_by_hash = defaultdict(set)
    spans = {}
    repeated = set()
    for doc_id, text in rows:
        tokens = hash_shingles(
            hash_words(pa.array([text])), config.shingle_words
        ).values
        hashes = [permute_hashes(tokens, seed) for seed in range(config.hashes)]
        for start in range(len(tokens) - width + 1):
            shingles = spans[doc_id, start] = set(
                tokens[start : start + width].tolist()
            )
            n_hash_matches, candidates = 0, set()
            for values in hashes:
                min_pos = start + int(values[start : start + width].argmin())
                earlier_positions = positions_by_hash[values[min_pos]] - {
                    (doc_id, min_pos)
                }
                positions_by_hash[values[min_pos]].add((doc_id, min_pos))
                n_hash_matches += bool(earlier_positions)
                candidates |= {
                    (source_id, pos - min_pos + start)
                    for source_id, pos in earlier_positions
                }
            candidate_sets = (spans[key] for key in candidates if key in spans)
            is_similar = (
                9 * len(shingles & other) >= 4 * (len(shingles) + len(other))
                for other in candidate_sets
            )
            if n_hash_matches >= config.agreeing and any(is_similar):
                repeated |= {(doc_id, start + i) for i in range(config.min_words)}
    return repeated


@pytest.mark.parametrize(
    "session, options",
    [("spark", {}), ("shuffled", {"origins": 1, "tile_windows": 40})],
)
def test_finds_repeated_span_regardless_of_source_variant(request, session, options):
    generator = TextGenerator(3)
    passage = generator.words(56, 10**9)
    variants = [generator.edited(passage, 3) for _ in range(300)]
    texts = variants + [generator.edited(variant, 1) for variant in variants[200:]]
    texts += [generator.words(9) + variant[3:] for variant in variants[150:160]]
    texts += [
        generator.edited(passage[:period] * (90 // period), 2)
        for period in [1, 3, 7, 30] * 2
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    docs = make_documents_df(request.getfixturevalue(session), rows)
    actual = {
        (row.doc_id, word_pos)
        for row in find_repeated_passages(docs, RepetitionConfig(**options)).collect()
        for start, end, _ in row.passages
        for word_pos in range(start, end)
    }
    expected = reference_repeated_words(rows, RepetitionConfig())
    assert len(actual) == len(expected) > 4000
    assert actual == expected


@pytest.mark.parametrize("kind", ["footer", "stutter"])
def test_skewed_min_hash_avoids_all_pairs_comparison(spark, monkeypatch, kind):
    generator = TextGenerator(4)
    excerpt_counts = []
    original_tile_passages = repeated_passages._tile_passages
    footer = generator.words(47, 10**9)
    vocabulary = generator.words(40, 10**9)

    def generate_words():
        if kind == "footer":
            return generator.words(20, 10**9) + footer + generator.words(20, 10**9)
        words_to_repeat = [
            generator.choice(vocabulary),
            "the",
            generator.choice(vocabulary),
        ]
        return [
            word for word in words_to_repeat for _ in range(generator.randint(18, 30))
        ]

    def spy_tile_passages(tiles, *args):
        excerpt_counts.append(
            tiles.agg(F.sum(F.size(tiles.columns[0]))).first()[0] or 0
        )
        return original_tile_passages(tiles, *args)

    monkeypatch.setattr(repeated_passages, "_tile_passages", spy_tile_passages)
    rows = [(n, " ".join(generate_words())) for n in range(150)]
    result = find_repeated_passages(
        make_documents_df(spark, rows), RepetitionConfig(tile_windows=30)
    )
    actual = {
        (row.doc_id, word_pos)
        for row in result.collect()
        for start, end, _ in row.passages
        for word_pos in range(start, end)
    }
    assert actual == reference_repeated_words(rows, RepetitionConfig()) != set()
    assert excerpt_counts[0] < {"footer": 2, "stutter": 40}[kind] * len(rows)


def test_periodic_prefix_before_shared_passage_does_not_inflate_excerpt_count(
    spark, monkeypatch
):
    generator = TextGenerator(5)
    excerpt_counts = []
    original_tile_passages = repeated_passages._tile_passages
    passage = generator.words(60, 10**9)

    def spy_tile_passages(tiles, *args):
        excerpt_counts.append(tiles.agg(F.sum(F.size("stretches"))).first()[0])
        return original_tile_passages(tiles, *args)

    monkeypatch.setattr(repeated_passages, "_tile_passages", spy_tile_passages)
    prefixes = [
        generator.words(30, 10**9) if n % 10 else generator.words(1, 10**9) * 30
        for n in range(150)
    ]
    rows = [(n, " ".join(prefix + passage)) for n, prefix in enumerate(prefixes)]
    result = find_repeated_passages(
        make_documents_df(spark, rows), RepetitionConfig(tile_windows=120)
    )
    actual = {
        (row.doc_id, word_pos)
        for row in result.collect()
        for start, end, _ in row.passages
        for word_pos in range(start, end)
    }
    assert actual == reference_repeated_words(rows, RepetitionConfig()) != set()
    assert excerpt_counts[0] < 20 * len(rows)


def test_removes_later_occurrences_and_keeps_first(spark):
    generator = TextGenerator(2)
    passage = generator.words(80, 10**9)
    variant = passage[:40] + ["other"] + passage[41:]
    original = " ".join(passage)
    unique = " ".join(generator.words(200, 10**9))
    rows = [
        (3, original.upper().replace(" ", "\n")),
        (1, original),
        (2, "É  " + " ".join(variant)),
    ]
    rows += [
        (4, original),
        (5, unique),
        (6, "a short copy"),
        (7, "a short copy"),
        *make_edge_case_documents(),
    ]
    docs = make_documents_df(spark, rows)
    result = remove_repeated_passages(docs)

    assert result.columns == [*docs.columns, "passages", "n_cut_words"]
    result_rows = result.collect()
    modified = [
        (row.doc_id, row.text, row.n_cut_words, *row.passages[0])
        for row in result_rows
        if row.passages
    ]
    assert to_sorted_tuples(modified) == [
        (2, "É  ", 80, 1, 81, 1),
        (3, "", 80, 0, 80, 1),
        (4, "", 80, 0, 80, 1),
        (None, "", 70, 0, 70, 9007),
    ]
    unchanged = [(row.doc_id, row.text) for row in result_rows if not row.passages]
    assert len(unchanged) == len(rows) - 4 and set(unchanged) <= set(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
