import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from syncframe.llm import varints
from syncframe.llm.backoff import (
    BackoffAutomaton,
    TrainingStats,
    extract_ngrams,
    append_end_tokens,
)
from syncframe.llm.batches import RaggedArray, sizes_to_offsets, hash_words
from syncframe.llm.language_model import score_documents
from syncframe.llm.queries import language_model_scores
from tests.llm.texts import (
    TextGenerator,
    make_documents_df,
    lowercase_ascii,
    make_edge_case_documents,
    split_into_words,
)

END_TOKEN = " "


def reference_scores(rows, order, strength):
    """Score documents by interpolating n-gram probabilities per token, without an automaton."""

    def iter_ngrams_by_token(text):
        tokens = [END_TOKEN, *split_into_words(lowercase_ascii(text)), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[end - size : end])
                for size in range(1, min(order, end) + 1)
            ]

    def is_held_out(doc_id):
        return doc_id is not None and doc_id > 0 and doc_id % 3 == 1

    train_texts = (text for doc_id, text in rows if not is_held_out(doc_id))
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams_by_token(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total_tokens = sum(unigram_counts)
    for doc_id, text in rows:
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in iter_ngrams_by_token(text):
            prob = (counts[unigram] + 0.5) / (
                total_tokens + 0.5 * (len(unigram_counts) + 1)
            )
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in counts)
            base_score = base_score + math.log10(prob)
            for ngram in higher_order_ngrams:
                prior = strength * max(counts[ngram[:-1]], 1) ** 0.75
                prob = (counts[ngram] + prior * prob) / (counts[ngram[:-1]] + prior)
            score += math.log10(prob)
        yield doc_id, is_held_out(
            doc_id
        ), n_tokens, n_known, total_tokens, base_score, score


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_smoothing_formula(shuffled, order):
    generator = TextGenerator(order)
    rows = [
        (n, " ".join(generator.words(n % 40, 12))) for n in range(150)
    ] + make_edge_case_documents(5000)
    result = score_documents(
        make_documents_df(shuffled, rows), col("doc_id") % 3 == 1, order, 2.0, 2000
    )

    def sort_key(row):
        return repr(tuple(row[:5])), row[5]

    actual = sorted(result.collect(), key=sort_key)
    expected = sorted(reference_scores(rows, order, 2), key=sort_key)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-10
    )


def test_transition_probabilities_sum_to_one_for_every_state():
    generator = TextGenerator(5)
    tokens = append_end_tokens(
        hash_words(pa.array([" ".join(generator.words(n % 9, 8)) for n in range(60)]))
    )
    ngrams_by_order = extract_ngrams(tokens, 3)
    counts = [
        np.bincount(ngrams.ending[ngrams.ending >= 0]) for ngrams in ngrams_by_order
    ]
    # Reduce the vocabulary size by one so no probability mass is reserved for unknown words.
    stats = TrainingStats(len(tokens.values), len(counts[0]) - 1)
    automaton = BackoffAutomaton(ngrams_by_order, counts, stats, strength=1)
    symbols = np.arange(automaton.alphabet)
    for state in {0, *automaton.targets}:
        _, log_probs = automaton.step(np.full(len(symbols), state), symbols)
        assert (10**log_probs).sum() == pytest.approx(1)


@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted), min_size=2)
)
def test_varint_encoding_round_trips(lists):
    numbers = RaggedArray(
        np.array(sum(lists, []), np.uint64),
        sizes_to_offsets([len(values) for values in lists]),
    )
    assert [
        values.tolist() for values in varints.unpack(varints.pack(numbers))
    ] == lists
    unpacked_tail = varints.unpack_ascending(varints.pack_ascending(numbers)[1:])
    assert [values.tolist() for values in unpacked_tail] == lists[1:]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        language_model_scores(spark, sample_dir("sf0.01")).filter("held_out").collect()
    )
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out) > 100
    )


def test_empty_training_set(spark):
    assert score_documents(make_documents_df(spark, []), lit(False)).collect() == []
    result = score_documents(make_documents_df(spark, [(1, "a b")]), lit(True))
    assert result.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
