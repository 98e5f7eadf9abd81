"""An n-gram backoff language model implemented as a weighted automaton with failure arcs.

Each state is a context seen in the training text. Each training n-gram is an arc out of its
context, weighted by its smoothed log-probability. If a state has no arc for the next token, its
failure arc drops the oldest word of the context and applies the backoff weight. The root (the
empty context) has an arc for every token.

Smoothing uses a Dirichlet prior on the next lower order. With c denoting counts,

    P(w | h) = (c(hw) + a(h) P(w | h')) / (c(h) + a(h)),    a(h) = strength * c(h) ** 0.75,

so the backoff weight is a(h) / (c(h) + a(h)). The prior grows with c(h) like the number of distinct
words following h, but only requires counts. The root uses additive smoothing of 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from syncframe.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    extend_hashes,
    concat_ranges,
)

# Terminates every text and serves as the context for the first word of the next one.
END_TOKEN = 0x454E44
ROOT_STATE = 0
SMOOTHING_COUNT = 0.5
PRIOR_EXPONENT = 0.75

_LANE_TOKENS = 128


@dataclass(frozen=True)
class TrainingStats:
    """Token count and vocabulary size of the training corpus."""

    tokens: int
    vocabulary: int

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING_COUNT) / (
            self.tokens + SMOOTHING_COUNT * (self.vocabulary + 1)
        )


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a batch of texts, with IDs assigned in hash order.

    `ending` maps each token position to the ID of the n-gram ending there, or -1 if it would start
    before the preceding `END_TOKEN`. `example` holds one such position for each n-gram.
    """

    hashes: np.ndarray
    ending: np.ndarray
    example: np.ndarray


def append_end_tokens(words: RaggedArray) -> RaggedArray:
    return RaggedArray(
        np.insert(words.values, words.bounds[1:], END_TOKEN),
        sizes_to_offsets(words.sizes + 1),
    )


def extract_ngrams(tokens: RaggedArray, max_order: int) -> list[NGrams]:
    """Extract the n-grams of each order from 1 to `max_order`."""
    offsets = concat_ranges(np.zeros(len(tokens), np.int64), tokens.sizes)
    orders, hashes = [], tokens.values
    for length in range(1, max_order + 1):
        if orders:
            hashes = extend_hashes(np.roll(hashes, 1), tokens.values)
        positions = np.flatnonzero(offsets + 2 >= length)
        unique_hashes, ngram_ids = np.unique(hashes[positions], return_inverse=True)
        ending = np.full(len(hashes), -1, np.int32)
        example = np.empty(len(unique_hashes), np.int32)
        ending[positions], example[ngram_ids] = ngram_ids, positions
        orders.append(NGrams(unique_hashes, ending, example))
    return orders


class BackoffAutomaton:
    """The subset of the model reachable from a batch of texts, built from n-gram training counts.

    Symbols are unigram IDs. Weights are base-10 logarithms.
    """

    def __init__(
        self,
        orders: list[NGrams],
        counts: list[np.ndarray],
        stats: TrainingStats,
        strength: float,
    ):
        unigrams, self.order = orders[0], len(orders)
        self.alphabet = len(unigrams.hashes)
        end_symbol = np.searchsorted(unigrams.hashes, np.uint64(END_TOKEN))
        # State IDs are assigned consecutively by n-gram order. The highest order has no states.
        first_state = 1 + sizes_to_offsets(
            [len(ngrams.hashes) for ngrams in orders[:-1]]
        )
        self.failure = np.full(first_state[-1], ROOT_STATE)
        self.backoff = np.zeros(first_state[-1])

        source = suffix_state = np.full(self.alphabet, ROOT_STATE)
        probability = stats.unigram_probability(counts[0])
        arcs = []
        for level, (ngrams, count) in enumerate(zip(orders, counts)):
            symbol = unigrams.ending[ngrams.example]
            if level:
                lower_ids = orders[level - 1].ending
                context = lower_ids[ngrams.example - 1]
                suffix = lower_ids[ngrams.example]
                context_count = counts[level - 1][context]
                prior = _prior_weight(context_count, strength)
                probability = (count + prior * probability[suffix]) / (
                    context_count + prior
                )
                source = first_state[level - 1] + context
                suffix_state = suffix_state[suffix]
            if level + 1 < self.order:
                states = first_state[level] + np.arange(len(count))
                prior = _prior_weight(count, strength)
                self.failure[states] = suffix_state
                self.backoff[states] = np.log10(prior / (count + prior))
                # Each arc targets the longest known context. Contexts never cross an end token.
                suffix_state = np.where(
                    (count > 0) & ((symbol != end_symbol) | (level == 0)),
                    states,
                    suffix_state,
                )
            has_arc = (count > 0) | (level == 0)
            labels = source[has_arc] * self.alphabet + symbol[has_arc]
            arcs.append((labels, np.log10(probability[has_arc]), suffix_state[has_arc]))
        labels, weights, targets = map(np.concatenate, zip(*arcs))
        by_label = np.argsort(labels)
        self.labels = labels[by_label]
        self.weights = weights[by_label]
        self.targets = targets[by_label]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per state, backing off as needed. Return new states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            query_labels = states[pending] * self.alphabet + symbols[pending]
            arcs = np.searchsorted(self.labels, query_labels, side="right") - 1
            found = self.labels[arcs] == query_labels
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.backoff[states[pending]]
            states[pending] = self.failure[states[pending]]
        return states, weights

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each symbol when scoring complete texts from left to right.

        The state depends only on the last `order` - 1 symbols, so the input is split into lanes
        that advance in parallel, each warmed up on that many preceding symbols.
        """
        lane_starts = np.arange(0, len(symbols), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for offset in range(1 - self.order, _LANE_TOKENS):
            states, step_weights = self.step(
                states, symbols.take(lane_starts + offset, mode="wrap")
            )
            if offset >= 0:
                weights[:, offset] = step_weights
        return weights.ravel()[: len(symbols)]


def _prior_weight(counts: np.ndarray, strength: float) -> np.ndarray:
    return strength * np.maximum(counts, 1) ** PRIOR_EXPONENT
