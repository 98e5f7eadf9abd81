"""Probabilistic automaton inference from example strings (ALERGIA; Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree with a frequency count on each arc. An arc is labeled
with a literal character where the examples agree, and with a character class elsewhere, so that
random characters do not fragment the counts. States whose suffix distributions are
indistinguishable under a Hoeffding test are then merged. Fixed substrings remain chains of states,
while random substrings collapse into loops.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

END_SYMBOL = ""
# Minimum count and fraction of a state's examples required for a character to get a literal arc.
LITERAL_EXAMPLES, LITERAL_SHARE = 10, 0.3


def class_of(character: str) -> str:
    """Return the character class: "digit", "upper", "lower", or else the character itself."""
    if character.isdigit():
        return "digit"
    return (
        "upper"
        if character.isupper()
        else "lower" if character.islower() else character
    )


def char_log_probs_by_class(counts: Counter) -> dict[str, float]:
    """Return the log2 probability of each character, given its class."""
    totals = Counter()
    for character, count in counts.items():
        totals[class_of(character)] += count
    return {
        char: math.log2(count / totals[class_of(char)])
        for char, count in counts.items()
    }


@dataclass(frozen=True)
class Automaton:
    """Probabilistic automaton starting at state 0. Each arc is (log2 probability, next state)."""

    arcs: list[dict[str, tuple[float, int]]]
    within_class: dict[str, float]

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of generating exactly `text`, or -inf if it is rejected."""
        state, log_prob = 0, 0.0
        for symbol in (*text, END_SYMBOL):
            if symbol not in self.arcs[state]:
                log_prob = log_prob + self.within_class.get(symbol, -math.inf)
                symbol = class_of(symbol)
            if symbol not in self.arcs[state]:
                return -math.inf
            weight, state = self.arcs[state][symbol]
            log_prob += weight
        return log_prob


@dataclass(eq=False)
class _State:
    visits: int = 0
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Sequence[str], significance: float = 0.001) -> Automaton:
    """Learn an automaton from `examples`. A lower `significance` merges states more readily."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    root, class_char_counts = _build_prefix_tree(sorted(examples))
    states = [root]
    while frontier := [
        (parent, symbol)
        for parent in states
        for symbol, child in parent.children.items()
        if child not in states
    ]:
        parent, symbol = max(frontier, key=lambda arc: arc[0].counts[arc[1]])
        state = parent.children[symbol]
        # A rarely visited state is compatible with any other, so try the most visited first.
        candidates = sorted(reversed(states), key=lambda target: -target.visits)
        target = next(
            (target for target in candidates if _are_compatible(target, state, margin)),
            None,
        )
        if target is None:
            states.append(state)
        else:
            parent.children[symbol] = target
            _merge_states(target, state)
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    arcs = [_weighted_arcs(state, state_ids) for state in states]
    return Automaton(arcs, char_log_probs_by_class(class_char_counts))


def _build_prefix_tree(examples: Sequence[str]) -> tuple[_State, Counter]:
    """Return the prefix tree's root and the counts of characters consumed by class arcs."""
    root, class_char_counts = _State(), Counter()
    stack = [(root, examples, 0)]
    while stack:
        state, state_examples, depth = stack.pop()
        characters = [example[depth : depth + 1] for example in state_examples]
        char_counts = Counter(characters)
        branches = defaultdict(list)
        for example, symbol in zip(state_examples, characters):
            if char_counts[symbol] < max(
                LITERAL_EXAMPLES, LITERAL_SHARE * len(state_examples)
            ):
                class_char_counts[symbol] += 1
                symbol = class_of(symbol)
            branches[symbol].append(example)
        state.visits = len(state_examples)
        for symbol, branch in branches.items():
            state.counts[symbol] = len(branch)
            if symbol != END_SYMBOL:
                state.children[symbol] = _State()
                stack.append((state.children[symbol], branch, depth + 1))
    return root, class_char_counts


def _are_compatible(target: _State, source: _State, margin: float) -> bool:
    pairs = [(target, source)]
    while pairs:
        left, right = pairs.pop()
        tolerance = margin * (left.visits**-0.5 + right.visits**-0.5)
        if tolerance >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            difference = (
                left.counts[symbol] / left.visits - right.counts[symbol] / right.visits
            )
            if abs(difference) > tolerance:
                return False
        shared = left.children.keys() & right.children.keys()
        pairs.extend(
            (left.children[symbol], right.children[symbol]) for symbol in shared
        )
    return True


def _merge_states(target: _State, source: _State) -> None:
    pairs = [(target, source)]
    while pairs:
        dst, src = pairs.pop()
        dst.visits += src.visits
        dst.counts.update(src.counts)
        for symbol, child in src.children.items():
            if dst.children.setdefault(symbol, child) is not child:
                pairs.append((dst.children[symbol], child))


def _weighted_arcs(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    return {
        symbol: (
            math.log2(count / state.visits),
            state_ids[state.children.get(symbol, state)],
        )
        for symbol, count in state.counts.items()
    }
