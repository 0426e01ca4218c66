"""Infers the format of credentials as a probabilistic automaton, with ALERGIA (Carrasco and Oncina, 1994)."""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

# A symbol is either one of these character classes, matching any character in it, or a single literal character.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# Minimum length, example count and fraction of examples for a prefix to be treated as a literal format marker.
_MARK_CHARACTERS = 2
_MARK_EXAMPLES = 3
_MARK_SHARE = 0.1


@dataclass(slots=True, eq=False)
class _State:
    """An automaton state with its termination count and per-symbol transition counts."""

    ends: int = 0
    leaving: Counter[str] = field(default_factory=Counter)
    next: dict[str, "_State"] = field(default_factory=dict)

    @property
    def visits(self) -> int:
        return self.ends + self.leaving.total()


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions (character to log-probability and next state) and termination log-probabilities."""

    steps: Sequence[dict[str, tuple[float, int]]]
    stops: Sequence[float]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 1e-4) -> "Automaton":
        """Build a prefix tree of the distinct examples and merge states that are compatible under a Hoeffding test.

        Frontier states are processed most frequent first. Each is merged into the first compatible red (finalised)
        state, or promoted to red if there is none.
        """
        red_states = [_build_prefix_tree(_generalise_examples(sorted(set(examples))))]
        while frontier := [
            (s, symbol)
            for s in red_states
            for symbol, child in s.next.items()
            if child not in red_states
        ]:
            parent, symbol = max(frontier, key=lambda edge: edge[0].leaving[edge[1]])
            child = parent.next[symbol]
            merge_target = next(
                (
                    state
                    for state in red_states
                    if _are_compatible(state, child, significance)
                ),
                None,
            )
            if merge_target is None:
                red_states.append(child)
            else:
                parent.next[symbol] = merge_target
                _merge_subtree(merge_target, child)
        transitions = [
            {
                char: (
                    math.log(state.leaving[symbol] / state.visits / len(symbol)),
                    red_states.index(child),
                )
                for symbol, child in sorted(
                    state.next.items(), key=lambda edge: -len(edge[0])
                )
                for char in symbol
            }
            for state in red_states
        ]
        return cls(
            transitions,
            [
                math.log(state.ends / state.visits) if state.ends else -math.inf
                for state in red_states
            ],
        )

    def log_likelihood(self, text: str) -> float:
        """Return the log-probability of generating exactly ``text``, or ``-inf`` if the automaton rejects it."""
        log_prob, state = 0.0, 0
        for char in text:
            if (transition := self.steps[state].get(char)) is None:
                return -math.inf
            log_prob = log_prob + transition[0]
            state = transition[1]
        return log_prob + self.stops[state]


def _generalise_examples(examples: Sequence[str]) -> Iterator[list[str]]:
    """Yield each example as symbols: literals for its longest frequent prefix, character classes for the rest."""
    prefix_counts = Counter(
        example[:end]
        for example in examples
        for end in range(_MARK_CHARACTERS, len(example) + 1)
    )
    min_support = max(_MARK_EXAMPLES, _MARK_SHARE * len(examples))
    for example in examples:
        prefix_len = max(
            (
                end
                for end in range(len(example) + 1)
                if prefix_counts[example[:end]] >= min_support
            ),
            default=0,
        )
        yield [
            *example[:prefix_len],
            *(_CHAR_TO_CLASS.get(char, char) for char in example[prefix_len:]),
        ]


def _build_prefix_tree(examples: Iterable[Sequence[str]]) -> _State:
    root = _State()
    for symbols in examples:
        state = root
        for symbol in symbols:
            state.leaving[symbol] += 1
            state = state.next.get(symbol) or state.next.setdefault(symbol, _State())
        state.ends += 1
    return root


def _are_compatible(red_state: _State, subtree: _State, significance: float) -> bool:
    """Return whether two states, and all pairs reachable from them by the same symbols, pass the Hoeffding test."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, subtree)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.visits, right.visits
        counts = [
            (left.ends, right.ends),
            *((left.leaving[s], right.leaving[s]) for s in left.next | right.next),
        ]
        if any(
            abs(a / n_left - b / n_right)
            > bound_factor * (n_left**-0.5 + n_right**-0.5)
            for a, b in counts
        ):
            return False
        # Visit counts never increase with depth, and the test cannot reject below bound_factor^2 visits.
        if n_right > bound_factor**2:
            stack += [
                (left.next[symbol], child)
                for symbol, child in right.next.items()
                if symbol in left.next
            ]
    return True


def _merge_subtree(red_state: _State, subtree: _State) -> None:
    """Merge ``subtree`` into ``red_state``, summing counts along matching transitions and attaching new branches."""
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.ends += source.ends
        target.leaving.update(source.leaving)
        for symbol, child in source.next.items():
            if target.next.setdefault(symbol, child) is not child:
                stack.append((target.next[symbol], child))
