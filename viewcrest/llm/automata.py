"""Compile regular expressions into minimal deterministic finite automata (DFAs) over bytes.

Patterns may use ASCII literals, escapes, classes, `.`, groups, `|`, `?`, `*`, `+`, `{m,n}` and a
leading `(?i)`. Anchors, lookaround, backreferences and lazy quantifiers are rejected. A pattern is
converted to a position (Glushkov) automaton, determinized by subset construction, and minimized
with Moore's partition refinement.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 100_000

_LANE_BYTES = 512
_TOKEN_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?:|\{\d+(?:,\d*)?\}|.", re.DOTALL
)
_QUANTIFIER_PATTERN = re.compile(r"\{(\d+)(,?)(\d*)\}")
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_UNSUPPORTED_PATTERN = re.compile(r"[\^$?*+]|\{.*|\\[1-9AbBZz]")


@dataclass(frozen=True, eq=False)
class Automaton:
    """A table-driven DFA. State 0 is the start state; bit `i` of `accepts` denotes pattern `i`."""

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively, in lockstep, from the start state.
        Each lane is then replayed from its actual state until it converges with the speculation.
        """
        symbols = np.pad(self.byte_classes[data], (0, -len(data) % _LANE_BYTES))
        symbols_by_step = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        speculative_states = np.empty(symbols_by_step.shape, np.int32)
        state = np.zeros(symbols_by_step.shape[1], np.int32)
        for step, step_symbols in enumerate(symbols_by_step):
            state = speculative_states[step] = table.take(
                state * n_classes + step_symbols
            )
        states = np.ascontiguousarray(speculative_states.T).ravel()
        states_view = memoryview(states)
        symbols_view = memoryview(symbols)
        transition_rows = self._rows
        for lane_start in range(_LANE_BYTES, len(states), _LANE_BYTES):
            for pos in range(lane_start, lane_start + _LANE_BYTES):
                actual_state = transition_rows[states_view[pos - 1]][symbols_view[pos]]
                if actual_state == states_view[pos]:
                    break
                states_view[pos] = actual_state
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match beginning at `start`."""
        state = 0
        end = start
        byte_classes = memoryview(self.byte_classes)
        for pos in range(start, len(data)):
            state = self._rows[state][byte_classes[data[pos]]]
            if self.accepts[state]:
                end = pos + 1
            elif state == self._rows[0][byte_classes[SEPARATOR]]:
                break
        return end

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings matching `pattern`."""
    return _compile_dfa([pattern], searching_backwards=False)


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile one DFA that scans text in reverse and accepts a pattern wherever a match starts."""
    return _compile_dfa(patterns, searching_backwards=True)


class _Subpattern(NamedTuple):
    """A subpattern's first and last position sets, as bitmasks, and whether it can match empty."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionAutomatonBuilder:
    """Builds a position automaton. Position 0 is the start; all others match a single byte."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.follow = [0]
        self.of_byte = [0] * 256

    def add(self, pattern: str) -> int:
        """Add a pattern and return the bitmask of its accepting positions."""
        self.flags = re.IGNORECASE if pattern.startswith("(?i)") else re.NOFLAG
        tokens = deque(_TOKEN_PATTERN.findall(pattern.removeprefix("(?i)")))
        subpattern = self._choice(tokens)
        if tokens:
            raise ValueError(f"Unbalanced parentheses in {pattern!r}.")
        self.follow[0] |= subpattern.first
        return subpattern.last | subpattern.optional

    def _choice(self, tokens: deque) -> _Subpattern:
        subpattern = _Subpattern()
        while tokens and tokens[0] not in ("|", ")"):
            subpattern = self._join(subpattern, self._repeat(tokens))
        if tokens and tokens[0] == "|":
            tokens.popleft()
            return _Subpattern(*map(or_, subpattern, self._choice(tokens)))
        return subpattern

    def _repeat(self, tokens: deque) -> _Subpattern:
        saved_tokens = tokens.copy()
        atom = self._atom(tokens)
        quantifier = tokens and _QUANTIFIER_PATTERN.fullmatch(
            _QUANTIFIER_SHORTHANDS.get(tokens[0], tokens[0])
        )
        if not quantifier:
            return atom
        tokens.popleft()
        min_count = int(quantifier[1])
        is_unbounded = bool(quantifier[2] and not quantifier[3])
        n_copies = (
            max(min_count, 1) if is_unbounded else int(quantifier[3] or min_count)
        )
        copies = [
            self._atom(saved_tokens.copy()) if i else atom for i in range(n_copies)
        ]
        if is_unbounded:
            self._connect(copies[-1].last, copies[-1].first)
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._join, copies, _Subpattern())

    def _atom(self, tokens: deque) -> _Subpattern:
        token = tokens.popleft()
        if token in ("(", "(?:"):
            subpattern = self._choice(tokens)
            if not tokens:
                raise ValueError("A group is not closed.")
            tokens.popleft()
            return subpattern
        if _UNSUPPORTED_PATTERN.fullmatch(token) or not token.isascii():
            raise ValueError(f"A byte automaton cannot express {token!r} here.")
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for byte in re.findall(token.encode(), bytes(range(SEPARATOR)), self.flags):
            self.of_byte[ord(byte)] |= position_bit
        return _Subpattern(position_bit, position_bit, False)

    def _join(self, left: _Subpattern, right: _Subpattern) -> _Subpattern:
        if self.backwards:
            left, right = right, left
        self._connect(left.last, right.first)
        first = left.first | right.first * left.optional
        last = right.last | left.last * right.optional
        return _Subpattern(first, last, left.optional and right.optional)

    def _connect(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (position := mask.bit_length() - 1)
        mask ^= 1 << position


def _compile_dfa(patterns: Sequence[str], searching_backwards: bool) -> Automaton:
    """Build a DFA by subset construction. In search mode, every state keeps the start position."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    builder = _PositionAutomatonBuilder(searching_backwards)
    accept_masks = [builder.add(pattern) for pattern in patterns]
    class_masks = list(dict.fromkeys(builder.of_byte))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (builder.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask | searching_backwards for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; avoid counted repeats."
            )
    accepts = [
        sum(1 << i for i, mask in enumerate(accept_masks) if subset & mask)
        for subset in subsets
    ]
    byte_classes = np.array(
        [class_masks.index(mask) for mask in builder.of_byte], np.uint8
    )
    return Automaton(
        byte_classes, *_minimize_dfa(np.array(transitions), np.array(accepts))
    )


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states, preserving their order of first appearance."""
    blocks, n_blocks = accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, first_indices, inverse = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        representatives, blocks = np.unique(
            first_indices[inverse.ravel()], return_inverse=True
        )
        if len(representatives) == n_blocks:
            return (
                blocks[transitions[representatives]].astype(np.int32),
                accepts[representatives],
            )
        n_blocks = len(representatives)
