"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns may use literals, escapes, character classes, ``.``, groups, ``|`` and greedy quantifiers,
and may begin with ``(?i)``. Anchors, lookaround and backreferences are not supported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
TEXT_SEPARATOR = b"\xff"

_LEXEME = re.compile(r"\[(?:\\.|[^\]\\])+\]|\\x..|\\.|\{\d+,?\d*\}|\(\?:|.", re.DOTALL)
_UNSUPPORTED = re.compile(r"[\^$?*+]|\\[AZbB1-9]|\{.+")
_QUANTIFIER_RANGES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_MAX_STATES = 50_000
_LANE_BYTES = 250


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, ``transitions[state, byte]`` and ``accepts[state, pattern]``."""

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def anchored(cls, pattern: str) -> Automaton:
        """Build a DFA that matches ``pattern`` anchored at the first byte."""
        return (
            _GlushkovNfa([[pattern]], backward=False).subsets(restart=False).minimised()
        )

    @classmethod
    def start_finder(cls, patterns: Sequence[Sequence[str]]) -> Automaton:
        """Build a reverse DFA that accepts a pattern at each byte where one of its matches starts.

        Each pattern is a sequence of concatenated parts, which may differ in case sensitivity.
        """
        return _GlushkovNfa(patterns, backward=True).subsets(restart=True).minimised()

    def minimised(self) -> Automaton:
        """Merge equivalent states using Moore's partition refinement."""
        table = np.unique(self.transitions, axis=1)
        representatives, groups = _group_rows(self.accepts)
        while True:
            new_representatives, new_groups = _group_rows(
                np.column_stack([groups, groups[table]])
            )
            if len(new_representatives) == len(representatives):
                return Automaton(
                    groups[self.transitions[representatives]],
                    self.accepts[representatives],
                )
            representatives = new_representatives
            groups = new_groups

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively from state 0 in one vectorised pass.
        Each lane is then rescanned from the previous lane's actual end state until it converges
        with the speculative states, usually after one byte.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        table = self.transitions.ravel()
        state = np.zeros(len(lanes), np.int32)
        lane_states = np.empty(lanes.T.shape, np.int32)
        for step, column in enumerate(lanes.T):
            lane_states[step] = state = table.take(state << 8 | column)
        states = lane_states.T.ravel()
        state_buf = memoryview(states)
        table_buf = memoryview(table)
        text = memoryview(lanes.ravel())
        for position in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while position < len(data):
                state = table_buf[state_buf[position - 1] << 8 | text[position]]
                if state == state_buf[position]:
                    break
                state_buf[position], position = state, position + 1
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none."""
        state, end = 0, start
        for position in range(start, len(data)):
            prev_state = state
            state = self.transitions.item(state, data[position])
            if self.accepts.item(state, 0):
                end = position + 1
            elif state == prev_state and (self.transitions[state] == state).all():
                break
        return end


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovNfa:
    """A Glushkov NFA, with one state per byte-matching position in the patterns."""

    def __init__(self, patterns: Sequence[Sequence[str]], backward: bool) -> None:
        self._backward = backward
        self._bytes: list[list[bool]] = [[False] * 256]
        self._follow: dict[int, set[int]] = defaultdict(set)
        self._patterns = [
            reduce(self._then, map(self._pattern, parts)) for parts in patterns
        ]
        self._link(
            [0], (position for pattern in self._patterns for position in pattern.first)
        )

    def subsets(self, restart: bool) -> Automaton:
        """Build a DFA by subset construction. With ``restart``, a match may begin at any byte."""
        byte_classes, class_ids = np.unique(
            np.array(self._bytes).T, axis=0, return_inverse=True
        )
        class_positions = [
            frozenset(np.flatnonzero(mask).tolist()) for mask in byte_classes
        ]
        restart_states = frozenset([0] if restart else [])
        subsets = [frozenset([0])]
        state_ids = {frozenset([0]): 0}
        transitions = []
        for subset in subsets:
            reachable = frozenset().union(
                *(self._follow[position] for position in subset)
            )
            targets = [
                reachable & positions | restart_states for positions in class_positions
            ]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            transitions.append([state_ids[target] for target in targets])
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    f"the patterns need over {_MAX_STATES} states; use fewer counts"
                )
        final_states = [
            frag.last | {0} if frag.optional else frag.last for frag in self._patterns
        ]
        accepts = [[bool(subset & last) for last in final_states] for subset in subsets]
        return Automaton(
            np.array(transitions, np.int32)[:, class_ids], np.array(accepts)
        )

    def _pattern(self, pattern: str) -> _Fragment:
        self._flags = re.compile(pattern.encode("ascii")).flags
        self._lexemes = [*_LEXEME.findall(pattern.removeprefix("(?i)")), ")"]
        return self._alternatives(0)[0]

    def _alternatives(self, idx: int) -> tuple[_Fragment, int]:
        """Parse the rest of a group; return its fragment and the index after its closing ``)``."""
        branches = [_Fragment()]
        while self._lexemes[idx] != ")":
            if self._lexemes[idx] == "|":
                branches, idx = [*branches, _Fragment()], idx + 1
            else:
                fragment, idx = self._repetition(idx)
                branches[-1] = self._then(branches[-1], fragment)
        firsts, lasts, optional = zip(*branches)
        return (
            _Fragment(frozenset.union(*firsts), frozenset.union(*lasts), any(optional)),
            idx + 1,
        )

    def _repetition(self, idx: int) -> tuple[_Fragment, int]:
        fragment, next_idx = self._atom(idx)
        quantifier = _QUANTIFIER_RANGES.get(
            self._lexemes[next_idx], self._lexemes[next_idx]
        )
        if not re.fullmatch(r"\{.+\}", quantifier):
            return fragment, next_idx
        bounds = quantifier[1:-1].split(",")
        min_repeats = int(bounds[0])
        copies = [
            self._atom(idx)[0] for _ in range(int(bounds[-1] or max(min_repeats, 1)))
        ]
        if not bounds[-1]:
            self._link(copies[-1].last, copies[-1].first)
        copies[min_repeats:] = [
            copy._replace(optional=True) for copy in copies[min_repeats:]
        ]
        return reduce(self._then, copies, _Fragment()), next_idx + 1

    def _atom(self, idx: int) -> tuple[_Fragment, int]:
        lexeme = self._lexemes[idx]
        if lexeme in ("(", "(?:"):
            return self._alternatives(idx + 1)
        if _UNSUPPORTED.fullmatch(lexeme):
            raise ValueError(
                f"{lexeme} is not supported in {''.join(self._lexemes[:-1])}"
            )
        regex = re.compile(lexeme.encode(), self._flags)
        position = frozenset([len(self._bytes)])
        all_bytes = (bytes([b]) for b in range(256))
        self._bytes.append(
            [b != TEXT_SEPARATOR and bool(regex.match(b)) for b in all_bytes]
        )
        return _Fragment(position, position, False), idx + 1

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self._backward:
            left, right = right, left
        self._link(left.last, right.first)
        return _Fragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )

    def _link(self, sources: Iterable[int], targets: Iterable[int]) -> None:
        targets = set(targets)
        for source in sources:
            self._follow[source] |= targets


def _group_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows; return each group's first row index and each row's group id.

    Groups are numbered in order of first appearance.
    """
    _, first_indices, groups = np.unique(
        rows, axis=0, return_index=True, return_inverse=True
    )
    representatives, groups = np.unique(first_indices[groups], return_inverse=True)
    return representatives, groups.astype(np.int32)
