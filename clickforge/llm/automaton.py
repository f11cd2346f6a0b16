"""Compiling rule patterns into one deterministic automaton.

The patterns are parsed, turned into the positions of their characters, determinised by
subset construction and minimised, so that one table look-up for each byte follows all
rules at once.  Patterns may hold literals, ``\\xHH`` and other escaped characters, classes
such as ``[^A-Z_]``, groups, ``|``, and the repetitions ``? * + {n}``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class _Node:
    """Part of a pattern over numbered positions: what it can start and end with."""

    def __init__(self, first: frozenset, last: frozenset, empty: bool) -> None:
        self.first, self.last, self.empty = first, last, empty


class _Pattern:
    """The positions of a pattern, the bytes that each accepts, and what may follow it."""

    def __init__(self, text: str, ignore_case: bool, backwards: bool) -> None:
        self.text, self.at, self.ignore_case, self.backwards = text, 0, ignore_case, backwards
        self.accepts: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        self.root = self._choice()
        if self.at < len(text):
            raise ValueError(f"unexpected {text[self.at]!r} in pattern {text!r}")

    def _peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def _choice(self) -> _Node:
        node = self._sequence()
        while self._peek() == "|":
            self.at += 1
            other = self._sequence()
            node = _Node(node.first | other.first, node.last | other.last,
                         node.empty or other.empty)
        return node

    def _join(self, a: _Node, b: _Node) -> _Node:
        if self.backwards:
            a, b = b, a
        for p in a.last:
            self.follow[p] |= b.first
        return _Node(a.first | b.first if a.empty else a.first,
                     a.last | b.last if b.empty else b.last, a.empty and b.empty)

    def _sequence(self) -> _Node:
        node = _Node(frozenset(), frozenset(), True)
        while self._peek() not in ("", "|", ")"):
            node = self._join(node, self._repeated())
        return node

    def _repeated(self) -> _Node:
        begin = self.at
        node = self._single()
        mark = self._peek()
        if mark == "{":
            times = int(self.text[self.at + 1:self.text.index("}", self.at)])
            after = self.text.index("}", self.at) + 1
            for _ in range(times - 1):
                self.at = begin
                node = self._join(node, self._single())
            self.at = after
        elif mark in ("?", "*", "+") and mark:
            self.at += 1
            if mark in "*+":
                for p in node.last:
                    self.follow[p] |= node.first
            node = _Node(node.first, node.last, node.empty or mark in "?*")
        return node

    def _single(self) -> _Node:
        char = self._peek()
        if char == "(":
            self.at += 1
            node = self._choice()
            self.at += 1
            return node
        accepted = self._class() if char == "[" else {self._character()}
        if self.ignore_case:
            accepted |= {b ^ 32 for b in accepted if chr(b & ~32) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
        self.accepts.append(frozenset(accepted))
        self.follow.append(set())
        only = frozenset([len(self.accepts) - 1])
        return _Node(only, only, False)

    def _character(self) -> int:
        char = self.text[self.at]
        self.at += 1
        if char == "\\":
            char = self.text[self.at]
            self.at += 1
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        return ord(char)

    def _class(self) -> set[int]:
        self.at += 1
        negated = self._peek() == "^"
        self.at += negated
        found: set[int] = set()
        while self._peek() != "]":
            low = high = self._character()
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self._character()
            found |= set(range(low, high + 1))
        self.at += 1
        return set(range(256)) - found if negated else found


class Automaton:
    """Transitions ``table[state, byte]`` and, for each state, the patterns that end there.

    State 0 is dead and state 1 the start.  ``anywhere`` lets a match begin at every byte;
    ``backwards`` reads the text from its end.
    """

    def __init__(self, patterns: list[tuple[str, bool]], anywhere: bool = True,
                 backwards: bool = False) -> None:
        parsed = [_Pattern(p, ignore_case, backwards) for p, ignore_case in patterns]
        offsets = np.cumsum([0, *(len(p.accepts) for p in parsed)]).tolist()
        accepts = [a for p in parsed for a in p.accepts]
        follow = [frozenset(q + o for q in f)
                  for p, o in zip(parsed, offsets, strict=False) for f in p.follow]
        start = frozenset(q + o for p, o in zip(parsed, offsets, strict=False)
                          for q in p.root.first)
        final = {q + o: i for i, (p, o) in enumerate(zip(parsed, offsets, strict=False))
                 for q in p.root.last}
        # bytes that no position tells apart share a column
        kinds = np.zeros((256, max(1, len(accepts))), bool)
        for i, a in enumerate(accepts):
            kinds[sorted(a), i] = True
        _, sample, column = np.unique(kinds, axis=0, return_index=True, return_inverse=True)
        # subset construction: a state is the set of positions just read
        states: dict[frozenset, int] = {frozenset([-1]): 0, frozenset(): 1}
        todo, rows = [frozenset()], [[0] * len(sample)]
        while todo:
            here = todo.pop(0)
            nexts = frozenset().union(*(follow[q] for q in here))
            if anywhere or not here and states[here] == 1:
                nexts |= start
            row = []
            for byte in sample.tolist():
                there = frozenset(q for q in nexts if byte in accepts[q])
                if not there and not anywhere:
                    row.append(0)
                    continue
                if there not in states:
                    states[there] = len(states)
                    todo.append(there)
                row.append(states[there])
            rows.append(row)
        ends = [frozenset(final[q] for q in s if q in final) for s in states]
        self._minimise(np.asarray(rows), ends, column.ravel())

    def _minimise(self, rows: np.ndarray, ends: list[frozenset], column: np.ndarray) -> None:
        """Merge the states that no text tells apart, by refining groups of states."""
        kinds = {e: i for i, e in enumerate(dict.fromkeys(ends))}
        group = np.array([kinds[e] for e in ends])
        while True:
            told = np.column_stack([group, group[rows]])
            _, first, finer = np.unique(told, axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if len(first) == len(np.unique(group)):
                break
            group = finer
        order = [int(finer[0]), *([int(finer[1])] if finer[1] != finer[0] else [])]
        order += [g for g in range(len(first)) if g not in order]
        number = np.empty(len(first), np.int64)
        number[order] = np.arange(len(order))
        self.start = int(number[finer[1]])
        self.table = number[finer[rows[first[order]]]][:, column].astype(np.int32)
        self.ends = [tuple(sorted(ends[first[g]])) for g in order]

    def longest(self, data: bytes, at: int, step: int = 1) -> int:
        """Length of the longest match that begins at ``at`` and goes on by ``step``, or -1."""
        state, length, best = self.start, 0, 0 if self.ends[self.start] else -1
        while 0 <= at < len(data):
            state = self.table[state, data[at]]
            if not state:
                break
            length += 1
            at += step
            if self.ends[state]:
                best = length
        return best


class _Found(tuple):
    """Takes the place of a row of transitions where patterns end: it stops the inner loop."""

    state: int


class Scanner:
    """Runs an automaton over texts, one look-up for each byte."""

    def __init__(self, automaton: Automaton) -> None:
        self.ends = automaton.ends
        self.rows: list[list] = [[] for _ in automaton.ends]
        stops: list = list(self.rows)
        for state, ends in enumerate(self.ends):
            if ends:
                stops[state] = _Found()
                stops[state].state = state
        for row, targets in zip(self.rows, automaton.table.tolist(), strict=True):
            row.extend(stops[t] for t in targets)
        self.start = self.rows[automaton.start]

    def ends_in(self, data: bytes) -> Iterator[tuple[int, tuple[int, ...]]]:
        """(index of the last byte, patterns) of each place where patterns end."""
        row, rest, n = self.start, iter(data), len(data)
        while True:
            try:
                for byte in rest:
                    row = row[byte]
            except IndexError:  # the row before this byte was a _Found
                yield n - rest.__length_hint__() - 2, self.ends[row.state]
                row = self.rows[row.state][byte]
                continue
            if isinstance(row, _Found):
                yield n - 1, self.ends[row.state]
            return
