"""Secret scans with one deterministic automaton for all rules.

Every rule's regular expression becomes a small automaton by subset
construction, with states ordered as a leftmost, greedy search prefers them.
The rules' automata run side by side as one: a combined state is a tuple of
their states. After minimisation it is a plain array of transitions, and a
text is scanned in a single pass over its bytes. A transition that ends a
match names the rules that matched; the automaton of the reversed expression
then walks back from there to the start.

Matches of one rule don't overlap; those of different rules may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES = range(256)
END = 256  # stands for the end of the text


@dataclass(frozen=True)
class Rule:
    """``pattern`` is an ASCII expression of literals, sets, groups, alternatives and repeats.

    A match counts only if ``group`` (0: all of it) has at least ``least``
    characters; the text of one that doesn't is passed over all the same.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class _Program:
    """An expression as steps: a set of bytes to read, alternatives to try in order, or the match."""

    def __init__(self, pattern: str, reverse: bool = False):
        self.reverse = reverse
        self.steps: list[tuple[str, object]] = []
        self._sequence(_parser.parse(pattern), False)
        self.steps.append(("match", None))

    def _sequence(self, parsed, fold: bool) -> None:
        for kind, value in reversed(list(parsed)) if self.reverse else parsed:
            self._step(kind, value, fold)

    def _step(self, kind, value, fold: bool) -> None:
        steps = self.steps
        if kind is op.SUBPATTERN:
            self._sequence(value[3], fold or bool(value[1] & re.IGNORECASE))
        elif kind is op.BRANCH:
            exits = []
            for i, branch in enumerate(value[1]):
                at = len(steps)
                last = i == len(value[1]) - 1
                steps.append(("try", None))
                self._sequence(branch, fold)
                exits.append(len(steps))
                steps.append(("try", None))
                steps[at] = ("try", (at + 1,) if last else (at + 1, len(steps)))
            for at in exits:
                steps[at] = ("try", (len(steps),))
        elif kind is op.MAX_REPEAT:
            least, most, body = value
            for _ in range(least):
                start = len(steps)
                self._sequence(body, fold)
            if most is op.MAXREPEAT:
                if not least:
                    start = len(steps)
                    steps.append(("try", None))
                    self._sequence(body, fold)
                    steps.append(("try", (start,)))
                    steps[start] = ("try", (start + 1, len(steps)))
                else:
                    steps.append(("try", (start, len(steps) + 1)))
            else:
                optional = []
                for _ in range(most - least):
                    optional.append(len(steps))
                    steps.append(("try", None))
                    self._sequence(body, fold)
                for at in optional:
                    steps[at] = ("try", (at + 1, len(steps)))
        else:
            steps.append(("read", self._set(kind, value, fold)))

    def _set(self, kind, value, fold: bool) -> frozenset[int]:
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.RANGE:
            found = set(range(value[0], value[1] + 1))
        elif kind is op.IN and value[0][0] is not op.NEGATE:
            found = set().union(*(self._set(k, v, fold) for k, v in value))
        else:
            raise ValueError(f"rules can't use {kind}")
        if fold:
            found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper()) if chr(b).isascii()}
        return frozenset(found)

    def reach(self, starts: list[int], first_match: bool) -> tuple[int, ...]:
        """The reading steps and the match that ``starts`` lead to, best first; none after a match if that decides."""
        found: dict[int, None] = {}
        seen, todo = set(), starts[::-1]
        while todo:
            at = todo.pop()
            if at in seen:
                continue
            seen.add(at)
            kind, value = self.steps[at]
            if kind == "try":
                todo.extend(reversed(value))
            else:
                found[at] = None
                if kind == "match" and first_match:
                    break
        return tuple(found)

    def after(self, state: tuple[int, ...], byte: int) -> list[int]:
        return [at + 1 for at in state if self.steps[at][0] == "read" and byte in self.steps[at][1]]

    def matches(self, state: tuple[int, ...]) -> bool:
        return len(self.steps) - 1 in state


def _forward(pattern: str) -> tuple[np.ndarray, np.ndarray]:
    """Next state by state and byte of a search for ``pattern``, and whether a match ended before that byte."""
    program = _Program(pattern)
    start = program.reach([0], True)
    if program.matches(start):
        raise ValueError(f"{pattern} matches the empty text")
    states, table, ended = {start: 0}, [], []
    for state in (todo := [start]):
        table.append([])
        ended.append([])
        for byte in (*BYTES, END):
            read = program.after(state, byte)
            over = program.matches(state) and not read
            if over:
                read = program.after(start, byte)
            following = program.reach(read + [0], True) if over or not program.matches(state) else program.reach(read, True)
            if program.matches(state) and not over and not program.matches(following):
                raise ValueError(f"{pattern} can go on after a match without matching again")
            if following not in states:
                states[following] = len(todo)
                todo.append(following)
            table[-1].append(states[following])
            ended[-1].append(over)
    return np.array(table), np.array(ended)


def _backward(pattern: str) -> tuple[list[list[int]], list[bool]]:
    """The automaton of the reversed expression: next state (-1: none) by state and byte, and whether a state matches."""
    program = _Program(pattern, reverse=True)
    start = tuple(sorted(program.reach([0], False)))
    states, table = {start: 0}, []
    for state in (todo := [start]):
        table.append([])
        for byte in BYTES:
            following = tuple(sorted(program.reach(program.after(state, byte), False)))
            if following and following not in states:
                states[following] = len(todo)
                todo.append(following)
            table[-1].append(states[following] if following else -1)
    return table, [program.matches(state) for state in todo]


def _minimised(table: np.ndarray, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same automaton without states that no text can tell apart; state 0 stays the start."""
    groups = np.unique(ended, axis=0, return_inverse=True)[1].ravel()
    while True:
        finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == groups.max():
            break
        groups = finer
    _, first = np.unique(groups, return_index=True)
    order = np.argsort(first)
    number = np.argsort(order)
    return number[groups[table[first[order]]]], ended[first[order]]


class Scanner:
    """The combined automaton of some rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        single = [_minimised(*_forward(rule.pattern)) for rule in rules]
        # Bytes that no rule tells apart share a column.
        columns = np.concatenate([np.concatenate(tables) for tables in single]).T
        _, first, column = np.unique(columns, axis=0, return_index=True, return_inverse=True)
        column = column.ravel()
        width = len(first)
        small = [(table[:, first].tolist(), ended[:, first].tolist()) for table, ended in single]
        start = (0,) * len(rules)
        states, table, ended = {start: 0}, [], []
        for state in (todo := [start]):
            rows = [(t[s], e[s]) for (t, e), s in zip(small, state)]
            for c in range(width):
                following = tuple(row[c] for row, _ in rows)
                if following not in states:
                    states[following] = len(todo)
                    todo.append(following)
                table.append(states[following])
                ended.append(sum(1 << i for i, (_, over) in enumerate(rows) if over[c]))
        table, ended = _minimised(np.array(table).reshape(-1, width), np.array(ended).reshape(-1, width))
        self.states = len(table)
        # One flat array: a state is the place of its row; where matches end, the place is negative.
        offsets = table * width
        self.next = np.where(ended > 0, -1 - offsets, offsets).ravel().tolist()
        self.ended = {int(i): [r for r in range(len(rules)) if int(ended.flat[i]) >> r & 1] for i in np.flatnonzero(ended)}
        self.columns = bytes(column[:256].tolist())
        self.end = int(column[END])
        self.backward = [_backward(rule.pattern) for rule in rules]
        self.exact = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def _ends(self, data: bytes) -> Iterator[tuple[int, int]]:
        """(rule, end) of every match."""
        following, state = self.next, 0
        for at, column in enumerate(data.translate(self.columns)):
            place = state + column
            state = following[place]
            if state < 0:
                state = -1 - state
                for rule in self.ended[place]:
                    yield rule, at
        for rule in self.ended.get(state + self.end, ()):
            yield rule, len(data)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of all secrets, in characters, by start and then in the order of the rules."""
        data = text.encode()
        passed, found = [0] * len(self.rules), []
        for rule, end in self._ends(data):
            table, matches = self.backward[rule]
            at, state, start = end, 0, end
            while at > passed[rule] and (state := table[state][data[at - 1]]) >= 0:
                at -= 1
                if matches[state]:
                    start = at
            passed[rule] = end
            match = self.exact[rule].fullmatch(data[start:end].decode())
            if len(match[self.rules[rule].group]) >= self.rules[rule].least:
                found.append((start, rule, end))
        found.sort()
        if len(data) == len(text):
            return [(self.rules[rule].kind, start, end) for start, rule, end in found]
        places, characters, before = {}, 0, 0
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            characters += len(data[before:place].decode())
            places[place], before = characters, place
        return [(self.rules[rule].kind, places[start], places[end]) for start, rule, end in found]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The scanner is built once and sent to the tasks."""
    return Scanner(rules)


def secret_spans(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of each text (null: none) as an array of ``kind``, ``start`` and ``end``."""

    spans = scanner(rules).spans

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in spans(t or "")] for t in texts.to_pylist()], kind)

    return scan(text)


def without_secrets(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Each text with its secrets replaced by ``[kind]``; secrets that overlap become one. Null stays null."""

    spans = scanner(rules).spans

    def redacted(t: str) -> str:
        parts, end = [], 0
        for kind, start, stop in spans(t):
            if start >= end:
                parts += [t[end:start], f"[{kind}]"]
            end = max(end, stop)
        return "".join(parts) + t[end:]

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redacted(t) for t in texts.to_pylist()], pa.string())

    return redact(text)
