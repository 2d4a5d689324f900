"""Cheapest edits that make a conversation's roles alternate, worked out on a grammar shared by many conversations.

A conversation is a string of one symbol per turn. What a stretch of turns costs
between any two states of the role grammar is a min-plus matrix, and stretches
multiply. Re-Pair replaces the most frequent pair of neighbouring symbols by a new
symbol again and again, so the matrix of a frequent stretch is computed once from
its two halves and used by all conversations that hold it. Beside each cost, a
matrix holds the edits behind it as a rope, which shares the ropes of its halves.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

KEEP_ROLE, CHANGE_ROLE, DELETE, INSERT, LEAVE_TRUNCATED = 0, 3, 4, 3, 3
# What a conversation has come to: nothing yet, or the role of its last turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}

# A turn's symbol is the initial of its role, in upper case if its text is truncated, or this if it has to go.
GONE = "x"
_OTHER = "o"
SYMBOLS = "suaoSUAOx"
# A pair of symbols becomes a rule if it occurs this often: a rule's matrix costs about as much as using two symbols so many times.
RULE_USES = 32

_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A


class Rope(NamedTuple):
    """A text as a tree of shared parts, with a polynomial hash that tells equal parts apart."""

    size: int
    digest: int
    power: int
    parts: tuple[Rope, Rope] | str

    def then(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        digest = (self.digest * other.power + other.digest) % _PRIME
        return Rope(self.size + other.size, digest, self.power * other.power % _PRIME, (self, other))

    def digest_of_first(self, size: int) -> int:
        rope, digest = self, 0
        while 0 < size < rope.size:
            left, right = rope.parts
            if size < left.size:
                rope = left
            else:
                rope, digest, size = right, (digest * left.power + left.digest) % _PRIME, size - left.size
        return (digest * rope.power + rope.digest) % _PRIME if size else digest

    def letter(self, at: int) -> str:
        rope = self
        while rope.size > 1:
            left, right = rope.parts
            rope, at = (left, at) if at < left.size else (right, at - left.size)
        return rope.parts

    def comes_before(self, other: Rope) -> bool:
        """Whether this text sorts before ``other``; neither may be the beginning of the other, unless they are equal."""
        rope, at, digest = self, 0, 0
        while rope.size > 1:
            left, right = rope.parts
            longer = (digest * left.power + left.digest) % _PRIME
            if at + left.size < other.size and other.digest_of_first(at + left.size) == longer:
                rope, at, digest = right, at + left.size, longer
            else:
                rope = left
        return rope.parts < other.letter(at)

    def __str__(self) -> str:
        letters, left_over = [], [self]
        while left_over:
            rope = left_over.pop()
            if rope.size > 1:
                left_over += reversed(rope.parts)
            elif rope.size:
                letters.append(rope.parts)
        return "".join(letters)


def _edit(letter: str) -> Rope:
    return Rope(len(letter), ord(letter or "\0"), _BASE if letter else 1, letter)


_NO_EDIT = _edit("")
_KEEP, _REROLE, _DELETE, _INSERT = map(_edit, "KRDI")

Path = tuple[int, Rope] | None  # its cost and its edits, or None if there is no way
Matrix = list[list[Path]]


def _cheapest(paths: list[tuple[int, Rope, Rope]]) -> Path:
    """Of paths given by their cost and the two halves of their edits, the cheapest, and of these the first in text order.

    Equal costs mean that neither path's edits are the beginning of the other's:
    further edits would be insertions, which cost something.
    """
    if not paths:
        return None
    cost = min(path[0] for path in paths)
    found = None
    for price, left, right in paths:
        if price == cost:
            edits = left.then(right)
            if found is None or edits.comes_before(found):
                found = edits
    return cost, found


def _along(row: list[Path], matrix: Matrix) -> list[Path]:
    """What the paths of ``row`` cost once they have gone on through ``matrix``."""
    steps = [(path, matrix[state]) for state, path in enumerate(row) if path]
    return [_cheapest([(path[0] + onward[end][0], path[1], onward[end][1]) for path, onward in steps if onward[end]]) for end in range(4)]


def _times(left: Matrix, right: Matrix) -> Matrix:
    return [_along(row, right) for row in left]


def _insertions() -> Matrix:
    once: Matrix = [[(0, _NO_EDIT) if end == state else (INSERT, _INSERT) if end == _NEXT[state] else None for end in range(4)] for state in range(4)]
    return _times(once, once)


def _turn(symbol: str) -> Matrix:
    """What may be done to one turn."""
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    extra = LEAVE_TRUNCATED if symbol.isupper() else 0
    role = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(symbol.lower())
    for state, following in _NEXT.items():
        matrix[state][state] = (DELETE, _DELETE)
        if symbol != GONE:
            matrix[state][following] = (CHANGE_ROLE + extra, _REROLE)
            if role == following or role == _SYSTEM and state == _START:
                matrix[state][role] = (KEEP_ROLE + extra, _KEEP)
    return matrix


_INSERTIONS = _insertions()
_TURNS = [_times(_turn(symbol), _INSERTIONS) for symbol in SYMBOLS]


def symbol_of(role: str, truncated: bool) -> str:
    """The symbol of a turn that may stay."""
    initial = role[:1] if role[:1] in ("s", "u", "a") else _OTHER
    return initial.upper() if truncated else initial


def cheapest_edits(conversations: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each string of turn symbols.

    The edits are one letter per turn (K keep, R give it the other role, D delete)
    with an I wherever a turn is inserted. Their result is empty, or an optional
    system turn followed by pairs of user and assistant turns. Of several
    cheapest ways, the first in text order is taken.
    """
    distinct = list(dict.fromkeys(conversations))
    sequences, rules = _pair_up(distinct)
    matrices = list(_TURNS)
    for left, right in rules:
        matrices.append(_times(matrices[left], matrices[right]))
    found = {}
    for text, sequence in zip(distinct, sequences, strict=True):
        end = reduce(_along, (matrices[symbol] for symbol in sequence), _INSERTIONS[_START])
        cost, edits = _cheapest([(path[0], path[1], _NO_EDIT) for path in (end[_START], end[_ASSISTANT]) if path])
        found[text] = cost, str(edits)
    return [found[text] for text in conversations]


def _pair_up(texts: list[str]) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Re-Pair over all texts: what is left of each, and the rules; rule i makes the symbol ``len(SYMBOLS) + i``."""
    number = np.full(128, -1)
    number[[ord(symbol) for symbol in SYMBOLS]] = range(len(SYMBOLS))
    # A line feed ends each text; it is -1, which no rule takes in.
    left = number[np.frombuffer("".join(f"{text}\n" for text in texts).encode(), dtype=np.uint8)]
    rules: list[tuple[int, int]] = []
    while True:
        symbols = len(SYMBOLS) + len(rules)
        pairs = np.where((left[:-1] >= 0) & (left[1:] >= 0), left[:-1] * symbols + left[1:], -1)
        counts = np.bincount(pairs[pairs >= 0], minlength=1)
        best = int(counts.argmax())
        if counts[best] < RULE_USES:
            break
        at = np.flatnonzero(pairs == best)
        if best // symbols == best % symbols:  # in a run of one symbol, every other pair
            starts = np.concatenate([[True], np.diff(at) > 1])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
        rules.append(divmod(best, symbols))
        left[at] = symbols
        left = np.delete(left, at + 1)
    ends = np.flatnonzero(left < 0)
    return [part[part >= 0].tolist() for part in np.split(left, ends)[: len(texts)]], rules
