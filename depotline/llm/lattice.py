"""Probability of words summed over every way of cutting them into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
# Words of up to this many bytes are scored together with others of their length.
_SHORT = 64
_ROWS_AT_ONCE = 20_000


class PieceLattice:
    """Forward algorithm in log space over the segmentation lattices of many words at once.

    ``log_probs`` has a row per piece and a column per model, so several
    languages are scored in one pass. Pieces are found by a rolling 64-bit hash
    of each stretch of a word in an open-addressing table.
    """

    def __init__(self, pieces: Sequence[bytes], log_probs: np.ndarray):
        self.log_probs = np.asarray(log_probs, dtype=np.float64).reshape(len(pieces), -1)
        self.index = {piece: i for i, piece in enumerate(pieces)}
        self.lengths = sorted({len(piece) for piece in pieces})
        with np.errstate(over="ignore"):
            self._powers = np.cumprod(np.full(max(self.lengths, default=0) + 1, _BASE, dtype=np.uint64)) * _inverse(_BASE)
        bits = max(8, (8 * len(pieces)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.zeros(1 << bits, dtype=np.uint64)
        self._ids = np.full(1 << bits, -1, dtype=np.int32)
        for length in self.lengths:
            same = [piece for piece in pieces if len(piece) == length]
            hashes = self._prefixes(np.frombuffer(b"".join(same), dtype=np.uint8).reshape(-1, length))[length]
            for piece, key, slot in zip(same, hashes.tolist(), self._slots(hashes).tolist(), strict=True):
                while self._keys[slot]:
                    slot = (slot + 1) & self._mask
                self._keys[slot], self._ids[slot] = key, self.index[piece]

    def scores(self, words: Sequence[bytes]) -> np.ndarray:
        """Natural-log probability of each word under each model, shape (words, models)."""
        out = np.zeros((len(words), self.log_probs.shape[1]))
        if not words:
            return out
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(sizes, kind="stable")
        starts = np.flatnonzero(np.diff(sizes[order], prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(order)], strict=True):
            size = int(sizes[order[start]])
            if size > _SHORT:
                for i in order[start:end]:
                    out[i] = self._score_long(words[i])
            elif size:
                for at in range(start, end, _ROWS_AT_ONCE):
                    rows = order[at : min(end, at + _ROWS_AT_ONCE)]
                    letters = np.frombuffer(b"".join([words[i] for i in rows]), dtype=np.uint8).reshape(-1, size)
                    out[rows] = self._score_same_length(letters)
        return out

    def _score_same_length(self, letters: np.ndarray) -> np.ndarray:
        count, size = letters.shape
        prefixes = self._prefixes(letters)
        reached = np.full((size + 1, count, self.log_probs.shape[1]), -np.inf)
        reached[0] = 0.0
        for end in range(1, size + 1):
            for length in self.lengths:
                if length > end:
                    break
                with np.errstate(over="ignore"):
                    found = self._find(prefixes[end] - prefixes[end - length] * self._powers[length])
                rows = np.flatnonzero(found >= 0)
                if rows.size:
                    path = reached[end - length][rows] + self.log_probs[found[rows]]
                    reached[end][rows] = np.logaddexp(reached[end][rows], path)
        return reached[size]

    def _score_long(self, word: bytes) -> np.ndarray:
        reached = np.full((len(word) + 1, self.log_probs.shape[1]), -np.inf)
        reached[0] = 0.0
        for end in range(1, len(word) + 1):
            paths = [
                reached[end - length] + self.log_probs[piece]
                for length in self.lengths
                if length <= end and (piece := self.index.get(word[end - length : end])) is not None
            ]
            if paths:
                reached[end] = np.logaddexp.reduce(paths)
        return reached[-1]

    def _prefixes(self, letters: np.ndarray) -> np.ndarray:
        """Rolling hash of the first 0, 1, 2, ... bytes of each row."""
        out = np.zeros((letters.shape[1] + 1, letters.shape[0]), dtype=np.uint64)
        with np.errstate(over="ignore"):
            for i in range(letters.shape[1]):
                out[i + 1] = out[i] * _BASE + letters[:, i] + np.uint64(1)
        return out

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((hashes * _SPREAD) >> self._shift).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._slots(hashes)
        keys = self._keys[slots]
        found = np.where(keys == hashes, self._ids[slots], -1)
        left = np.flatnonzero((keys != hashes) & (keys != 0))
        while left.size:
            slots[left] = (slots[left] + 1) & self._mask
            keys = self._keys[slots[left]]
            hit = keys == hashes[left]
            found[left[hit]] = self._ids[slots[left[hit]]]
            left = left[~hit & (keys != 0)]
        return found


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))
