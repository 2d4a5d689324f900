"""Fast exact encoding of whole texts from the encodings of their distinct words."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import regex

from depotline.llm.vocabulary import SPLIT_PATTERN

# New encodings of words and of pre-tokens after which those that went unused since the last time are forgotten.
CACHED = 250_000
# Longer words and pre-tokens are encoded anew each time, so that what is kept stays small.
CACHED_CHARS = 100
_ENDS = (".", ",", ";", ":", "!", "?")


class TextEncoder:
    """Encodes texts with ``encode``, which is asked once per distinct pre-token for its ids as bytes.

    The split pattern always starts a new pre-token at a single space between
    two other characters, so what stands between such spaces is split, encoded
    and remembered on its own. Texts with other white space around a space are
    split as a whole.
    """

    def __init__(self, encode: Callable[[str], bytes], pattern: str = SPLIT_PATTERN, cached: int = CACHED):
        self._cached = cached
        self._split = regex.compile(pattern).findall
        self._pieces = _Remembered(encode)
        self._words = _Remembered(self._encode_word)

    def __call__(self, text: str | None) -> bytes:
        for known in (self._pieces, self._words):
            if len(known) > self._cached:
                known.grow_old()
        first, *rest = (text or "").split(" ")
        if not first[-1:].isspace():
            try:
                return self._encode(first) + b"".join(map(self._words.__getitem__, rest))
            except TypeError:  # a word that doesn't stand alone
                pass
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def _encode_word(self, word: str) -> bytes | None:
        if word.isalpha():  # one pre-token
            return self._pieces[f" {word}"]
        if word[-1:] in _ENDS and word[:-1].isalpha():  # two
            return self._pieces[f" {word[:-1]}"] + self._pieces[word[-1]]
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self._encode(f" {word}")


class _Remembered(dict):
    """Computes a value when it is first asked for. What isn't asked for again between two calls of ``grow_old`` is forgotten."""

    def __init__(self, compute: Callable[[str], bytes | None]):
        super().__init__()
        self._compute = compute
        self._old: dict[str, bytes | None] = {}

    def __missing__(self, key: str) -> bytes | None:
        value = self._old[key] if key in self._old else self._compute(key)
        if len(key) <= CACHED_CHARS:
            self[key] = value
        return value

    def grow_old(self) -> None:
        self._old = dict(self)
        self.clear()


def release_memory() -> None:
    """Hand freed memory back to the system where the C library can, as a worker lives on after its task."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
