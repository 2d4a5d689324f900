"""Byte-level BPE encoding in linear time, and decoding.

A sequence of tokens is the one that the merge rules produce exactly when every
two neighbours are what the rules make of their joined bytes. So the encoder
walks along the text with the longest token that starts at each place, checks it
against the token before, and steps back to shorter tokens where they don't go
together. Whether two tokens go together is worked out once and remembered.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from depotline.llm.pretokens import TextEncoder

# Pairs of tokens whose compatibility is remembered; an encoder starts afresh beyond that.
REMEMBERED_PAIRS = 400_000
# Texts that are encoded or decoded before their results are handed back.
TEXTS_AT_ONCE = 1_000


class ByteBpe:
    """Encodes single pre-tokens by the merge ranks of a vocabulary that holds every byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._compatible: dict[int, bool] = {}
        # The automaton takes text, so each byte stands as the Latin-1 character of its value.
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self._compatible) > REMEMBERED_PAIRS:
            self._compatible.clear()
        options: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, found in self._automaton.iter(piece.decode("latin-1")):
            options[end + 1 - found[0]].append(found)  # ends only grow, so the longest comes last
        # Only one token can rightly end at each place, so an option that failed there never needs another try.
        path: list[tuple[int, int]] = []
        at, compatible = 0, self._compatible
        while at < len(piece):
            if not options[at]:  # no token leads on from here
                at -= path.pop()[0]
                continue
            option = options[at].pop()
            if path:
                left, right = path[-1][1], option[1]
                pair = left << 32 | right
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._go_together(left, right)
                if not fits:
                    continue
            path.append(option)
            at += option[0]
        return [token for _, token in path]

    def _go_together(self, left: int, right: int) -> bool:
        """Whether the merge rules, lowest rank first, never join the two tokens' bytes across their border."""
        text, none = self.tokens[left] + self.tokens[right], len(self.ranks)
        parts = [text[i : i + 1] for i in range(len(text))]
        ranks = [self.ranks.get(text[i : i + 2], none) for i in range(len(text) - 1)]
        border = len(self.tokens[left]) - 1
        while (rank := min(ranks)) < none:
            i = ranks.index(rank)
            if i == border:
                return False
            border -= i < border
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], none)
        return len(parts) == 2


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each whole text as little-endian unsigned 32-bit integers; none for an empty or NULL text.

    No string in the text is taken for a special token.
    """
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(sent)
        for texts in _slices(columns):
            yield pa.array(map(encoder, texts), pa.binary())

    return encode_texts(text)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``encode`` turned into ``ids``; none for NULL."""
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(sent)
        for rows in _slices(columns):
            yield pa.array(map(decoder, rows), pa.binary())

    return decode_ids(ids)


def encode_and_decode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """``encode``'s ``ids`` and what they are ``decoded`` to, as a struct that one Python worker fills."""
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def there_and_back(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(sent), _decoder(sent)
        for texts in _slices(columns):
            ids = list(map(encoder, texts))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(decoder, ids), pa.binary())], ["ids", "decoded"])

    return there_and_back(text)


def _slices(columns: Iterator[pa.Array]) -> Iterator[list]:
    for column in columns:
        for at in range(0, len(column), TEXTS_AT_ONCE):
            yield column[at : at + TEXTS_AT_ONCE].to_pylist()


@lru_cache(maxsize=1)  # lasts as long as the worker, so that its tasks share what they have encoded
def _encoder(ranks: Broadcast) -> TextEncoder:
    bpe = ByteBpe(ranks.value)

    def encode(piece: str) -> bytes:
        return array("I", bpe.encode(piece.encode())).tobytes()

    return TextEncoder(encode)


@lru_cache(maxsize=1)
def _decoder(ranks: Broadcast) -> Callable[[bytes | None], bytes]:
    token = {rank: text for text, rank in ranks.value.items()}.__getitem__
    return lambda ids: b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist()))
