"""Exact duplicate removal by compressed radix tries over whole texts.

Texts count as equal when they are identical without their ASCII white space.
Distinct texts are dealt to tasks by length and content hash and inserted as
full byte strings into a trie whose terminal nodes hold the best owner so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\f\r"
# Text that a trie holds before it hands on its finished subtrees.
TRIE_BYTES = 64_000_000

_OWNERS = "n_bytes int, text_sha256 string, body binary, keep_id long, n_chars int, group_size long, n_best long"


@dataclass(slots=True)
class Owner:
    """The row that stays for one text, how many rows share the text, and how many tie with the row that stays."""

    doc_id: int | None
    n_chars: int
    rows: int
    ties: int
    sha256: str

    def add(self, other: Owner) -> None:
        mine, theirs = ((-o.n_chars, o.doc_id is None, o.doc_id or 0) for o in (self, other))
        if theirs < mine:
            self.doc_id, self.n_chars, self.ties = other.doc_id, other.n_chars, other.ties
        elif theirs == mine:
            self.ties += other.ties
        self.rows += other.rows


@dataclass(slots=True)
class _Node:
    label: bytes
    owner: Owner | None = None
    children: dict[int, _Node] = field(default_factory=dict)


class RadixTrie:
    """A Patricia trie from byte strings to owners."""

    def __init__(self) -> None:
        self.root, self.held = _Node(b""), 0

    def insert(self, key: bytes, owner: Owner) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.held += len(key) - at
            shared = _shared(child.label, key, at)
            if shared < len(child.label):
                upper = node.children[key[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + shared
        if node.owner is None:
            node.owner = owner
        else:
            node.owner.add(owner)

    def release(self, key: bytes | None = None) -> Iterator[tuple[bytes, Owner]]:
        """Take out and return what the trie holds, except for ``key`` itself if one is given."""
        kept, stack = None, [(b"", self.root)]
        while stack:
            before, node = stack.pop()
            text = before + node.label
            if node.owner is not None:
                if text == key:
                    kept = node.owner
                else:
                    yield text, node.owner
            stack.extend((text, child) for child in node.children.values())
        self.__init__()
        if kept is not None:
            self.insert(key, kept)


def _shared(label: bytes, key: bytes, at: int) -> int:
    """Length of the common start of ``label`` and of ``key`` from ``at``."""
    rest = key[at : at + len(label)]
    if label.startswith(rest):
        return len(rest)
    low, high = 0, len(rest)  # the first `low` bytes agree, the first `high` don't
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if label[low:middle] == rest[low:middle] else (low, middle)
    return low


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the row that stays for its text.

    Of equal texts, the row with the most characters and then the smallest
    doc_id stays; a row without doc_id stays only if no equally long one has an
    id. Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text
    without white space) and n_best, the number of rows that tie for staying
    because they repeat one doc_id. All of those are marked as kept. A NULL text
    is an empty one.
    """
    members = docs.select("doc_id", *_body_columns()).drop("body")
    return (
        members.join(_owners(docs), ["n_bytes", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "n_best")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each text of ``docs`` (doc_id, text, ...), with all its own columns.

    The same row stays as in ``exact_duplicates``; of repeated rows, any one.
    """
    # Joined on the document as well as its text, so that the copies of one text are spread out.
    owners = _owners(docs).select(_known_id("keep_id").alias("_id"), F.col("text_sha256").alias("_sha256"))
    body = F.sha2(F.translate(F.coalesce("text", F.lit("")), _SPACES, ""), 256)
    marked = docs.withColumns({"_id": _known_id("doc_id"), "_sha256": body})
    return marked.join(owners, ["_id", "_sha256"]).dropDuplicates(["_id", "_sha256"]).select(*docs.columns)


def _known_id(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _body_columns() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    body = F.translate(text, _SPACES, "")
    return [F.octet_length(body).alias("n_bytes"), F.sha2(body, 256).alias("text_sha256"), body.cast("binary").alias("body"), F.char_length(text).alias("n_chars")]


def _owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: its length and hash, the row that stays and the number of rows."""
    one = F.lit(1).cast("long")
    return (
        docs.select(*_body_columns(), F.col("doc_id").alias("keep_id"), one.alias("group_size"), one.alias("n_best"))
        .mapInArrow(_own_each_batch, _OWNERS)  # a text leaves a batch once, however often it is repeated
        .repartition("n_bytes", "text_sha256")
        .sortWithinPartitions("body")
        .mapInArrow(_own_sorted, _OWNERS)
        .drop("body", "n_chars")
    )


def _own_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trie = RadixTrie()
        for text, owner in _read(batch):
            trie.insert(text, owner)
        yield from _write(trie.release())


def _own_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts come in order, so all but the latest are finished whenever the trie has grown too large."""
    trie = RadixTrie()
    for batch in batches:
        for text, owner in _read(batch):
            trie.insert(text, owner)
            if trie.held > TRIE_BYTES:
                yield from _write(trie.release(text))
    yield from _write(trie.release())


def _read(batch: pa.RecordBatch) -> Iterator[tuple[bytes, Owner]]:
    columns = (batch[name].to_pylist() for name in ("body", "keep_id", "n_chars", "group_size", "n_best", "text_sha256"))
    for text, *owner in zip(*columns, strict=True):
        yield text, Owner(*owner)


def _write(found: Iterator[tuple[bytes, Owner]]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for text, owner in found:
        rows.append((len(text), owner.sha256, text, owner.doc_id, owner.n_chars, owner.rows, owner.ties))
        held += len(text)
        if held > TRIE_BYTES // 4:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.string(), pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    names = ["n_bytes", "text_sha256", "body", "keep_id", "n_chars", "group_size", "n_best"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)
