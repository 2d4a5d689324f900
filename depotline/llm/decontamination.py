"""Benchmark decontamination by suffix arrays over the training documents.

Each task builds suffix arrays over its documents, shard by shard, and looks up
every suffix of the benchmark in them by binary search. That finds the places
where a document repeats a window of benchmark words verbatim. From there, each
match is followed as far as document and benchmark item agree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.pretokens import release_memory
from depotline.session import fresh_path

# Words of the benchmark, and so windows at most, that are sent to the tasks at once; a larger benchmark takes several passes.
BENCHMARK_WORDS = 1_000_000
# Words of documents that share a suffix array.
SHARD_WORDS = 1_000_000

# ASCII letters in lower case, digits and everything beyond ASCII are kept; the rest parts words.
_WORD_BYTES = bytes(
    code + 32 if 65 <= code <= 90 else code if 48 <= code <= 57 or 97 <= code <= 122 or code > 127 else 32 for code in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Windows:
    """Every run of ``width`` words of the benchmark items; a shorter item is one run."""

    numbers: dict[bytes, int]
    width: int
    starts: np.ndarray  # of dtype S: each window's words as big-endian numbers
    sizes: np.ndarray
    items: np.ndarray  # positions in item_ids and item_words
    item_ids: list[str | None]
    item_words: list[bytes]  # as of _as_bytes

    @classmethod
    def of(cls, items: list[tuple[int | None, bytes | None]], width: int) -> Windows:
        numbers: dict[bytes, int] = {}
        places: dict[tuple[str | None, bytes], int] = {}
        starts, sizes = [np.zeros(0, dtype=f"S{4 * width}")], []
        for item, text in items:
            row = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words_of(text)], dtype=np.uint32)
            key = (None if item is None else str(item), _as_bytes(row))
            if len(row) and key not in places:
                places[key] = len(places)
                padded = np.append(row, np.zeros(max(0, width - len(row)), dtype=np.uint32)).astype(">u4")
                starts.append(np.unique(_as_text(np.lib.stride_tricks.sliding_window_view(padded, width))))
                sizes.append(min(width, len(row)))
        counts = [len(found) for found in starts[1:]]
        repeated = (np.repeat(np.array(of, dtype=np.int64), np.array(counts, dtype=np.int64)) for of in (sizes, range(len(sizes))))
        return cls(numbers, width, np.concatenate(starts), *repeated, *([key[i] for key in places] for i in (0, 1)))


def _as_text(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort as the rows do."""
    return np.ascontiguousarray(rows).view(f"S{rows.dtype.itemsize * rows.shape[1]}")[:, 0]


def _as_bytes(words: np.ndarray) -> bytes:
    """Five bytes a word, of which only the first is over 127, so that bytes are found in others only where words are."""
    parts = words[:, None] >> np.array([28, 21, 14, 7, 0], dtype=np.uint32) & 127
    parts[:, 0] |= 128
    return parts.astype(np.uint8).tobytes()


def longest_matches(text: bytes, item: bytes, hits: list[int], size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of each passage of ``text`` that stands in ``item`` and isn't part of a longer one.

    ``hits`` are, in order, all places in ``text`` where ``size`` words in a row
    do so. Texts are as of _as_bytes.
    """
    stands = lambda start, end: text[5 * start : 5 * end] in item
    first = start = end = 0
    for i, hit in enumerate(hits):
        if not i or hit > hits[i - 1] + 1:  # no match reaches across a gap between hits
            first = hit
            last = next((k for k in range(i, len(hits) - 1) if hits[k + 1] > hits[k] + 1), len(hits) - 1)
            start = end = hit
        if hit + size > end:
            start = first + bisect_left(range(first, hit), True, key=lambda at: stands(at, hit + size))
            end = hit + size + bisect_left(range(hit + size + 1, hits[last] + size + 1), True, key=lambda at: not stands(start, at))
            first = start + 1
            yield start, end - start


def suffix_array(text: np.ndarray, width: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, cut to ``width`` words, and their positions.

    Word number 0 stands for any word that the benchmark lacks. No benchmark
    window begins fewer than ``shortest`` words before one, so those suffixes
    are left out.
    """
    gaps = np.flatnonzero(np.append(text, 0) == 0)
    positions = np.flatnonzero(np.repeat(gaps, np.diff(gaps, prepend=-1))[: len(text)] - np.arange(len(text)) >= shortest)
    padded = np.concatenate([text, np.zeros(width, dtype=text.dtype)]).astype(">u4")
    suffixes = _as_text(np.lib.stride_tricks.sliding_window_view(padded, width)[positions]) if positions.size else np.zeros(0, "S1")
    order = np.argsort(suffixes, kind="stable")
    return suffixes[order], positions[order]


def find_windows(text: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(position, window) of every place in ``text`` where a benchmark window begins."""
    if not len(windows.sizes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    suffixes, positions = suffix_array(text, windows.width, int(windows.sizes.min()))
    highest = windows.starts.astype(f"S{4 * windows.width}").view(">u4").reshape(-1, windows.width).copy()
    highest[np.arange(windows.width) >= windows.sizes[:, None]] = 0xFFFFFFFF
    first = np.searchsorted(suffixes, windows.starts, side="left")
    counts = np.searchsorted(suffixes, _as_text(highest), side="right") - first
    found = np.repeat(np.arange(len(counts)), counts)
    return positions[np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)], found


_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
_FOUND = "struct<n_words:long,n_hit:long,hits:binary,matches:array<struct<item:string,start:long,length:long>>>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add to every row of ``docs`` what its ``text`` shares with ``benchmark`` (item_id, text).

    Added, in place of columns of those names: n_words; n_hit, the words that lie
    in an occurrence of a benchmark window; matches, the longest passages that
    document and item share, as (item, start, length) in words of the document,
    leaving out those within a longer one of the same item text; longest_match,
    the greatest of these lengths or 0; items, the sorted ids (as text) of the
    benchmark items whose windows occur; and contaminated. An item of fewer than
    ``width`` words is one window, an item or document without words has none.
    Items without an id contaminate and match but aren't listed in items.
    """
    spark = docs.sparkSession
    added = ["n_words", "n_hit", "longest_match", "items", "matches", "contaminated"]
    found = docs.drop(*added, "_found").withColumn("_found", F.lit(None).cast(_FOUND))
    for number, block in enumerate(_benchmark_blocks(benchmark)):
        if number:  # a pass of its own over the documents
            path = fresh_path(spark, "contamination")
            found.write.parquet(path)
            found = spark.read.schema(found.schema).parquet(path)
        found = found.withColumn("_found", _find(spark.sparkContext.broadcast(Windows.of(block, width)))(F.col("text").cast("binary"), F.col("_found")))

    kept = [name for name in found.columns if name != "_found"]
    ids = F.array_compact(F.array_distinct("_found.matches.item"))
    return found.select(
        *kept, "_found.n_words", "_found.n_hit", F.coalesce(F.array_max("_found.matches.length"), F.lit(0).cast("long")).alias("longest_match"),
        F.array_sort(ids).alias("items"), F.array_sort(F.array_distinct("_found.matches")).alias("matches"), (F.col("_found.n_hit") > 0).alias("contaminated"),
    )


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, bytes | None]]]:
    """The benchmark in blocks of at most BENCHMARK_WORDS (or one item), at least one."""
    block, held, blocks = [], 0, 0
    for item, text in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        size = len(words_of(text))
        if block and held + size > BENCHMARK_WORDS:
            yield block
            block, held, blocks = [], 0, blocks + 1
        block.append((item, None if text is None else bytes(text)))
        held += size
    if block or not blocks:
        yield block


def _find(windows):
    @F.arrow_udf(_FOUND)
    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in columns:
            rows = list(_search(texts.to_pylist(), earlier.to_pylist(), windows.value))
            yield pa.StructArray.from_arrays(
                [
                    pa.array([row[0] for row in rows], pa.int64()),
                    pa.array([int.from_bytes(row[1]).bit_count() for row in rows], pa.int64()),
                    pa.array([row[1] for row in rows], pa.binary()),
                    pa.array([row[2] for row in rows], _MATCHES),
                ],
                ["n_words", "n_hit", "hits", "matches"],
            )
        release_memory()

    return find


def _search(texts: list[bytes | None], earlier: list[dict | None], windows: Windows) -> Iterator[tuple[int, bytes, list[dict]]]:
    """Word count, a bit per word that is set if it was hit, and matches of each text."""
    shard: list[np.ndarray] = []
    held, first = 0, 0
    number = windows.numbers.get
    for i, text in enumerate(texts):
        words = words_of(text)
        shard.append(np.fromiter([number(word, 0) for word in words] + [0], dtype=np.uint32, count=len(words) + 1))
        held += len(words) + 1
        if held > SHARD_WORDS or i == len(texts) - 1:
            yield from _search_shard(shard, earlier[first : i + 1], windows)
            shard, held, first = [], 0, i + 1


def _search_shard(shard: list[np.ndarray], earlier: list[dict | None], windows: Windows) -> Iterator[tuple[int, bytes, list[dict]]]:
    text = np.concatenate(shard)
    positions, found = find_windows(text, windows)
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, positions, 1)
    np.add.at(edges, positions + windows.sizes[found], -1)
    hit = np.cumsum(edges) > 0
    ends = np.cumsum([len(row) for row in shard])
    matches: dict[int, list[dict]] = {}
    # Hits by document and item, in the order of their places.
    pairs = np.searchsorted(ends, positions, side="right") * len(windows.item_ids) + windows.items[found]
    order = np.lexsort((positions, pairs))
    for group in np.split(order, np.flatnonzero(np.diff(pairs[order])) + 1) if len(order) else []:
        row, item = divmod(int(pairs[group[0]]), len(windows.item_ids))
        begin = ends[row] - len(shard[row])
        if row not in matches:
            matches[row], words = [], _as_bytes(shard[row])
        spans = longest_matches(words, windows.item_words[item], (positions[group] - begin).tolist(), int(windows.sizes[found[group[0]]]))
        matches[row] += [{"item": windows.item_ids[item], "start": start, "length": length} for start, length in spans]
    for i, (row, end, before) in enumerate(zip(shard, ends, earlier, strict=True)):
        bits = np.packbits(hit[end - len(row) : end - 1])
        if before is not None and before["hits"] is not None:
            bits |= np.frombuffer(before["hits"], dtype=np.uint8)
            matches[i] = before["matches"] + matches.get(i, [])
        yield len(row) - 1, bits.tobytes(), matches.get(i, [])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` that repeat no window of the benchmark, with their own columns."""
    return find_contamination(docs, benchmark, width).where("not contaminated").select(*docs.columns)
