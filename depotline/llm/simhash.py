"""SimHash near-duplicate detection with exact tiled comparison of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.components import connected_components, merge_links, roots_of
from depotline.session import fresh_path

BITS = 64
_SEED = 42
_TILE = 256
# Rows gathered before their tiles are compared.
_ROWS_AT_ONCE = 100_000
# Fingerprints of one bucket that a task compares at once; larger buckets are cut into pairs of parts.
BUCKET_ROWS = 20_000

_EDGES = "a long, b long"


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, extra_parts: int = 1) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    component_id is the smallest doc_id reachable over links (NULL if no row of
    the component has an id). Equal fingerprints are always linked, those of
    texts without words (and NULL texts) among them.

    No link is missed: the bits are cut into ``max_bits + extra_parts`` parts, of
    which ``extra_parts`` must agree for any two linked fingerprints. Those that
    agree on some choice of parts meet in a bucket and are compared tile by tile.
    More parts make smaller buckets and more copies of each fingerprint.
    """
    spark = docs.sparkSession

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64())

    path = fresh_path(spark, "fingerprints")
    docs.select("doc_id", prints(F.col("text").cast("binary")).alias("print")).write.parquet(path)
    printed = spark.read.schema("doc_id long, print long").parquet(path)
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))

    roots = connected_components(_links(nodes.select("print"), max_bits, extra_parts))
    nodes = nodes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    components = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(components, "root").select("print", "component_id")
    return printed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their group of near copies, with their own columns.

    Rows without an id stay, since none can be chosen among them, and rows that
    share an id stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    gone = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where("not stays")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def _links(prints: DataFrame, max_bits: int, extra_parts: int) -> DataFrame:
    """Links that connect whatever distinct fingerprints within ``max_bits`` of each other connect."""
    edges = np.linspace(0, BITS, max_bits + extra_parts + 1).astype(int).tolist()
    parts = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, extra_parts)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    buckets = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in signed])).alias("choice", "value"))
    large = buckets.groupBy("choice", "value").count().where(F.col("count") > BUCKET_ROWS)
    large = large.select("choice", "value", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("cuts"))
    # A fingerprint of a bucket in n cuts meets each cut once: n tasks share the bucket's comparisons per cut.
    own = F.pmod(F.xxhash64("print"), F.col("cuts")).cast("int")
    return (
        buckets.join(large, ["choice", "value"], "left")
        .withColumn("cuts", F.coalesce("cuts", F.lit(1)))
        .select("print", "choice", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
        .select("print", F.xxhash64("choice", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
        .withColumn("ones", F.bit_count("print"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "ones")
        .mapInArrow(partial(_compare_buckets, max_bits=max_bits), _EDGES)
    )


def _compare_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows come bucket by bucket; a bucket is held until its last row is in."""
    held: list[np.ndarray] = []
    rows = 0
    for batch in batches:
        held.append(np.stack([batch[name].to_numpy().astype(np.int64) for name in ("bucket", "ones", "print")]))
        rows += batch.num_rows
        if rows > _ROWS_AT_ONCE:
            columns = np.concatenate(held, axis=1)
            done = int(np.searchsorted(columns[0], columns[0, -1]))
            yield _edges(*columns[:, :done], max_bits)
            held, rows = [columns[:, done:]], columns.shape[1] - done
    if held:
        yield _edges(*np.concatenate(held, axis=1), max_bits)


def _edges(buckets: np.ndarray, ones: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    parent = link_tiles(buckets, ones, prints, max_bits)
    a, b = prints, prints[parent]
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def link_tiles(buckets: np.ndarray, ones: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The first row of each row's connected component; rows are sorted by bucket and number of one bits.

    Tiles of rows are compared by exclusive-or and bit counts. Numbers of one
    bits that differ by more than ``max_bits`` rule a pair of tiles out, and so do
    different buckets, whose sort keys are further apart than any two bit counts.
    """
    key = np.cumsum(np.diff(buckets, prepend=buckets[:1]) != 0) * (2 * BITS) + ones
    prints = prints.astype(np.uint64)
    parent = np.arange(len(prints))
    for i in range(0, len(prints), _TILE):
        left = prints[i : i + _TILE, None]
        last = key[min(i + _TILE, len(prints)) - 1]
        for j in range(i, len(prints), _TILE):
            if key[j] - last > max_bits:
                break
            near = np.bitwise_count(left ^ prints[None, j : j + _TILE]) <= max_bits
            x, y = np.nonzero(np.triu(near, 1) if i == j else near)
            merge_links(parent, i + x, j + y)
    return roots_of(parent, parent)
