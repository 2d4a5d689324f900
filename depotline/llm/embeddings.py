"""Near-duplicate vectors: sign hashing finds candidates, exact cosines decide, links form components.

The signs of a vector against random hyperplanes are its sketch. Several tables
sort the vectors into buckets, each by a few of these signs, and sketches that
share a bucket are compared. Only vectors with a similar sketch travel whole:
each once, to a group in which all cosines are computed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.components import connected_components, merge_links, roots_of
from depotline.session import fresh_path

SIGNS = 256
_SEED = 42
# Vectors of one label that share a bucket on average; a group of twice as many is compared by several tasks.
GROUP_ROWS = 2_000
# Chance that two vectors just similar enough share no bucket.
MISSED = 0.001
# A pair's differing signs may exceed what its angle leads to expect by so many standard deviations.
_DEVIATIONS = 5
_TILE = 256

Near = Callable[[np.ndarray, np.ndarray], np.ndarray]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, label, embedding).

    Rows of equal labels are linked if the cosine of their vectors is
    ``min_cosine`` or more. n_links counts the other rows linked to a row.
    component_id is the smallest vec_id reachable over links, itself included
    (NULL if no row of the component has an id), and ``kept`` marks the rows that
    have it. Rows without a label, and vectors that are NULL or zero or hold a NULL
    or an infinite or undefined number, are linked with nothing, nor are
    vectors of different lengths. Rows that share an id are vectors of their own.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    # Two chained hashes of 64 bits stand for the label and the vector.
    hashes = {"hash1": F.xxhash64("label", "embedding"), "hash2": F.xxhash64("embedding", "label")}
    comparable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", *(F.when(comparable, value).alias(name) for name, value in hashes.items()))

    # Equal vectors are one node from here on.
    nodes = rows.where("hash1 is not null").groupBy(*hashes).agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    largest = vectors.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs = _signs(*_tables(largest, min_cosine))(F.col("embedding").cast("array<double>"))
    buckets = F.transform("signs.keys", lambda key, table: F.xxhash64("label", F.size("embedding"), table, key))
    nodes = nodes.select("*", F.monotonically_increasing_id().alias("node"), signs.alias("signs"))
    nodes = _stored(nodes.select("*", "signs.sketch", buckets.alias("buckets")).drop("signs"), "vectors")

    sketches = nodes.select("node", F.lit(1).alias("copies"), F.col("sketch").alias("value"), F.explode("buckets").alias("group"))
    similar = connected_components(_compare(sketches, partial(_near_sketches, _most_signs_apart(min_cosine))).select("a", "b").where("a != b"))
    similar = similar.union(similar.select("root", "root").distinct()).toDF("node", "group")
    links = _compare(nodes.join(similar, "node").select("node", "copies", F.col("embedding").cast("array<double>").alias("value"), "group"), partial(_near_vectors, min_cosine))
    links = _stored(links, "links")
    n_links = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    roots = connected_components(links.select("a", "b").where("a != b"))

    found = nodes.select("node", *hashes, "copies", "first_id").join(n_links, "node", "left").join(roots, "node", "left")
    found = found.withColumn("root", F.coalesce("root", "node"))
    found = found.join(found.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    found = found.select(*hashes, "component_id", (F.coalesce("n_links", "copies") - 1).alias("n_links"))
    found = rows.select("vec_id", *hashes).join(found, list(hashes), "left")
    component = F.when(F.col("hash1").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _differing(min_cosine: float) -> float:
    """Chance that a random hyperplane parts two vectors of this cosine."""
    return math.acos(min_cosine) / math.pi


def _tables(rows: int, min_cosine: float) -> tuple[int, int]:
    """How many signs make a bucket, so that buckets hold ``GROUP_ROWS``, and how many tables that takes."""
    signs = max(4, math.ceil(math.log2(max(rows, 1) / GROUP_ROWS)))
    together = (1 - _differing(min_cosine)) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log1p(-together)) if together < 1 else 1


def _most_signs_apart(min_cosine: float) -> int:
    chance = _differing(min_cosine)
    return math.ceil(SIGNS * chance + _DEVIATIONS * math.sqrt(SIGNS * chance * (1 - chance)))


@lru_cache(maxsize=4)
def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(_SEED).standard_normal((size, SIGNS))


def _signs(bucket_signs: int, tables: int) -> Callable[[Column], Column]:
    """The sketch of a vector and, for each table, the signs that choose its bucket."""
    chance = np.random.default_rng(_SEED)
    chosen = [chance.choice(SIGNS, bucket_signs, replace=False) for _ in range(tables)]

    @F.arrow_udf("struct<sketch:binary,keys:array<binary>>")
    def signs(column: pa.Array) -> pa.Array:
        starts, ends = column.offsets.to_numpy()[:-1], column.offsets.to_numpy()[1:]
        values = column.values.to_numpy(zero_copy_only=False)
        positive = np.empty((len(column), SIGNS), dtype=bool)
        for size in np.unique(ends - starts):
            rows = np.flatnonzero(ends - starts == size)
            positive[rows] = values[starts[rows, None] + np.arange(size)] @ _planes(int(size)) > 0
        keys = [_packed(positive[:, signs]) for signs in chosen]
        return pa.StructArray.from_arrays([pa.array(_packed(positive)), pa.array(list(zip(*keys)), pa.list_(pa.binary()))], ["sketch", "keys"])

    return signs


def _packed(bits: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.packbits(bits, axis=1)]


def _compare(rows: DataFrame, near: Callable[[pa.Array], Near]) -> DataFrame:
    """Compare all ``value``s of each group of ``rows`` (node, copies, value, group) with each other.

    Returns (a, b, links): links is the number of copies near node a, and all
    pairs (a, b) together connect what the near pairs connect. A large group is
    cut into parts, and each pair of parts is compared by a task of its own,
    so a node may have several rows.
    """
    cuts = F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("cuts")
    large = _stored(rows.groupBy("group").count().where(F.col("count") > 2 * GROUP_ROWS).select("group", cuts), "large-groups")
    own = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    return (
        rows.join(large, "group", "left")
        .withColumn("cuts", F.coalesce("cuts", F.lit(1)))
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
        .select("node", "copies", "value", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
                F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(partial(_compare_groups, near), "a long, b long, links long")
    )


def _compare_groups(near: Callable[[pa.Array], Near], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        node, copies, side = (group[name].to_numpy() for name in ("node", "copies", "side"))
        parent, links = _link(near(group["value"].combine_chunks()), copies.astype(np.int64), side)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[parent]), pa.array(links)], ["a", "b", "links"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows come sorted by task; each task's rows are held until its last one is in."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch["task"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist()] if len(tasks) else []
        for start, end in zip(starts, [*starts[1:], len(tasks)]):
            if held and held[0]["task"][0].as_py() != tasks[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _link(near: Near, copies: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row linked to each row, and the copies near it.

    Rows of side 0 meet each other. Sides -1 and 1 are two parts of a group, which meet crosswise.
    """
    parent, links = np.arange(len(side)), np.zeros(len(side), dtype=np.int64)
    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    crosswise = side.any()
    for a in range(0, len(left), _TILE):
        for b in range(0 if crosswise else a, len(right), _TILE):
            i, j = left[a : a + _TILE], right[b : b + _TILE]
            found = near(i, j)
            links[i] += found @ copies[j]
            if crosswise or a != b:
                links[j] += copies[i] @ found
            x, y = np.nonzero(found)
            merge_links(parent, i[x], j[y])
    return roots_of(parent, parent), links


def _near_sketches(most_apart: int, sketches: pa.Array) -> Near:
    words = np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint64).reshape(len(sketches), -1)
    return lambda i, j: np.bitwise_count(words[i, None] ^ words[None, j]).sum(axis=2) <= most_apart


def _near_vectors(min_cosine: float, vectors: pa.Array) -> Near:
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return lambda i, j: rows[i] @ rows[j].T >= min_cosine
