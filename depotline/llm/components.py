"""Connected components of a graph given as an edge table, and of the rows that one task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.session import discard, fresh_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long) that isn't the smallest of its component.

    Alternating star contraction: each node hands its larger, then its smaller
    neighbours to the smallest node it knows, until only stars are left. That
    takes a number of rounds logarithmic in the longest chain. Every round is a
    written table, so no round depends on an executor that held an earlier one.
    """
    spark = edges.sparkSession
    links, path = _stored(_oriented(edges))
    while True:
        previous = path
        links, path = _stored(_smaller_to_smallest(_larger_to_smallest(links)))
        discard(spark, previous)
        ends = links.select(F.col("node").alias("end"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
            links.select("root", F.lit(0), F.lit(1))
        )
        ends = ends.groupBy("end").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if ends.where("below > 1 or (below = 1 and above = 1)").isEmpty():
            return links


def _stored(links: DataFrame) -> tuple[DataFrame, str]:
    path = fresh_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema("node long, root long").parquet(path), path


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.select(F.col("node").alias("at"), F.col("root").alias("next")).union(links.select("root", "node"))
    smallest = both.groupBy("at").agg(F.least(F.min("next"), F.col("at")).alias("root"))
    return both.where("next > at").join(smallest, "at").select(F.col("next").alias("node"), "root").where("node > root").distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    moved = links.join(smallest, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
    return moved.union(smallest).where("node > root").distinct()


def merge_links(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the trees of rows ``x`` and ``y`` pair by pair; ``parent`` names a smaller row of each row's tree, or itself."""
    while x.size:
        a, b = roots_of(parent, x), roots_of(parent, y)
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)  # one link per root takes effect; the rest are tried again


def roots_of(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The smallest row of the tree of each of ``rows``."""
    found = parent[rows]
    while not np.array_equal(found, above := parent[found]):
        found = above
    return found
