"""Nesting children into arrays, numbering within groups and top-1 per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nest_sorted(df: DataFrame, key: str | list[str], element: Column, name: str) -> DataFrame:
    """One row per ``key`` with ``name`` = all ``element`` structs of the group, sorted.

    Structs sort by their fields in order, NULL fields first, so the first field
    (an id) decides the order. Duplicates are kept. ``collect_list`` runs as a
    partial (map-side) and final aggregate; one group's array must fit in a task.
    """
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(element)).alias(name))


def without_copies(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` whose sorted array ``name`` holds each ``key``, the first field of its structs, once."""
    follows = lambda item, at: (at > 0) & F.get(F.col(name), at - 1)[key].eqNullSafe(item[key])
    return df.withColumn(name, F.filter(name, lambda item, at: ~follows(item, at)))


def rank_in_group(df: DataFrame, group: str, order: str, name: str = "position") -> DataFrame:
    """Distinct (group, id) rows numbered by id within their group from 1, in one window per group.

    The window that numbers the ids also finds the copies, which follow each other
    in it, so rows already dealt by the group aren't moved again. A whole group is
    numbered in one task. Use it where the result holds each group in one row
    anyway (a nested array per group); otherwise ``rank_ids_in_group`` spreads a
    large group over many tasks.
    """
    w = Window.partitionBy(group).orderBy(F.col(order).asc_nulls_first())
    is_copy = (F.row_number().over(w) > 1) & F.lag(order).over(w).eqNullSafe(F.col(order))
    ranked = df.withColumns({name: F.dense_rank().over(w).cast("long"), "__is_copy": is_copy})
    return ranked.where(~F.col("__is_copy")).drop("__is_copy")


# Ids of one group are cut into ranges of 2**ID_RANGE_BITS consecutive values for numbering.
ID_RANGE_BITS = 20


def rank_ids_in_group(df: DataFrame, group: str, order: str, name: str = "position", range_bits: int = ID_RANGE_BITS) -> DataFrame:
    """Distinct (group, id) rows numbered by id within their group from 1, with no gaps.

    Exact copies of a row collapse to one. The ids of a group are cut into fixed
    ranges of ``2**range_bits`` values (an exact integer shift), so no window sees
    more ids than that and a group holding a third of all rows is spread over
    many tasks: each row is ranked within its (group, range), and the counts of
    the group's earlier ranges, summed on a small per-range count table, are
    added. The ranges are a pure function of the id, so a recomputed task gives
    the same numbers. The rows are hash-exchanged once on (group, range), and
    the count table reads that same exchange.
    """
    ranged = df.withColumn("__range", F.shiftright(F.col(order), range_bits))
    ranged = ranged.repartition(group, "__range").dropDuplicates([group, "__range", order])
    w = Window.partitionBy(group, "__range").orderBy(F.col(order).asc_nulls_first())
    ranked = ranged.withColumn("__in_range", F.row_number().over(w))
    counts = ranked.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("__g"), F.col("__range").alias("__r"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    # Null-safe equality adds no inferred not-null filters, so both branches keep one plan below
    # the exchange and the count table reuses the rows' exchange instead of shuffling them again.
    cond = F.col(group).eqNullSafe(F.col("__g")) & F.col("__range").eqNullSafe(F.col("__r"))
    out = ranked.join(offsets, cond, "inner")
    return out.withColumn(name, (F.col("__offset") + F.col("__in_range")).cast("long")).drop(
        "__range", "__in_range", "__offset", "__g", "__r"
    )


def first_per_group(df: DataFrame, group: str | list[str], order: list[Column]) -> DataFrame:
    """The first row of each group by ``order``; planned as a window group limit."""
    groups = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
