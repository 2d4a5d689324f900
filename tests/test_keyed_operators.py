"""The pure keyed operators on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from depotline.operators.maintain import DuplicateKeyError, align_to, append, delete_insert, merge_upsert, purge
from depotline.operators.nesting import nest_sorted, rank_in_group, without_copies


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_delete_insert_replaces_every_row_of_a_staged_key(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "id long, v string")
    delta = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z"), (4, "w")], "id long, v string")
    assert rows(delete_insert(target, delta, ["id"])) == [(1, "x"), (1, "y"), (1, "z"), (2, "c"), (3, "d"), (4, "w")]


def test_merge_upsert_replaces_matches_and_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    delta = spark.createDataFrame([(2, "B"), (3, "C")], "id long, v string")
    assert rows(merge_upsert(target, delta, ["id"])) == [(1, "a"), (2, "B"), (3, "C")]
    repeated = spark.createDataFrame([(2, "B"), (2, "b2")], "id long, v string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, repeated, ["id"])


def test_purge_keeps_null_keys_and_unlisted_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id long, v string")
    dead = spark.createDataFrame([(2,), (None,), (9,)], "id long")
    # An anti-join never matches a NULL key, so the NULL-keyed row stays.
    assert {tuple(r) for r in purge(target, dead, ["id"]).collect()} == {(1, "a"), (None, "n")}


def test_append_keeps_both_copies_and_aligns_columns(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    delta = spark.createDataFrame([("a", 1, 5)], "v string, id long, extra int")
    assert rows(append(target, delta)) == [(1, "a"), (1, "a")]


def test_align_to_adds_typed_nulls_drops_and_casts(spark):
    df = spark.createDataFrame([(1, "7", "gone")], "id int, n string, old string")
    target = spark.createDataFrame([], "id long, n long, new string").schema
    out = align_to(df, target)
    assert out.schema.simpleString() == "struct<id:bigint,n:bigint,new:string>"
    assert rows(out) == [(1, 7, None)]


def test_copies_are_numbered_and_nested_once(spark):
    items = spark.createDataFrame([(1, 7), (1, 5), (1, 7), (1, None), (1, None), (2, 7), (2, 7), (None, 3)], "parent long, id long")
    ranked = rank_in_group(items, "parent", "id").collect()
    assert sorted(ranked, key=str) == sorted([(1, None, 1), (1, 5, 2), (1, 7, 3), (2, 7, 1), (None, 3, 1)], key=str)
    nested = without_copies(nest_sorted(items, "parent", F.struct("id"), "items"), "items", "id").collect()
    assert {row.parent: [item.id for item in row["items"]] for row in nested} == {1: [None, 5, 7], 2: [7], None: [3]}
