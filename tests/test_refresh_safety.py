"""A refresh stores every real change, survives failed writes and keeps its layout; the rows are made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from depotline.functions.text import tag_id_text
from depotline.operators.maintain import refresh_stored_table, table_drift
from depotline.session import fresh_path
from depotline.sources.sinks import read_table, write_partitioned

SCHEMA = "id long, notes string, internal_notes string, month string"


def refresh(spark, path, rows, schema=SCHEMA, dead=None):
    delta = spark.createDataFrame(rows, schema)
    gone = None if dead is None else spark.createDataFrame([(i,) for i in dead], "id long")
    return refresh_stored_table(spark, path, delta, ["id"], "month", None, dead_keys=gone)


def stored(spark, path):
    return sorted(tuple(r) for r in read_table(spark, path).select("id", "notes", "internal_notes", "month").collect())


def test_a_value_that_moves_between_nullable_columns_is_stored(spark):
    path = fresh_path(spark, "notes")
    refresh(spark, path, [(1, "x", None, "2024-01"), (2, "y", None, "2024-02")])
    result = refresh(spark, path, [(1, None, "x", "2024-01")])
    assert result.rewritten_partitions == ["2024-01"]
    assert stored(spark, path) == [(1, None, "x", "2024-01"), (2, "y", None, "2024-02")]
    again = refresh(spark, path, [(1, None, "x", "2024-01")])
    assert again.rewritten_partitions == again.emptied_partitions == []


def test_keys_that_rebuild_to_nothing_leave_and_months_empty(spark):
    path = fresh_path(spark, "notes")
    refresh(spark, path, [(1, "x", None, "2024-01"), (2, "y", None, "2024-02"), (3, "z", None, None)])
    result = refresh(spark, path, [(3, "z", None, "2024-03")], dead=[1, 3])
    assert stored(spark, path) == [(2, "y", None, "2024-02"), (3, "z", None, "2024-03")]
    assert result.emptied_partitions == ["2024-01", "__HIVE_DEFAULT_PARTITION__"]


def test_rows_that_leave_nothing_behind_in_their_month_go(spark):
    path = fresh_path(spark, "notes")
    refresh(spark, path, [(1, "x", None, "2024-01"), (2, "y", None, "2024-02"), (3, "z", None, None)])
    assert refresh(spark, path, [], dead=[1]).emptied_partitions == ["2024-01"]
    assert stored(spark, path) == [(2, "y", None, "2024-02"), (3, "z", None, None)]
    assert refresh(spark, path, [], dead=[1]).emptied_partitions == []
    assert refresh(spark, path, [], dead=[1, 2, 3]).emptied_partitions == ["2024-02", "__HIVE_DEFAULT_PARTITION__"]
    assert read_table(spark, path, spark.createDataFrame([], SCHEMA).schema).count() == 0
    refresh(spark, path, [(2, "back", None, "2024-02")])
    assert stored(spark, path) == [(2, "back", None, "2024-02")]


def test_a_refresh_reads_only_the_months_that_hold_its_keys(spark):
    path = fresh_path(spark, "notes")
    refresh(spark, path, [(i, "x", None, f"2024-{i:02d}") for i in range(1, 10)])
    refresh(spark, path, [(1, "y", None, "2024-01")])  # indexes the table
    for month in range(4, 10):  # whatever reads these months from now on fails
        for file in glob.glob(f"{path}/month=2024-{month:02d}/*.parquet"):
            with open(file, "r+b") as broken:
                broken.truncate(10)
    result = refresh(spark, path, [(2, "moved", None, "2024-03")], dead=[1, 77])
    assert (result.rewritten_partitions, result.emptied_partitions) == (["2024-03"], ["2024-01", "2024-02"])
    left = read_table(spark, path, spark.createDataFrame([], SCHEMA).schema).where("month < '2024-04'")
    assert sorted(map(tuple, left.collect())) == [(2, "moved", None, "2024-03"), (3, "x", None, "2024-03")]


def test_rows_written_past_the_index_are_found(spark):
    path = fresh_path(spark, "notes")
    refresh(spark, path, [(1, "x", None, "2024-01"), (2, "y", None, "2024-02")])
    refresh(spark, path, [(1, "z", None, "2024-01")])
    more = spark.createDataFrame([(5, "added", None, "2024-01"), (6, "added", None, "2024-04")], SCHEMA)
    more.write.mode("append").partitionBy("month").parquet(path)
    refresh(spark, path, [(6, "new", None, "2024-02")], dead=[5])
    assert stored(spark, path) == [(1, "z", None, "2024-01"), (2, "y", None, "2024-02"), (6, "new", None, "2024-02")]


def test_nested_fields_keep_their_values_when_they_are_added_dropped_moved_or_retyped(spark):
    path = fresh_path(spark, "nested")
    older = "id long, items array<struct<b:string,a:long,gone:string>>, place struct<y:string,x:struct<q:long,p:long>>, month string"
    newer = "id long, items array<struct<a:long,b:long,added:double>>, place struct<x:struct<p:long,q:long>,y:string,z:date>, month string"
    rows = [(1, [("7", 1, "g"), None], ("why", (2, 3)), "2024-01"), (2, None, None, "2024-02"), (3, [], ("w", None), "2024-02")]
    refresh(spark, path, rows, older)
    result = refresh(spark, path, [(4, [(5, 6, 0.5)], ((8, 9), "t", None), "2024-03")], newer)
    assert result.schema_changed
    table = read_table(spark, path)
    assert table.schema.simpleString() == spark.createDataFrame([], newer).schema.simpleString()
    assert sorted(map(tuple, table.collect())) == [
        (1, [(1, 7, None), None], ((3, 2), "why", None), "2024-01"), (2, None, None, "2024-02"),
        (3, [], (None, "w", None), "2024-02"), (4, [(5, 6, 0.5)], ((8, 9), "t", None), "2024-03"),
    ]


@pytest.mark.parametrize("schema", [SCHEMA, SCHEMA.replace("internal_notes string", "internal_notes string, extra long")])
def test_a_write_that_fails_leaves_the_table_as_it_was(spark, schema):
    path = fresh_path(spark, "notes")
    rows = [(i, "x", None, f"2024-0{i % 3 + 1}") for i in range(30)]
    refresh(spark, path, rows)
    before = stored(spark, path)
    extra = (None,) if "extra" in schema else ()
    delta = spark.createDataFrame([(i, "new", None, *extra, "2024-01") for i in range(9)], schema)
    broken = delta.withColumn("notes", F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("notes")))
    with pytest.raises(Exception, match="made to fail"):
        refresh_stored_table(spark, path, broken, ["id"], "month", None, stage_delta=False)
    assert stored(spark, path) == before


def test_files_of_a_month_do_not_overlap_after_a_refresh(spark):
    path = fresh_path(spark, "notes")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps several files a month at this size
    try:
        write_partitioned(spark.range(4000).selectExpr("id", "'x' notes", "string(null) internal_notes", "'2024-01' month"), path, "month", None, ["id"])
        refresh(spark, path, [(i, "new", None, "2024-01") for i in range(0, 4000, 7)])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = read_table(spark, path).groupBy(F.input_file_name()).agg(F.min("id").alias("low"), F.max("id").alias("high")).orderBy("low").collect()
    assert len(files) > 2
    assert all(a.high < b.low for a, b in zip(files, files[1:]))


def test_only_whole_json_lists_give_tags(spark):
    texts = {"[2]": ["2"], '["2","10"]': ["2", "10"], "[]": [], "[2, 99]": ["2", "99"], "[2] x": None, "[2]]": None, "[2],[3]": None, "oops": None, None: None, "[2": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tag_id_text("t").alias("ids")).collect()
    assert {r.t: r.ids for r in rows} == texts


def test_drift_names_missing_extra_and_changed_rows(spark):
    schema = "id long, a double, tags array<struct<x:string>>"
    same = (1, float("nan"), [(None,)])
    stored = spark.createDataFrame([same, (2, 1.0, None), (3, None, [("p",)])], schema)
    rebuilt = spark.createDataFrame([same, (3, 2.0, [("q",)]), (4, 1.0, None)], schema)
    found = {row.id: (row.drift, row.changed_columns) for row in table_drift(stored, rebuilt, "id").collect()}
    assert found == {2: ("extra", None), 3: ("changed", ["a", "tags"]), 4: ("missing", None)}
