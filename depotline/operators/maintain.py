"""Keyed maintenance of stored tables: upsert, delete-insert, purge, schema sync and refresh.

The pure operators take and return DataFrames. ``refresh_stored_table`` applies
them to a partitioned Parquet table in place. It rewrites only the partitions
that hold changed rows, with one clustered write that replaces them when all its
tasks have succeeded, so a write that fails leaves the table as it was. Every
step is idempotent: a repeated run converges on the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from depotline.operators.key_index import keys_by_partition
from depotline.session import discard, fresh_path
from depotline.sources.sinks import (
    NULL_PARTITION,
    empty_partition,
    files_by_partition,
    partition_in,
    read_table,
    stored_schema,
    stored_schema_or_none,
    write_partitioned,
)


class DuplicateKeyError(ValueError):
    """A change batch holds a key more than once where keys must be unique."""


def assert_unique_keys(delta: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when some key occurs twice in ``delta``; nothing is written."""
    dup = delta.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"change batch repeats key {shown}")


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in its order.

    Missing columns become typed NULLs, extra columns are dropped, and columns
    of another type are cast. The same holds for the fields of nested columns, at
    any depth: every value stays under its field's name.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*(_aligned(F.col(f"`{f.name}`"), present.get(f.name), f.dataType).alias(f.name) for f in schema.fields))


def _aligned(value: Column, present: DataType | None, wanted: DataType) -> Column:
    """``value`` of type ``present`` (None: there is no such value) in the type ``wanted``, nested fields matched by name."""
    if present is None:
        return F.lit(None).cast(wanted)
    if present.simpleString() == wanted.simpleString():
        return value
    if isinstance(present, StructType) and isinstance(wanted, StructType):
        inner = {f.name: f.dataType for f in present.fields}
        fields = [_aligned(value.getField(f.name) if f.name in inner else value, inner.get(f.name), f.dataType).alias(f.name) for f in wanted.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(present, ArrayType) and isinstance(wanted, ArrayType):
        return F.transform(value, lambda item: _aligned(item, present.elementType, wanted.elementType))
    if isinstance(present, MapType) and isinstance(wanted, MapType) and present.keyType == wanted.keyType:
        return F.transform_values(value, lambda _, item: _aligned(item, present.valueType, wanted.valueType))
    return value.cast(wanted)


def merge_upsert(target: DataFrame, delta: DataFrame, keys: list[str], check_unique: bool = True) -> DataFrame:
    """Matched rows replaced whole, new keys inserted, other target rows kept."""
    if check_unique:
        assert_unique_keys(delta, keys)
    return delete_insert(target, delta, keys)


def delete_insert(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Every target row whose key is in ``delta`` removed, then every ``delta`` row added.

    Several delta rows per key are allowed; each key's rows come wholly from one side.
    """
    aligned = align_to(target, delta.schema)
    kept = aligned.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta)


def purge(target: DataFrame, dead_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not among ``dead_keys`` (an anti-join; NULL keys never match)."""
    return target.join(dead_keys.select(*keys).distinct(), keys, "left_anti")


def append(target: DataFrame, delta: DataFrame) -> DataFrame:
    """All target rows followed by all delta rows, as a bag."""
    return target.unionByName(align_to(delta, target.schema))


def table_drift(stored: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` on which two tables of unique keys and equal columns disagree.

    ``drift`` is ``missing`` (only rebuilt), ``extra`` (only stored) or ``changed``,
    for which ``changed_columns`` names the differing columns in order.
    """
    columns = sorted(name for name in rebuilt.columns if name != key)
    sides = [df.select(key, F.struct(*columns).alias(side)) for df, side in ((stored, "__stored"), (rebuilt, "__rebuilt"))]
    both = sides[0].join(sides[1], key, "full")
    names = [F.when(~F.col("__stored")[name].eqNullSafe(F.col("__rebuilt")[name]), F.lit(name)) for name in columns]
    drift = F.when(F.col("__stored").isNull(), "missing").when(F.col("__rebuilt").isNull(), "extra").otherwise("changed")
    found = both.select(key, drift.alias("drift"), F.array_compact(F.array(*names)).alias("changed_columns"))
    found = found.where("drift != 'changed' or size(changed_columns) > 0")
    return found.withColumn("changed_columns", F.when(F.col("drift") == "changed", F.col("changed_columns")))


@dataclass
class RefreshResult:
    path: str
    created: bool
    rewritten_partitions: list[str]
    emptied_partitions: list[str]
    schema_changed: bool


def _collect_partition_values(df: DataFrame, column: str) -> list[str | None]:
    # Bounded by the number of partitions of the table (months).
    return [r[0] for r in df.select(column).distinct().collect()]


def refresh_stored_table(
    spark: SparkSession,
    path: str,
    delta: DataFrame,
    keys: list[str],
    partition_column: str,
    partition_value: Column | None,
    dead_keys: DataFrame | None = None,
    unique: bool = False,
    cluster_keys: list[str] | None = None,
    stage_delta: bool = True,
) -> RefreshResult:
    """Apply one change batch to the partitioned table at ``path`` (see ``_refresh``).

    The staging folders the refresh creates are removed when it ends.
    """
    staging: list[str] = []
    try:
        return _refresh(
            spark, path, delta, keys, partition_column, partition_value, dead_keys, unique, cluster_keys,
            stage_delta, staging,
        )
    finally:
        for folder in staging:
            discard(spark, folder)


def _refresh(
    spark: SparkSession,
    path: str,
    delta: DataFrame,
    keys: list[str],
    partition_column: str,
    partition_value: Column | None,
    dead_keys: DataFrame | None,
    unique: bool,
    cluster_keys: list[str] | None,
    stage_delta: bool,
    staging: list[str],
) -> RefreshResult:
    """Apply one change batch to the partitioned table at ``path``.

    All stored rows of each key in ``delta`` or ``dead_keys`` give way to the
    delta's rows for that key, of which there may be none (with ``unique`` a delta
    that repeats a key is rejected before the table is touched). The table's
    columns follow ``delta``'s. Without a table at ``path`` the delta becomes the
    table.

    The table's key index names the partitions that hold any of these keys, and
    only they are read. Whole rows are compared, NULLs and repeats included, to
    find the keys that really change. Only partitions that hold such rows, before
    or after, are rewritten, and a batch that changes nothing writes nothing.

    ``partition_value`` computes the partition column; when it is None the
    delta already carries ``partition_column``. With ``stage_delta`` the delta is
    computed once into a fresh folder that every later step reads.
    """
    cluster_keys = cluster_keys or keys
    if partition_value is not None:
        delta = delta.withColumn(partition_column, partition_value.cast("string"))
    data_fields = [f for f in delta.schema.fields if f.name != partition_column]
    columns = [*(f.name for f in data_fields), partition_column]
    with_partition = StructType([*data_fields, StructField(partition_column, StringType())])
    delta = delta.withColumn(partition_column, F.col(partition_column).cast("string")).select(*columns)
    if stage_delta:
        delta_path = fresh_path(spark, "delta")
        staging.append(delta_path)
        delta.write.parquet(delta_path)
        delta = read_table(spark, delta_path, with_partition)
    if unique:
        assert_unique_keys(delta, keys)
    stored = stored_schema_or_none(spark, path)
    if stored is None:
        write_partitioned(delta, path, partition_column, None, cluster_keys)
        written = files_by_partition(read_table(spark, path, with_partition), partition_column)
        return RefreshResult(path, True, sorted(map(_partition_name, written)), [], False)

    stored_data = [f for f in stored.fields if f.name != partition_column]
    table = read_table(spark, path, StructType([*stored_data, StructField(partition_column, StringType())]))
    files = files_by_partition(table, partition_column)
    index = keys_by_partition(spark, path, table, keys, partition_column)
    table = align_to(table, with_partition)
    schema_changed = _shape(stored_data) != _shape(data_fields)

    replaced = delta.select(*keys)
    if dead_keys is not None:
        replaced = replaced.unionByName(dead_keys.select(*keys))
    replaced = replaced.distinct()
    # Here and below, what is collected is bounded by the number of partitions of the table (months).
    holding = _collect_partition_values(index.join(replaced, keys, "left_semi"), partition_column)
    before = table.where(partition_in(partition_column, holding)).join(replaced, keys, "left_semi")
    balance = delta.withColumn("__n", F.lit(1)).unionByName(before.withColumn("__n", F.lit(-1)))
    changed = balance.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n != 0").select(*keys, partition_column).distinct()
    changed_path = fresh_path(spark, "changed")
    staging.append(changed_path)
    changed.write.parquet(changed_path)
    changed = read_table(spark, changed_path, changed.schema)

    touched = _collect_partition_values(changed, partition_column)
    if schema_changed:
        touched = list({*touched, *files})
    if not touched:
        return RefreshResult(path, False, [], [], False)
    changed_keys = changed.select(*keys).distinct()
    kept = table.where(partition_in(partition_column, touched)).join(changed_keys, keys, "left_anti")
    rows = kept.unionByName(delta.join(changed_keys, keys, "left_semi"))
    # A dynamic overwrite replaces partitions only once every row is written, so it may read the table itself.
    write_partitioned(rows, path, partition_column, None, cluster_keys, dynamic=True)
    # It leaves partitions alone that no row was written to.
    now = files_by_partition(read_table(spark, path, with_partition), partition_column)
    emptied = [value for value in touched if value in files and now.get(value) == files[value]]
    for value in emptied:
        empty_partition(spark, path, partition_column, _partition_name(value), with_partition)
    rewritten = sorted(_partition_name(value) for value in touched if value not in emptied)
    return RefreshResult(path, False, rewritten, sorted(map(_partition_name, emptied)), schema_changed)


def _partition_name(value: str | None) -> str:
    return NULL_PARTITION if value is None else value


def _shape(fields) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability (stored copies read back as nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in fields]


def purge_stored_table(spark: SparkSession, path: str, dead: DataFrame, keys: list[str]) -> str:
    """Delete the rows of ``dead`` keys from the unpartitioned table at ``path``.

    The remaining rows are staged in a fresh folder first, then replace the table.
    If that fails, the error names the folder, which is kept.
    """
    schema = stored_schema(spark, path)
    kept = purge(read_table(spark, path, schema), dead, keys)
    stage_path = fresh_path(spark, "staging")
    kept.write.parquet(stage_path)
    try:
        read_table(spark, stage_path, schema).write.mode("overwrite").parquet(path)
    except Exception as error:
        raise RuntimeError(f"{path} was not replaced; its remaining rows are in {stage_path}") from error
    discard(spark, stage_path)
    return path
