"""Where the keys of a stored table lie, so that a refresh reads only the partitions that hold its keys.

The index is a narrow table of key and partition in the table's own folder, under
a name that readers of the table skip. Beside the keys of each partition it notes
which files they were read from. A partition whose files have changed since is
read again before the index is used, so it can never miss a key, whoever wrote to
the table and wherever a write broke off.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotline.sources.sinks import files_by_partition, partition_in, read_table, write_partitioned

FOLDER = "_keys"
_FILES = "__files"


def keys_by_partition(spark: SparkSession, path: str, table: DataFrame, keys: list[str], partition_column: str) -> DataFrame:
    """The ``keys`` and partition of every row of ``table``, which is the table stored at ``path``."""
    fields = [StructField(name, table.schema[name].dataType) for name in keys]
    schema = StructType([*fields, StructField(_FILES, StringType()), StructField(partition_column, StringType())])
    states = {value: _digest(files) for value, files in files_by_partition(table, partition_column).items()}
    noted = F.col(_FILES).isNotNull()  # one such row for each partition, without keys

    index = _read(spark, path, schema)
    known = {} if index is None else {row[0]: row[1] for row in index.where(noted).select(partition_column, _FILES).collect()}
    stale = [value for value, state in states.items() if known.get(value) != state]
    if stale:
        rows = table.where(partition_in(partition_column, stale)).select(*keys, F.lit(None).cast("string").alias(_FILES), partition_column)
        notes = spark.createDataFrame([(*[None] * len(keys), states[value], value) for value in stale], schema)
        write_partitioned(rows.unionByName(notes), f"{path}/{FOLDER}", partition_column, None, keys, dynamic=True)
        index = _read(spark, path, schema)
    if index is None:  # a table without files
        return table.select(*keys, partition_column)
    return index.where(~noted).drop(_FILES)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return read_table(spark, f"{path}/{FOLDER}", schema)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _digest(files: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()
