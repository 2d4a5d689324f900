"""Table writers: replaced tables, appended rows and partitioned, key-clustered tables.

A stored table is a Parquet folder. Partitioned tables carry their partition
value in a ``partition_column`` (``month`` for the marts), which readers drop.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Directory name Spark gives the NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def stored_schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


def stored_schema_or_none(spark: SparkSession, path: str) -> StructType | None:
    """The stored table's schema, or None when no table is stored at ``path`` (one listing)."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Create or replace the table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append every row of ``df`` to the table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)


def clustered(df: DataFrame, partition_column: str, keys: list[str]) -> DataFrame:
    """Range-partition by (partition value, keys) and sort within tasks.

    Each task then writes a contiguous key range of one or two partitions, so
    every file of a partition covers a narrow key range and key lookups skip
    files by their min/max statistics. A hot partition value is split across
    many tasks by the key, which a hash on the partition value alone would not do.
    """
    order = [partition_column, *keys]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str,
    partition_value: Column | None,
    keys: list[str] | None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_column``, clustered by ``keys`` when given.

    ``partition_value`` computes the partition column when ``df`` lacks it.
    Without ``keys`` rows are written as they come, which keeps the layout of
    an already clustered input. With ``dynamic`` only the partitions present
    in ``df`` are replaced.
    """
    if partition_value is not None:
        df = df.withColumn(partition_column, partition_value)
    if keys:
        df = clustered(df, partition_column, keys)
    writer = df.write.mode(mode).partitionBy(partition_column)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def files_by_partition(df: DataFrame, partition_column: str) -> dict[str | None, list[str]]:
    """Names of a stored table's files by partition value, from its file listing (no job is run)."""
    marker = f"/{partition_column}="
    found: dict[str | None, list[str]] = {}
    for path in df.inputFiles():
        if marker in path:
            raw, name = path.split(marker, 1)[1].split("/", 1)
            value = unquote(raw)
            found.setdefault(None if value == NULL_PARTITION else value, []).append(name)
    return found


def partition_in(partition_column: str, values: list[str | None]) -> Column:
    """Whether a row lies in one of the partitions ``values``; None stands for the NULL partition."""
    given = [value for value in values if value is not None]
    found = F.col(partition_column).isin(*given) if given else F.lit(False)
    return found | F.col(partition_column).isNull() if None in values else found


def empty_partition(spark: SparkSession, path: str, partition_column: str, value: str, schema: StructType) -> None:
    """Replace one partition's rows with none (a partition whose rows all moved or were purged)."""
    data_schema = StructType([f for f in schema.fields if f.name != partition_column])
    spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{partition_column}={value}")
