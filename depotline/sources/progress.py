"""How far the sources of each stored table have been taken in.

A progress table only ever grows: each finished run appends one row per stored
table with the latest sync time it took in, so a run that breaks off leaves the
earlier times in force.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SCHEMA = "mart string, mark timestamp"


def read_progress(spark: SparkSession, path: str, mart: str) -> str | None:
    """The latest sync time stored for ``mart`` as UTC text, or None."""
    try:
        marks = spark.read.schema(_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return marks.where(F.col("mart") == F.lit(mart)).agg(F.max("mark").cast("string")).first()[0]


def store_progress(spark: SparkSession, path: str, mart: str, mark: str) -> None:
    """Note that the sources of ``mart`` have been taken in up to ``mark``, a UTC time as text."""
    spark.range(1).select(F.lit(mart).alias("mart"), F.lit(mark).cast("timestamp").alias("mark")).write.mode("append").parquet(path)
