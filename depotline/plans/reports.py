"""Replication reports: liveness counts, recently changed keys, shipments to rebuild."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.times import DEFAULT_AS_OF, as_date, synced_since
from depotline.sources.schemas import REPLICATED_TABLES, TABLES_WITH_COPIES
from depotline.sources.tables import SourceTables, open_sources

# Tables with a replication tombstone.
TOMBSTONED_TABLES = tuple(t for t in REPLICATED_TABLES if t != "tickets")


def liveness_counts(src: SourceTables) -> DataFrame:
    """Per table: distinct rows, and rows by tombstone state and liveness rule.

    Replayed copies of a row share its id, so distinct (id, tombstone) pairs
    count each row once; the union of one-row results is tiny.
    """
    parts = []
    for name in TOMBSTONED_TABLES:
        # Replayed copies share their id, so (id, tombstone) pairs count each row once
        # while only two narrow columns are shuffled; tables without copies need no de-duplication.
        t = src.table(name).select("id", "_fivetran_deleted")
        if name in TABLES_WITH_COPIES:
            t = t.distinct()
        flag = F.col("_fivetran_deleted")
        parts.append(
            t.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(flag == F.lit(False), 1)).alias("strict_live"),
                F.count(F.when(flag.isNull() | (flag == F.lit(False)), 1)).alias("lenient_live"),
                F.count(F.when(flag == F.lit(True), 1)).alias("tombstoned"),
                F.count(F.when(flag.isNull(), 1)).alias("unknown"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", *[F.col(c).cast("long") for c in ("rows", "strict_live", "lenient_live", "tombstoned", "unknown")])


def changed_keys(src: SourceTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """(table_name, id) of every row replicated since the start of the day before ``as_of``."""
    parts = [
        src.table(name).where(synced_since(as_of)).select(F.lit(name).alias("table_name"), F.col("id"))
        for name in REPLICATED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def shipments_either_synced(src: SourceTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Shipments to rebuild because the shipment or its carrier record was replicated recently."""
    s = src.shipments.select("id", "shipping_method_id", synced_since(as_of).alias("shipment_recent"))
    # Only recently replicated carrier records can set the flag, so the carrier side is filtered at the
    # scan before the join; carrier ids are unique, so no shipment row multiplies.
    c = src.carrier_shipments.where(synced_since(as_of)).select(F.col("id").alias("__cs_id"))
    out = s.join(c, F.col("shipping_method_id") == F.col("__cs_id"), "left").select(
        "id", F.coalesce("shipment_recent", F.lit(False)).alias("shipment_recent"),
        F.col("__cs_id").isNotNull().alias("carrier_recent"),
    )
    return out.where(F.col("shipment_recent") | F.col("carrier_recent"))


def liveness_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return liveness_counts(open_sources(spark, data_dir))


def changed_keys_job(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    return changed_keys(open_sources(spark, data_dir), as_date(as_of, DEFAULT_AS_OF))


def shipments_either_synced_job(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    return shipments_either_synced(open_sources(spark, data_dir), as_date(as_of, DEFAULT_AS_OF))
