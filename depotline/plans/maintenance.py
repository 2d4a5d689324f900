"""Stored tables: full builds, scheduled refreshes, replays and table reports.

The orders table is partitioned by month of ``created_at``, the appointments
table by month of ``delivery_date`` and the shipments table by month of
``shipped_at``; rows are clustered by id within each month. The ticket mapping
is partitioned by the month its ticket was created, so a refresh of recently
replicated tickets rewrites few months.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotline.functions.times import (
    DEFAULT_AS_OF,
    DEFAULT_CUTOFF,
    as_date,
    month_of,
    synced_from,
    synced_since,
)
from depotline.operators.liveness import dead_keys
from depotline.operators.maintain import RefreshResult, refresh_stored_table, table_drift
from depotline.plans.appointments import APPOINTMENTS_MART_COLUMNS, ORDER_SOURCE_TYPE, appointments_mart
from depotline.plans.orders import ORDERS_MART_COLUMNS, orders_mart
from depotline.plans.shipments import CARRIER_METHOD, SHIPMENTS_MART_COLUMNS, shipments_mart
from depotline.plans.tickets import (
    MAPPING_COLUMNS,
    recent_tickets,
    ticket_order_mapping,
    ticket_order_mapping_with_month,
    tickets_to_map_again,
)
from depotline.session import discard, fresh_path
from depotline.sources.progress import read_progress, store_progress
from depotline.sources.sinks import read_table, replace_table, table_exists, write_partitioned
from depotline.sources.tables import SourceTables, open_sources

PARTITION = "month"

# Each stored table: partition source column, clustering keys and output columns.
TABLES = {
    "orders": ("created_at", ["id"], ORDERS_MART_COLUMNS),
    "appointments": ("delivery_date", ["id", "logistics_shipment_id"], APPOINTMENTS_MART_COLUMNS),
    "shipments": ("shipped_at", ["id"], SHIPMENTS_MART_COLUMNS),
}


def read_stored(spark: SparkSession, path: str, columns: tuple[str, ...], schema: StructType | None = None) -> DataFrame:
    """A stored table without its partition column, in the given column order.

    A table without rows has no files to take a schema from, so it needs ``schema``.
    """
    return read_table(spark, path, schema).select(*columns)


def write_mart(df: DataFrame, path: str, table: str) -> None:
    """Write a mart partitioned by month and clustered by its keys."""
    source, keys, _ = TABLES[table]
    write_partitioned(df, path, PARTITION, month_of(source), keys)


def _build_and_store(spark: SparkSession, df: DataFrame, table: str, path: str | None) -> DataFrame:
    path = path or fresh_path(spark, f"{table}_mart")
    write_mart(df, path, table)
    return read_stored(spark, path, TABLES[table][2], df.schema)


# Full builds ---------------------------------------------------------------------


def _stored_appointments(spark: SparkSession, appointments_path: str | None) -> DataFrame | None:
    """The maintained appointments table's columns that the orders table reads, when a path is given."""
    if appointments_path is None:
        return None
    return read_table(spark, appointments_path).select(
        "fulfillment_orders_id", "type_name", "delivery_date", "external_location_name"
    )


def orders_mart_build(
    spark: SparkSession,
    data_dir: str,
    cutoff: str | dt.date | None = None,
    path: str | None = None,
    appointments_path: str | None = None,
) -> DataFrame:
    """Build and store the orders table; ``cutoff`` 'none' builds every live order.

    Partner locations come from the stored appointments table at
    ``appointments_path`` when given, else from appointments built from the sources.
    """
    src = open_sources(spark, data_dir)
    built = orders_mart(src, as_date(cutoff, DEFAULT_CUTOFF), appointments=_stored_appointments(spark, appointments_path))
    return _build_and_store(spark, built, "orders", path)


def appointments_mart_build(spark: SparkSession, data_dir: str, cutoff: str | dt.date | None = None, path: str | None = None) -> DataFrame:
    """Build and store the appointments table; ``cutoff`` 'none' builds every live appointment."""
    src = open_sources(spark, data_dir)
    return _build_and_store(spark, appointments_mart(src, as_date(cutoff, DEFAULT_CUTOFF)), "appointments", path)


def shipments_mart_build(spark: SparkSession, data_dir: str, cutoff: str | dt.date | None = None, path: str | None = None) -> DataFrame:
    """Build and store the shipments table; ``cutoff`` 'none' builds every qualifying shipment."""
    src = open_sources(spark, data_dir)
    return _build_and_store(spark, shipments_mart(src, as_date(cutoff, DEFAULT_CUTOFF)), "shipments", path)


def ticket_order_mapping_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Map every ticket and replace the mapping table with the result."""
    src = open_sources(spark, data_dir)
    path = path or fresh_path(spark, "ticket_order_mapping")
    mapping = ticket_order_mapping_with_month(src)
    write_partitioned(mapping, path, PARTITION, None, ["ticket_id"])
    return read_stored(spark, path, MAPPING_COLUMNS, mapping.schema)


def ticket_order_mapping_replace(
    spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None, path: str | None = None
) -> DataFrame:
    """Replace the mapping table with the mappings of recently replicated tickets only.

    Earlier mappings vanish. The staged recent tickets are persisted while the
    mapping is computed and written, and released afterwards.
    """
    src = open_sources(spark, data_dir)
    staged = recent_tickets(src, as_date(as_of, DEFAULT_AS_OF)).persist()
    try:
        path = path or fresh_path(spark, "ticket_order_mapping")
        replace_table(ticket_order_mapping(src, staged), path)
    finally:
        staged.unpersist()
    return read_stored(spark, path, MAPPING_COLUMNS)


# Scheduled refreshes ---------------------------------------------------------------


def refresh_orders_table(
    spark: SparkSession,
    data_dir: str,
    path: str,
    as_of: str | dt.date | None = None,
    appointments_path: str | None = None,
) -> RefreshResult:
    """One scheduled refresh of the stored orders table at ``path``.

    Orders replicated since the start of the day before ``as_of`` are rebuilt
    (their children semi-joined to them first) and upserted by id; a repeated
    id fails the run before the table is touched. Orders tombstoned or
    soft-deleted anywhere in the source are purged. Without a table every
    live order is built. Partner locations come from the stored appointments
    table at ``appointments_path`` when given.
    """
    recent = synced_since(as_date(as_of, DEFAULT_AS_OF))
    return _refresh_orders(open_sources(spark, data_dir), path, recent, _stored_appointments(spark, appointments_path))


def _refresh_orders(src: SourceTables, path: str, recent: Column, visits: DataFrame | None = None) -> RefreshResult:
    if table_exists(src.spark, path):
        delta = orders_mart(src, None, orders=src.orders.where(recent), appointments=visits)
    else:
        delta = orders_mart(src, None, appointments=visits)
    dead = dead_keys(src.orders, "id", soft_delete="deleted_at")
    return refresh_stored_table(
        src.spark, path, delta, ["id"], PARTITION, month_of("created_at"), dead_keys=dead, unique=True
    )


def refresh_appointments_table(spark: SparkSession, data_dir: str, path: str, as_of: str | dt.date | None = None) -> RefreshResult:
    """One scheduled refresh of the stored appointments table at ``path``.

    Appointments replicated since the start of the day before ``as_of`` are
    rebuilt and replace all rows of their id (several rows per id allowed, or
    none); tombstoned appointments are purged. Rows whose delivery month changed move
    to the new month and emptied months are emptied. Without a table every
    live appointment is built.
    """
    return _refresh_appointments(open_sources(spark, data_dir), path, synced_since(as_date(as_of, DEFAULT_AS_OF)))


def _refresh_appointments(src: SourceTables, path: str, recent: Column) -> RefreshResult:
    if table_exists(src.spark, path):
        delta = appointments_mart(src, None, appointments=src.appointments.where(recent))
    else:
        delta = appointments_mart(src, None)
    dead = dead_keys(src.appointments, "id").unionByName(src.appointments.where(recent).select("id"))
    return refresh_stored_table(
        src.spark, path, delta, ["id"], PARTITION, month_of("delivery_date"), dead_keys=dead,
        cluster_keys=["id", "logistics_shipment_id"],
    )


def refresh_shipments_table(spark: SparkSession, data_dir: str, path: str, as_of: str | dt.date | None = None) -> RefreshResult:
    """One scheduled refresh of the stored shipments table at ``path``.

    Shipments whose own row or whose carrier record was replicated since the
    start of the day before ``as_of`` are rebuilt and replace their stored row, or
    remove it if they no longer qualify (a repeated id fails the run). Shipments
    tombstoned in the source, or whose method is no longer an external carrier
    shipment, are purged. Without a table every qualifying shipment is built.
    """
    return _refresh_shipments(open_sources(spark, data_dir), path, synced_since(as_date(as_of, DEFAULT_AS_OF)))


def _refresh_shipments(src: SourceTables, path: str, recently: Column) -> RefreshResult:
    recent = _recent_shipments(src, recently)
    if table_exists(src.spark, path):
        delta = shipments_mart(src, None, shipments=src.shipments.join(recent, "id", "left_semi"))
    else:
        delta = shipments_mart(src, None)
    method = F.col("shipping_method_type")
    dead = src.shipments.where(
        (F.col("_fivetran_deleted") == F.lit(True)) | (method.isNotNull() & (method != F.lit(CARRIER_METHOD)))
    ).select("id")
    return refresh_stored_table(
        src.spark, path, delta, ["id"], PARTITION, month_of("shipped_at"), dead_keys=dead.unionByName(recent), unique=True
    )


def _recent_shipments(src: SourceTables, recently: Column) -> DataFrame:
    """Ids of shipments whose own row or carrier record, live or not, was replicated ``recently``."""
    carrier = F.when(F.col("shipping_method_type") == F.lit(CARRIER_METHOD), F.col("shipping_method_id"))
    records = src.carrier_shipments.where(recently).select("id").distinct()
    by_record = src.shipments.select("id", carrier.alias("record")).join(records.withColumnRenamed("id", "record"), "record", "left_semi")
    return src.shipments.where(recently).select("id").unionByName(by_record.select("id")).distinct()


def refresh_ticket_mapping(spark: SparkSession, data_dir: str, path: str, as_of: str | dt.date | None = None) -> RefreshResult:
    """One scheduled refresh of the stored ticket mapping at ``path``.

    Tickets replicated since the start of the day before ``as_of`` are mapped;
    stored rows of the re-mapped tickets are deleted and the new rows
    inserted, so older mappings accumulate. Creates the table when absent.
    """
    return _refresh_mapping(open_sources(spark, data_dir), path, synced_since(as_date(as_of, DEFAULT_AS_OF)))


def _refresh_mapping(src: SourceTables, path: str, recent: Column) -> RefreshResult:
    return _store_mapping(src, path, ticket_order_mapping_with_month(src, src.tickets.where(recent)))


def _store_mapping(src: SourceTables, path: str, delta: DataFrame, dead: DataFrame | None = None) -> RefreshResult:
    keys = ["ticket_id", "fulfillment_orders_id"]
    return refresh_stored_table(src.spark, path, delta, ["ticket_id"], PARTITION, None, dead_keys=dead, cluster_keys=keys)


def refresh_ticket_mapping_from_orders(spark: SparkSession, data_dir: str, path: str, as_of: str | dt.date | None = None) -> RefreshResult:
    """Correct the stored ticket mapping at ``path`` for orders replicated since the start of the day before ``as_of``.

    Only tickets whose mapping such an order can alter are mapped again, whenever
    the ticket itself was replicated; the others keep their rows.
    """
    src = open_sources(spark, data_dir)
    changed = src.orders.where(synced_since(as_date(as_of, DEFAULT_AS_OF)))
    found = tickets_to_map_again(src, changed, read_stored(spark, path, MAPPING_COLUMNS))
    ids_path = fresh_path(spark, "tickets-to-map")
    found.write.parquet(ids_path)
    found = read_table(spark, ids_path, found.schema)
    try:
        again = src.tickets.join(found, "id", "left_semi")
        dead = found.select(F.col("id").cast("string").alias("ticket_id"))
        return _store_mapping(src, path, ticket_order_mapping_with_month(src, again), dead)
    finally:
        discard(spark, ids_path)


def refresh_orders_from_children(spark: SparkSession, data_dir: str, path: str, as_of: str | dt.date | None = None) -> RefreshResult:
    """Refresh the stored orders whose items, customer or addresses changed, whenever the order itself did.

    Items, customers and addresses replicated since the start of the day before
    ``as_of`` count as changed, in any state. Only the orders that they belong to
    are rebuilt and replace their stored rows.
    """
    src = open_sources(spark, data_dir)
    orders = src.orders.join(orders_of_changed_children(src, as_date(as_of, DEFAULT_AS_OF)), "id", "left_semi")
    return refresh_stored_table(spark, path, orders_mart(src, None, orders=orders), ["id"], PARTITION, month_of("created_at"), unique=True)


def orders_of_changed_children(src: SourceTables, day: dt.date) -> DataFrame:
    """Distinct ids of the orders that a recently replicated item, customer or address belongs to."""
    recent = synced_since(day)
    return orders_of_children(
        src, src.order_items.where(recent).select("fulfillment_order_id"), src.customers.where(recent).select("id"), src.addresses.where(recent).select("id")
    )


def orders_of_children(src: SourceTables, of_items: DataFrame, customers: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct ids of the orders in ``of_items``, of these customers, and shipped to or picked up at these addresses."""
    customers, places = customers.toDF("key").distinct(), places.toDF("key").distinct()
    visits = src.appointments.where(F.col("source_type") == F.lit(ORDER_SOURCE_TYPE)).select(F.col("source_id").alias("id"), F.col("location_id").alias("key"))
    found = [
        of_items,
        src.orders.select("id", F.col("fulfillment_customer_id").alias("key")).join(customers, "key", "left_semi").select("id"),
        src.orders.select("id", F.col("fulfillment_customer_address_id").alias("key")).join(places, "key", "left_semi").select("id"),
        visits.join(places, "key", "left_semi").select("id"),
    ]
    return reduce(DataFrame.union, found).toDF("id").distinct()


def shipments_of_parts(src: SourceTables, records: DataFrame, packages: DataFrame) -> DataFrame:
    """Ids of the shipments that these carrier records or packages belong to."""
    carrier = F.when(F.col("shipping_method_type") == F.lit(CARRIER_METHOD), F.col("shipping_method_id")).alias("key")
    items = src.packages.join(packages.toDF("id"), "id", "left_semi").select(F.explode("shipment_item_ids").alias("id")).distinct()
    by_record = src.shipments.select("id", carrier).join(records.toDF("key"), "key", "left_semi").select("id")
    return by_record.union(src.shipment_items.join(items, "id", "left_semi").select("logistics_shipment_id"))


def replay_orders_refresh(spark: SparkSession, data_dir: str, path: str, first_day: dt.date, last_day: dt.date) -> None:
    """Backfill the orders table at ``path`` by running its refresh for every day in order."""
    for day in range((last_day - first_day).days + 1):
        refresh_orders_table(spark, data_dir, path, first_day + dt.timedelta(days=day))


def audit_orders_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Every order on which the stored table at ``path`` and a full rebuild disagree."""
    return table_drift(read_stored(spark, path, ORDERS_MART_COLUMNS), orders_mart(open_sources(spark, data_dir), None), "id")


# Catching up -----------------------------------------------------------------------

# The stored tables that one run brings up to date, in this order.
_REFRESHES = {
    "orders": _refresh_orders,
    "appointments": _refresh_appointments,
    "shipments": _refresh_shipments,
    "tickets": _refresh_mapping,
}


def sync_times(src: SourceTables, mart: str) -> DataFrame:
    """(id, synced) of every source row that ``mart`` has rows for; a carrier shipment's record counts as part of it."""
    if mart != "shipments":
        return src.table({"orders": "fulfillment_orders"}.get(mart, mart)).select("id", F.col("_fivetran_synced").alias("synced"))
    record = F.when(F.col("shipping_method_type") == F.lit(CARRIER_METHOD), F.col("shipping_method_id"))
    shipments = src.shipments.select("id", "_fivetran_synced", record.alias("record"))
    records = src.carrier_shipments.groupBy(F.col("id").alias("record")).agg(F.max("_fivetran_synced").alias("record_synced"))
    # The later of the two; a missing record is NULL, which greatest() passes over.
    return shipments.join(records, "record", "left").select("id", F.greatest("_fivetran_synced", "record_synced").alias("synced"))


def catch_up(spark: SparkSession, data_dir: str, paths: dict[str, str], progress_path: str) -> DataFrame:
    """Bring the stored tables at ``paths`` (by name: orders, appointments, shipments, tickets) up to date, however long ago they were.

    The progress table remembers per stored table up to which sync time its
    sources have been taken in. Rows replicated at or after that time are taken in
    now; without a remembered time, all are. A table's time moves on only
    when the table is written, so a run that fails repeats what it had not finished.

    Returns one row per table: mart, changed_parents, rows_before, rows_after and
    next_mark, the sync time it has now reached.
    """
    src = open_sources(spark, data_dir)
    report = []
    for mart, path in paths.items():
        mark = read_progress(spark, progress_path, mart)
        times = sync_times(src, mart)
        changed = F.count_distinct(F.when(synced_from(mark, "synced"), F.col("id")))
        # Read before the refresh, so that rows which arrive meanwhile are taken in by the next run.
        parents, reached = times.agg(changed, F.max("synced").cast("string")).first()
        before = read_table(spark, path).count() if table_exists(spark, path) else 0
        _REFRESHES[mart](src, path, synced_from(mark))
        if reached is not None:
            store_progress(spark, progress_path, mart, reached)
        report.append((mart, parents, before, read_table(spark, path).count(), reached))
    found = spark.createDataFrame(report, "mart string, changed_parents long, rows_before long, rows_after long, next_mark string")
    return found.withColumn("next_mark", F.col("next_mark").cast("timestamp"))


# Table reports ---------------------------------------------------------------------


def mart_month_partitions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the orders table (every live order) by creation month and count each partition's rows."""
    path = path or fresh_path(spark, "orders_mart")
    orders_mart_build(spark, data_dir, "none", path)
    stored = read_table(spark, path)
    return stored.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.col(PARTITION).alias("month"), F.col("row_count").cast("long")
    )


def mart_clustered_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the orders table clustered by id within months; report each file's id range.

    Within a month the files' id ranges do not overlap, so a lookup by id reads
    one file per month at most.
    """
    path = path or fresh_path(spark, "orders_mart")
    orders_mart_build(spark, data_dir, "none", path)
    stored = read_table(spark, path).withColumn("file_name", F.col("_metadata.file_path"))
    return stored.groupBy(PARTITION, "file_name").agg(
        F.min("id").alias("min_id"), F.max("id").alias("max_id"), F.count(F.lit(1)).alias("rows")
    ).select(F.col(PARTITION).alias("month"), "file_name", "min_id", "max_id", F.col("rows").cast("long"))
