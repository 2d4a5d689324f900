"""Keep stored tables current from a source table read as a stream of replicated rows.

The source folder is read with ``readStream`` (new files become micro-batches)
and each micro-batch is applied with ``foreachBatch`` as one refresh: the
batch names the changed keys, their current rows are rebuilt from the batch and
the current child and lookup tables, dead keys are purged and the rest upserted.
Progress is checkpointed, so a stopped query resumes where it left off; a
replayed batch rebuilds the same rows, and the upsert writes only rows that
differ, so replays change nothing. No watermark is needed: the state is the
stored table itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from depotline.functions.times import month_of
from depotline.operators.liveness import dead_keys
from depotline.operators.maintain import refresh_stored_table
from depotline.plans.appointments import APPOINTMENTS_MART_COLUMNS, appointments_mart
from depotline.plans.maintenance import orders_of_children, shipments_of_parts
from depotline.plans.orders import ORDERS_MART_COLUMNS, orders_mart
from depotline.plans.shipments import SHIPMENTS_MART_COLUMNS, shipments_mart
from depotline.plans.tickets import MAPPING_COLUMNS, ticket_order_mapping_with_month
from depotline.session import fresh_path
from depotline.sources.schemas import SOURCE_SCHEMAS
from depotline.sources.sinks import read_table
from depotline.sources.tables import SourceTables, open_sources

PARTITION = "month"


def read_change_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The source table's files as a stream, with its declared schema.

    The table is ``<data_dir>/<table>.parquet``, a single file or a folder of
    files; files added later arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{table}.parquet*")


def latest_per_key(batch: DataFrame, key: str = "id", synced: str = "_fivetran_synced") -> DataFrame:
    """The most recently replicated row of each key in a batch (exact copies collapse)."""
    w = Window.partitionBy(key).orderBy(F.col(synced).desc_nulls_last())
    return batch.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def _run(query_writer, stop_after_available: bool) -> StreamingQuery:
    """Start the query; with ``stop_after_available`` process what is there now and wait for it."""
    if stop_after_available:
        q = query_writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return query_writer.start()


def stream_orders_table(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    appointments_path: str | None = None,
) -> StreamingQuery:
    """Keep the orders table at ``table_path`` current from the orders stream.

    Partner locations come from the stored appointments table at
    ``appointments_path`` when given, read afresh for every batch.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        src = open_sources(spark, data_dir)  # lists the tables anew, so each batch sees the files of its time
        rows = latest_per_key(batch).persist()
        try:
            dead = dead_keys(rows, "id", soft_delete="deleted_at")
            visits = None
            if appointments_path is not None:
                visits = read_table(spark, appointments_path).select(
                    "fulfillment_orders_id", "type_name", "delivery_date", "external_location_name"
                )
            delta = orders_mart(src, None, orders=rows, appointments=visits)
            refresh_stored_table(spark, table_path, delta, ["id"], PARTITION, month_of("created_at"), dead_keys=dead, unique=True)
        finally:
            rows.unpersist()

    writer = read_change_stream(spark, data_dir, "fulfillment_orders", max_files_per_trigger).writeStream.foreachBatch(apply)
    return _run(writer.option("checkpointLocation", checkpoint_path), available_now)


def stream_appointments_table(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the appointments table at ``table_path`` current from the appointments stream.

    Every appointment of a batch has all its stored rows replaced by its rebuilt
    rows (none when it is no longer live); tombstoned ones are purged.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        src = open_sources(spark, data_dir)  # lists the tables anew, so each batch sees the files of its time
        rows = latest_per_key(batch).persist()
        try:
            delta = appointments_mart(src, None, appointments=rows)
            refresh_stored_table(
                spark, table_path, delta, ["id"], PARTITION, month_of("delivery_date"), dead_keys=rows,
                cluster_keys=["id", "logistics_shipment_id"],
            )
        finally:
            rows.unpersist()

    writer = read_change_stream(spark, data_dir, "appointments", max_files_per_trigger).writeStream.foreachBatch(apply)
    return _run(writer.option("checkpointLocation", checkpoint_path), available_now)


def stream_ticket_mapping(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the ticket mapping at ``table_path`` from the tickets stream, accumulating mappings."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        src = open_sources(spark, data_dir)  # lists the tables anew, so each batch sees the files of its time
        delta = ticket_order_mapping_with_month(src, batch)
        refresh_stored_table(spark, table_path, delta, ["ticket_id"], PARTITION, None, cluster_keys=["ticket_id", "fulfillment_orders_id"])

    writer = read_change_stream(spark, data_dir, "tickets", max_files_per_trigger).writeStream.foreachBatch(apply)
    return _run(writer.option("checkpointLocation", checkpoint_path), available_now)


# Streamed tables and the column that names the changed row, or the parent it belongs to.
ORDER_PARTS = {"fulfillment_orders": "id", "fulfillment_order_items": "fulfillment_order_id", "fulfillment_customers": "id", "addresses": "id"}
SHIPMENT_PARTS = {"logistics_shipments": "id", "shipment_items": "logistics_shipment_id", "carrier_shipments": "id", "shipment_packages": "id"}


def read_changed_keys(spark: SparkSession, data_dir: str, parts: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams of several tables merged into one stream of (table, key), with one checkpoint for all of them."""
    streams = [
        read_change_stream(spark, data_dir, table, max_files_per_trigger).select(F.lit(table).alias("table"), F.col(column).alias("key"))
        for table, column in parts.items()
    ]
    return reduce(DataFrame.union, streams)


def stream_orders_with_parts(
    spark: SparkSession, data_dir: str, table_path: str, checkpoint_path: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the orders table current from the streams of orders, items, customers and addresses together.

    A change to a part alone rebuilds the orders that it belongs to. An order that
    no longer qualifies loses its row.
    """
    def rebuild(src: SourceTables, changed: Callable[[str], DataFrame]) -> None:
        parts = orders_of_children(src, changed("fulfillment_order_items"), changed("fulfillment_customers"), changed("addresses"))
        ids = _stored_ids(parts.union(changed("fulfillment_orders")))
        rows = latest_per_key(src.orders.join(ids, "id", "left_semi"))
        refresh_stored_table(spark, table_path, orders_mart(src, None, orders=rows), ["id"], PARTITION, month_of("created_at"), dead_keys=ids, unique=True)

    return _stream_parts(spark, data_dir, ORDER_PARTS, rebuild, checkpoint_path, available_now, max_files_per_trigger)


def stream_shipments_table(
    spark: SparkSession, data_dir: str, table_path: str, checkpoint_path: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the shipments table current from the streams of shipments, their items, carrier records and packages together."""
    def rebuild(src: SourceTables, changed: Callable[[str], DataFrame]) -> None:
        parts = shipments_of_parts(src, changed("carrier_shipments"), changed("shipment_packages"))
        ids = _stored_ids(parts.union(changed("logistics_shipments")).union(changed("shipment_items")))
        rows = latest_per_key(src.shipments.join(ids, "id", "left_semi"))
        refresh_stored_table(spark, table_path, shipments_mart(src, None, shipments=rows), ["id"], PARTITION, month_of("shipped_at"), dead_keys=ids, unique=True)

    return _stream_parts(spark, data_dir, SHIPMENT_PARTS, rebuild, checkpoint_path, available_now, max_files_per_trigger)


def _stored_ids(ids: DataFrame) -> DataFrame:
    """The distinct ids as a written table, which every step of a batch reads."""
    path = fresh_path(ids.sparkSession, "changed-parents")
    ids.toDF("id").where("id is not null").distinct().write.parquet(path)
    return read_table(ids.sparkSession, path, ids.toDF("id").schema)


def _stream_parts(
    spark: SparkSession, data_dir: str, parts: dict[str, str], rebuild: Callable, checkpoint_path: str, available_now: bool, max_files_per_trigger: int | None
) -> StreamingQuery:
    def apply(batch: DataFrame, epoch_id: int) -> None:
        keys = batch.distinct().persist()
        try:
            # The tables are listed anew, so each batch sees the files of its time.
            rebuild(open_sources(spark, data_dir), lambda table: keys.where(F.col("table") == F.lit(table)).select("key"))
        finally:
            keys.unpersist()

    writer = read_changed_keys(spark, data_dir, parts, max_files_per_trigger).writeStream.foreachBatch(apply)
    return _run(writer.option("checkpointLocation", checkpoint_path), available_now)


def shipments_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shipments stream over everything available and return the resulting table."""
    table = fresh_path(spark, "shipments_mart")
    stream_shipments_table(spark, data_dir, table, fresh_path(spark, "shipments_stream_checkpoint"))
    return read_table(spark, table).select(*SHIPMENTS_MART_COLUMNS)


def orders_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders stream over everything available and return the resulting table."""
    table = fresh_path(spark, "orders_mart")
    stream_orders_table(spark, data_dir, table, fresh_path(spark, "orders_stream_checkpoint"))
    return read_table(spark, table).select(*ORDERS_MART_COLUMNS)


def appointments_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the appointments stream over everything available and return the resulting table."""
    table = fresh_path(spark, "appointments_mart")
    stream_appointments_table(spark, data_dir, table, fresh_path(spark, "appointments_stream_checkpoint"))
    return read_table(spark, table).select(*APPOINTMENTS_MART_COLUMNS)


def ticket_order_mapping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tickets stream over everything available and return the resulting mapping."""
    table = fresh_path(spark, "ticket_order_mapping")
    stream_ticket_mapping(spark, data_dir, table, fresh_path(spark, "tickets_stream_checkpoint"))
    return read_table(spark, table).select(*MAPPING_COLUMNS)
