"""Service reports: an order's history, support contacts per appointment group, and items waiting to be shipped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.times import month_of, utc_instant
from depotline.operators.liveness import leniently_live, live_strict
from depotline.operators.lookups import attach_label, code_text
from depotline.plans.appointments import ORDER_SOURCE_TYPE, with_appointment_labels
from depotline.plans.orders import live_orders, still_on_order
from depotline.plans.tickets import distinct_tickets, ticket_order_mapping
from depotline.sources.tables import SourceTables, open_sources

ORDER_TIMES = ("created_at", "cancelled_at", "latest_booking_email_sent_at")
SHIPMENT_TIMES = ("created_at", "shipped_at")
APPOINTMENT_TIMES = ("created_at", "arrived_time", "start_time", "end_time", "cancelled_at", "incomplete_at", "completed_at")

CONTACT_GROUP = ("delivery_month", "service_area_id", "service_area_name", "status_id", "status_name")


def _events(rows: DataFrame, source: str, order_id: str, times: tuple[str, ...]) -> DataFrame:
    """One row per row of ``rows`` and time column that is set."""
    stamps = F.array(*[F.struct(F.lit(name).alias("event"), utc_instant(name).alias("event_at")) for name in times])
    events = rows.select(
        F.col(order_id).alias("fulfillment_orders_id"), F.lit(source).alias("source"), F.col("id").alias("source_id"), F.inline(stamps)
    )
    return events.where(F.col("event_at").isNotNull())


def order_timeline(src: SourceTables) -> DataFrame:
    """Each live order's dated events from its own row, shipments, appointments and support tickets, numbered in order."""
    orders = live_orders(src)
    shipments = live_strict(src.shipments).where(F.col("external_order_type") == F.lit(ORDER_SOURCE_TYPE))
    appointments = live_strict(src.appointments).where(F.col("source_type") == F.lit(ORDER_SOURCE_TYPE))
    links = ticket_order_mapping(src).select(F.col("ticket_id").cast("long").alias("id"), "fulfillment_orders_id")
    tickets = distinct_tickets(src).select("id", "created_at").join(links, "id")
    attached = [
        _events(shipments, "shipment", "external_order_id", SHIPMENT_TIMES),
        _events(appointments, "appointment", "source_id", APPOINTMENT_TIMES),
        _events(tickets, "ticket", "fulfillment_orders_id", ("created_at",)),
    ]
    ids = orders.select(F.col("id").alias("fulfillment_orders_id"))
    attached = reduce(DataFrame.unionByName, attached).join(ids, "fulfillment_orders_id", "left_semi")
    events = _events(orders, "order", "id", ORDER_TIMES).unionByName(attached)

    in_order = Window.partitionBy("fulfillment_orders_id").orderBy("event_at", "source", "source_id", "event")
    waited = F.unix_micros("event_at") - F.lag(F.unix_micros("event_at")).over(in_order)
    return events.select(
        "fulfillment_orders_id", F.row_number().over(in_order).cast("long").alias("position"), "event_at", "source", "source_id",
        "event", (waited / 1_000_000).alias("seconds_since_previous"),
    )


def support_contact_rates(src: SourceTables) -> DataFrame:
    """How many appointments' orders led to support tickets, by delivery month, service area and appointment status.

    Appointments are counted per group and order first, so an order with many
    appointments and many tickets doesn't multiply them.
    """
    a = live_strict(src.appointments).where(F.col("source_type") == F.lit(ORDER_SOURCE_TYPE))
    a = with_appointment_labels(src, a).withColumn("delivery_month", month_of("delivery_date"))
    visits = a.groupBy(*CONTACT_GROUP, F.col("source_id").alias("fulfillment_orders_id")).agg(F.count("*").alias("n"))
    first = F.min("ticket_id").over(Window.partitionBy("fulfillment_orders_id"))
    links = ticket_order_mapping(src).withColumn("is_first", F.col("ticket_id") == first)
    # An order's appointments count once, with its first ticket or without any.
    counted = visits.join(links, "fulfillment_orders_id", "left").groupBy(*CONTACT_GROUP).agg(
        F.sum(F.when(F.coalesce("is_first", F.lit(True)), F.col("n"))).alias("appointments"),
        F.coalesce(F.sum(F.when(F.col("is_first"), F.col("n"))), F.lit(0)).alias("contacted_appointments"),
        F.count_distinct("ticket_id").alias("tickets"),
    )
    return counted.withColumn("contact_rate", F.col("contacted_appointments") / F.col("appointments"))


def unshipped_backlog_by_product(src: SourceTables) -> DataFrame:
    """Per product: items of live, uncancelled orders that no shipped shipment holds, and since when they wait."""
    orders = live_orders(src).where(leniently_live("cancelled")).select(F.col("id").alias("fulfillment_order_id"), "created_at")
    items = src.order_items.where(still_on_order()).dropDuplicates(["id"]).select("id", "fulfillment_order_id", "fulfillment_product_id", "quantity")
    sent = live_strict(src.shipments).where(F.col("shipped_at").isNotNull()).select(F.col("id").alias("logistics_shipment_id"))
    shipped = live_strict(src.shipment_items).join(sent, "logistics_shipment_id", "left_semi").select(F.col("external_id").alias("id"))
    waiting = items.join(shipped, "id", "left_anti").join(orders, "fulfillment_order_id")
    products = waiting.groupBy("fulfillment_product_id").agg(
        F.count("*").alias("waiting_items"),
        F.count_distinct("fulfillment_order_id").alias("waiting_orders"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("waiting_quantity"),
        F.min(utc_instant("created_at")).alias("oldest_order_at"),
    )
    products = attach_label(products, code_text("fulfillment_product_id"), src.codes("products"), "sku")
    return products.select("fulfillment_product_id", "sku", "waiting_items", "waiting_orders", "waiting_quantity", "oldest_order_at")


def order_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_timeline(open_sources(spark, data_dir))


def support_contact_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_contact_rates(open_sources(spark, data_dir))


def unshipped_backlog_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unshipped_backlog_by_product(open_sources(spark, data_dir))
