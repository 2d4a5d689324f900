"""Orders: staging results and the denormalised orders table.

Every piece that the orders table attaches is keyed by the order id, so the
final assembly is a chain of joins on one key: each input is shuffled once, the
wide order rows included. Pieces keyed otherwise (customer, address) are first
computed on narrow (order id, foreign key) projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.text import (
    blank_to_null,
    classify_location,
    normalize_email,
    split_part,
    strip_ws,
    tag_id_text,
    title_case,
)
from depotline.functions.times import DEFAULT_CUTOFF, created_since, utc_instant
from depotline.operators.liveness import leniently_live, live_business
from depotline.operators.lookups import attach_label, code_text
from depotline.operators.nesting import first_per_group, nest_sorted, rank_ids_in_group, rank_in_group
from depotline.plans.addresses import resolve_province
from depotline.plans.appointments import appointment_locations
from depotline.sources.tables import SourceTables, open_sources

ORDER_ITEM_FIELDS = ("id", "fulfillment_product_id", "quantity", "position", "sku", "fulfillment_stock_id")
# Organisation code of the partner whose orders carry a partner location.
PARTNER_ORGANIZATION = "IKEA"
# Appointment types whose location is the partner location of an order.
PARTNER_LOCATION_TYPES = ("Inventory Pickup", "Return to Sender")

ORDER_HEADER_COLUMNS = (
    "id", "fulfillment_customer_id", "created_at", "is_cancelled", "cancelled_at", "name", "external_order_name",
    "notes", "internal_notes", "insurance_value", "is_on_hold", "status_id", "status_name", "stock_status_id",
    "stock_status_name", "facility_id", "customer_name", "customer_email", "organization_id", "platform_id",
    "platform_name", "latest_booking_email_sent_at", "shipping_service", "sales_channel",
)

ORDERS_MART_COLUMNS = (
    "id", "fulfillment_customer_id", "created_at", "is_cancelled", "cancelled_at", "name", "external_order_name",
    "notes", "internal_notes", "items", "shipment_tags", "all_shipment_tags", "count_shipment_tags",
    "shipping_address", "insurance_value", "is_on_hold", "status_id", "status_name", "stock_status_id",
    "stock_status_name", "facility_id", "customer_name", "customer_email", "organization_id", "ikea_location_name",
    "ikea_location_type", "platform_id", "platform_name", "latest_booking_email_sent_at", "shipping_service",
    "sales_channel",
)


def live_orders(src: SourceTables, orders: DataFrame | None = None) -> DataFrame:
    """Orders leniently live and not soft-deleted."""
    return live_business(src.orders if orders is None else orders, null_columns=("deleted_at",))


# Items ------------------------------------------------------------------------


def order_item_positions(src: SourceTables, items: DataFrame | None = None, split_orders: bool = True) -> DataFrame:
    """Every distinct item with its rank by id among all items of its order, in any state.

    Replayed copies collapse in the same exchange that feeds the numbering. With
    ``split_orders`` an order's ids are numbered in ranges, so an order holding a
    large share of all items is numbered by many tasks; without it each order is
    numbered in one window, for results that nest each order's items in one row.
    """
    items = src.order_items if items is None else items
    if split_orders:
        return rank_ids_in_group(items, "fulfillment_order_id", "id")
    return rank_in_group(items, "fulfillment_order_id", "id")


def still_on_order() -> Column:
    """Items leniently live, not soft-deleted and not removed from their order."""
    return leniently_live() & F.col("deleted_at").isNull() & (F.col("removed") == F.lit(False))


def kept_order_items(src: SourceTables, items: DataFrame | None = None, split_orders: bool = True) -> DataFrame:
    """Items still on their order, with their position among all items and the product SKU.

    Positions are assigned before dropping removed and deleted items, so dropped
    items leave gaps.
    """
    ranked = order_item_positions(src, items, split_orders)
    kept = ranked.where(still_on_order())
    return attach_label(kept, code_text("fulfillment_product_id"), src.codes("products"), "sku")


def order_items_nested(src: SourceTables, items: DataFrame | None = None) -> DataFrame:
    """One row per order with kept items: the items as an array of structs ordered by id.

    Each order's items end up in one row, so each order is numbered in one window
    on the same exchange that groups it.
    """
    kept = kept_order_items(src, items, split_orders=False)
    element = F.struct(*[F.col(c) for c in ORDER_ITEM_FIELDS])
    return nest_sorted(kept, "fulfillment_order_id", element, "items")


def order_item_positions_flat(src: SourceTables) -> DataFrame:
    return order_item_positions(src).select("id", "fulfillment_order_id", "position")


def live_order_items_with_status(src: SourceTables) -> DataFrame:
    """Kept items of live orders with position, SKU and the order's status label."""
    orders = live_orders(src).select(F.col("id").alias("order_id_ref"), F.col("status").alias("status_id"))
    orders = attach_label(orders, code_text("status_id"), src.codes("order_statuses"), "status_name")
    of_live_orders = src.order_items.join(orders.select(F.col("order_id_ref").alias("fulfillment_order_id")), "fulfillment_order_id", "left_semi")
    items = kept_order_items(src, of_live_orders).select(
        F.col("fulfillment_order_id").alias("order_id_ref"),
        F.col("id").alias("item_id"),
        "position",
        "fulfillment_product_id",
        "quantity",
        "sku",
    )
    return items.join(orders, "order_id_ref", "inner").select(
        "order_id_ref", "item_id", "position", "fulfillment_product_id", "quantity", "sku", "status_id", "status_name"
    )


# Header -----------------------------------------------------------------------


def _header_core(src: SourceTables, orders: DataFrame) -> DataFrame:
    """Order columns that need only broadcast lookups, no shuffle."""
    o = orders.select(
        "id",
        "fulfillment_customer_id",
        utc_instant("created_at").alias("created_at"),
        F.col("cancelled").alias("is_cancelled"),
        utc_instant("cancelled_at").alias("cancelled_at"),
        F.col("order_id").alias("name"),
        F.col("external_order_number").alias("external_order_name"),
        blank_to_null("notes").alias("notes"),
        blank_to_null("internal_notes").alias("internal_notes"),
        "insurance_value",
        F.col("on_hold").alias("is_on_hold"),
        F.col("status").alias("status_id"),
        F.col("stock_status").alias("stock_status_id"),
        code_text("facility").alias("facility_id"),
        "organization_id",
        code_text("platform").alias("platform_id"),
        utc_instant("latest_booking_email_sent_at").alias("latest_booking_email_sent_at"),
        "shipping_service",
        "sales_channel",
    )
    o = attach_label(o, code_text("status_id"), src.codes("order_statuses"), "status_name")
    o = attach_label(o, code_text("stock_status_id"), src.codes("order_stock_statuses"), "stock_status_name")
    return attach_label(o, F.col("platform_id"), src.codes("order_platforms"), "platform_name")


def _live_customers(src: SourceTables) -> DataFrame:
    c = live_business(src.customers, null_columns=("deleted_at",))
    return c.select(
        F.col("id").alias("__customer_id"),
        F.col("name").alias("customer_name"),
        normalize_email("email_address").alias("customer_email"),
    )


def order_header(src: SourceTables, orders: DataFrame | None = None) -> DataFrame:
    """Each live order flattened with cleaned notes, decoded codes and its live customer."""
    o = _header_core(src, live_orders(src, orders))
    c = _live_customers(src)
    out = o.join(c, o["fulfillment_customer_id"] == c["__customer_id"], "left")
    return out.select(*ORDER_HEADER_COLUMNS)


def _customer_part(src: SourceTables, orders: DataFrame) -> DataFrame:
    """(id, customer_name, customer_email) for the given live orders, from a narrow projection."""
    o = orders.select("id", "fulfillment_customer_id")
    c = _live_customers(src)
    return o.join(c, o["fulfillment_customer_id"] == c["__customer_id"], "inner").select(
        "id", "customer_name", "customer_email"
    )


# Tags -------------------------------------------------------------------------


def order_formatted_tags(src: SourceTables) -> DataFrame:
    """Each live order's tag text with every double quote removed."""
    o = live_orders(src)
    return o.select(
        "id", "external_order_number", F.replace(F.col("shipment_tags"), F.lit('"'), F.lit("")).alias("shipment_tags")
    )


def _tag_elements(orders: DataFrame) -> DataFrame:
    """One row per tag element (fulfillment_order_id, element_index, tag_id); one NULL row when none."""
    return orders.select(
        F.col("id").alias("fulfillment_order_id"),
        F.posexplode_outer(tag_id_text("shipment_tags")).alias("element_index", "tag_id"),
    )


def order_tag_ids(src: SourceTables) -> DataFrame:
    return _tag_elements(live_orders(src))


def order_tags(src: SourceTables, orders: DataFrame | None = None) -> DataFrame:
    """Tag array in source order, a label text ordered by the tag's lookup id, and a count.

    ``all_shipment_tags`` is the JSON array of names (NULL as ``null``) with
    brackets and quotes removed and commas written as `` | ``. An order without
    tags has one placeholder tag, label text ``null`` and count 1.
    """
    elements = _tag_elements(live_orders(src, orders))
    names = src.codes("shipment_tags").select(F.col("id").alias("__tag_key"), F.col("name").alias("__tag_name"))
    tagged = elements.join(names, F.col("tag_id") == F.col("__tag_key"), "left")
    grouped = tagged.groupBy("fulfillment_order_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "element_index",
                    F.struct(F.col("tag_id").alias("id"), F.col("__tag_name").alias("name")).alias("tag"),
                )
            )
        ).alias("__by_position"),
        F.sort_array(F.collect_list(F.struct("__tag_key", "element_index", "__tag_name"))).alias("__by_id"),
        F.count(F.lit(1)).alias("count_shipment_tags"),
    )
    label = F.to_json(F.transform("__by_id", lambda x: x["__tag_name"]))
    for old, new in (("[", ""), ("]", ""), (",", " | "), ('"', "")):
        label = F.replace(label, F.lit(old), F.lit(new))
    return grouped.select(
        "fulfillment_order_id",
        F.transform("__by_position", lambda x: x["tag"]).alias("shipment_tags"),
        label.alias("all_shipment_tags"),
        F.col("count_shipment_tags").cast("long"),
    )


# Shipping address -------------------------------------------------------------


def _shipping_address_struct() -> F.Column:
    return F.struct(
        F.col("__street").alias("street"),
        title_case("__city").alias("city"),
        F.col("__contact").alias("name"),
        F.col("province_iso").alias("province_iso"),
        F.coalesce(F.col("province_name"), title_case("__province")).alias("province"),
        F.upper("__postal").alias("postal_code"),
        F.coalesce(F.col("country_name"), title_case("__country")).alias("country"),
        F.col("country_iso").alias("country_iso"),
        F.coalesce(F.col("__lat"), F.col("__laty")).alias("latitude"),
        F.coalesce(F.col("__lon"), F.col("__lonx")).alias("longitude"),
    )


def order_shipping_address(src: SourceTables, orders: DataFrame | None = None) -> DataFrame:
    """The cleaned shipping address of each live order from its live customer address.

    Without a live address every field is NULL but the struct is not.
    """
    o = live_orders(src, orders).select("id", "fulfillment_customer_address_id")
    a = live_business(src.addresses, null_columns=("deleted_at",)).select(
        F.col("id").alias("__address_id"),
        F.col("address").alias("__street"),
        F.col("city").alias("__city"),
        F.col("contact_name").alias("__contact"),
        F.col("province").alias("__province"),
        F.col("postal_code").alias("__postal"),
        F.col("country").alias("__country"),
        F.col("latitude").alias("__lat"),
        F.col("longitude_latitude_y").alias("__laty"),
        F.col("longitude").alias("__lon"),
        F.col("longitude_latitude_x").alias("__lonx"),
    )
    joined = o.join(a, o["fulfillment_customer_address_id"] == a["__address_id"], "left")
    resolved = resolve_province(joined, src, F.col("__country"), F.col("__province"))
    return resolved.select("id", _shipping_address_struct().alias("shipping_address"))


# Partner location -------------------------------------------------------------


def order_first_location(src: SourceTables, appointments: DataFrame | None = None, orders: DataFrame | None = None) -> DataFrame:
    """For live partner orders, the location of the earliest pickup or return-to-sender appointment.

    ``appointments`` holds appointment rows with ``fulfillment_orders_id``,
    ``type_name``, ``delivery_date`` and ``external_location_name`` (the
    maintained appointments table, or its rows built from the sources). NULL
    dates count as earliest; ties go to the smallest location name, NULL first.
    """
    if appointments is None:
        appointments = appointment_locations(src)
    orgs = src.codes("organizations").where(F.col("name") == F.lit(PARTNER_ORGANIZATION)).select(
        F.col("id").alias("__org_id")
    )
    partner_orders = live_orders(src, orders).select("id", "organization_id")
    partner_orders = partner_orders.join(orgs, code_text("organization_id") == F.col("__org_id"), "left_semi")
    visits = appointments.where(F.col("type_name").isin(*PARTNER_LOCATION_TYPES)).select(
        "fulfillment_orders_id", "delivery_date", "external_location_name"
    )
    visits = visits.join(
        partner_orders.select(F.col("id").alias("fulfillment_orders_id")), "fulfillment_orders_id", "left_semi"
    )
    first = first_per_group(
        visits,
        "fulfillment_orders_id",
        [F.col("delivery_date").asc_nulls_first(), F.col("external_location_name").asc_nulls_first()],
    )
    return first.select("fulfillment_orders_id", F.col("external_location_name").alias("ikea_location_name"))


# Orders table -----------------------------------------------------------------


def orders_mart(
    src: SourceTables,
    cutoff: dt.date | None = DEFAULT_CUTOFF,
    orders: DataFrame | None = None,
    appointments: DataFrame | None = None,
) -> DataFrame:
    """The denormalised orders table, one row per live order created on or after ``cutoff``.

    ``orders`` restricts the build to some order rows (a change batch); child
    tables are then semi-joined to those orders before any shuffle.
    ``appointments`` is the maintained appointments table if there is one.
    """
    base_rows = live_orders(src, orders).where(created_since(cutoff))
    items_src = src.order_items
    if orders is not None:
        items_src = items_src.join(
            base_rows.select(F.col("id").alias("fulfillment_order_id")), "fulfillment_order_id", "left_semi"
        )
    core = _header_core(src, base_rows)
    items = order_items_nested(src, items_src).withColumnRenamed("fulfillment_order_id", "id")
    tags = order_tags(src, base_rows).withColumnRenamed("fulfillment_order_id", "id")
    address = order_shipping_address(src, base_rows)
    customer = _customer_part(src, base_rows)
    location = order_first_location(src, appointments, base_rows).withColumnRenamed("fulfillment_orders_id", "id")
    out = (
        core.join(customer, "id", "left")
        .join(items, "id", "left")
        .join(tags, "id", "left")
        .join(address, "id", "left")
        .join(location, "id", "left")
        .withColumn("ikea_location_type", classify_location("ikea_location_name"))
    )
    return out.select(*ORDERS_MART_COLUMNS)


# Small cleaning reports -------------------------------------------------------


def customer_email_normalize(src: SourceTables) -> DataFrame:
    return src.customers.select("id", normalize_email("email_address").alias("customer_email"))


def order_notes_cleanup(src: SourceTables) -> DataFrame:
    return src.orders.select("id", blank_to_null("notes").alias("notes"), blank_to_null("internal_notes").alias("internal_notes"))


def external_id_parts(src: SourceTables) -> DataFrame:
    """First and second pieces of each order's stripped marketplace id split on ``___``."""
    trimmed = strip_ws("external_order_id")
    return src.orders.select(
        "id", split_part(trimmed, "___", 0).alias("part0"), split_part(trimmed, "___", 1).alias("part1")
    )


def order_number_collisions(src: SourceTables) -> DataFrame:
    """Public order numbers held by two or more orders, with their ids ascending."""
    counted = src.orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sort_array(F.collect_list("id")).alias("order_ids")
    )
    return counted.where(F.col("order_count") >= 2).select(
        "order_id", F.col("order_count").cast("long"), "order_ids"
    )


# Jobs over a data folder -------------------------------------------------------


def live_order_items_with_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_order_items_with_status(open_sources(spark, data_dir))


def order_item_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_item_positions_flat(open_sources(spark, data_dir))


def order_items_nested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_items_nested(open_sources(spark, data_dir))


def order_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_header(open_sources(spark, data_dir))


def order_shipping_address_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_shipping_address(open_sources(spark, data_dir))


def order_formatted_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_formatted_tags(open_sources(spark, data_dir))


def order_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_tags(open_sources(spark, data_dir))


def order_tag_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_tag_ids(open_sources(spark, data_dir))


def order_first_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_first_location(open_sources(spark, data_dir))


def customer_email_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_email_normalize(open_sources(spark, data_dir))


def order_notes_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_notes_cleanup(open_sources(spark, data_dir))


def external_id_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return external_id_parts(open_sources(spark, data_dir))


def order_number_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_number_collisions(open_sources(spark, data_dir))
