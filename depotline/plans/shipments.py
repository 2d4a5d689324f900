"""Shipments: package and item staging results and the denormalised shipments table.

Packages name the items they carry in ``shipment_item_ids`` (an item can travel
in two packages) and carry their label state; items carry their action codes as
an array. Items nest packages, and shipments nest items, two levels deep.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.measures import item_measure_in, item_weights, package_measure_in
from depotline.functions.text import carrier_service_label
from depotline.functions.times import DEFAULT_CUTOFF, created_since, utc_instant
from depotline.operators.liveness import live_lenient, live_strict
from depotline.operators.lookups import attach_label, code_text
from depotline.operators.nesting import nest_sorted, without_copies
from depotline.sources.tables import SourceTables, open_sources

# Shipping method of shipments handed to an external carrier.
CARRIER_METHOD = "Logistics::ExternalCarrierShipment"
# Action code of a returned item.
RETURN_ACTION = 8
# Item identifier type whose value is a SKU.
SKU_IDENTIFIER_TYPE = 0
ORDER_SOURCE_TYPE = "Fulfillment::Order"

SHIPMENTS_MART_COLUMNS = (
    "id", "shipment_number", "external_shipment_id", "facility_id", "created_at", "shipped_at", "items", "is_return",
    "is_billed", "is_freight", "fulfillment_orders_id", "logistics_carriers_id", "organization_id",
    "external_carrier_shipment_carrier_id", "status_id", "status_name",
)


def package_links(src: SourceTables) -> DataFrame:
    """One row per element of every package's item list, with package, failure and label state."""
    p = src.packages
    return p.select(
        F.col("id").alias("package_id_ref"),
        F.posexplode("shipment_item_ids").alias("element_index", "logistics_shipment_item_id"),
        (F.col("_fivetran_deleted") == F.lit(False)).alias("is_live"),
        F.col("failed_reason").isNotNull().alias("is_failed"),
        F.col("label_voided_at").isNotNull().alias("is_label_void"),
    ).select(
        "package_id_ref",
        "element_index",
        "logistics_shipment_item_id",
        F.coalesce(F.col("is_live"), F.lit(False)).alias("is_live"),
        "is_failed",
        "is_label_void",
    )


def _package_struct() -> F.Column:
    """The package struct of a link; all-NULL for a failed package, NULL tracking for a void label."""
    ok = F.col("failed_reason").isNull()
    live_label = F.col("label_voided_at").isNull()
    return F.struct(
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, F.col("package_id")).alias("name"),
        F.when(ok, package_measure_in("height_value", "height_unit", "in")).alias("height_in"),
        F.when(ok, package_measure_in("length_value", "length_unit", "in")).alias("length_in"),
        F.when(ok, package_measure_in("width_value", "width_unit", "in")).alias("width_in"),
        F.when(ok, package_measure_in("weight_value", "weight_unit", "lb")).alias("weight_lb"),
        F.when(ok, carrier_service_label("external_platform_service_code")).alias("carrier_service_code"),
        F.when(ok & live_label, F.col("tracking_number")).alias("tracking_number"),
        F.when(ok & live_label, F.col("label_id")).alias("label_id"),
        F.when(ok & live_label, F.col("tracking_url")).alias("tracking_url"),
    )


def item_packages(src: SourceTables, packages: DataFrame | None = None) -> DataFrame:
    """For each linked item, its packages ordered by package id (all-NULL structs first)."""
    p = live_strict(src.packages if packages is None else packages)
    # The struct is built before the explode: a generator in the same projection drops its field names.
    links = p.select("shipment_item_ids", _package_struct().alias("__pkg")).select(
        F.explode("shipment_item_ids").alias("logistics_shipment_item_id"), "__pkg"
    )
    return nest_sorted(links, "logistics_shipment_item_id", F.col("__pkg"), "packages")


def package_measures(src: SourceTables) -> DataFrame:
    return src.packages.select(
        "id",
        package_measure_in("height_value", "height_unit", "in").alias("height_in"),
        package_measure_in("length_value", "length_unit", "in").alias("length_in"),
        package_measure_in("width_value", "width_unit", "in").alias("width_in"),
        package_measure_in("weight_value", "weight_unit", "lb").alias("weight_lb"),
    )


def carrier_service_labels(src: SourceTables) -> DataFrame:
    codes = src.packages.select(F.col("external_platform_service_code").alias("code")).where(F.col("code").isNotNull()).distinct()
    return codes.select("code", carrier_service_label("code").alias("label"))


def item_weight_conversion(src: SourceTables) -> DataFrame:
    items = src.shipment_items.select("id", "weight_value", "weight_unit").dropDuplicates(["id"])
    lb, kg = item_weights("weight_value", "weight_unit")
    return items.select("id", lb.alias("weight_lb"), kg.alias("weight_kg"))


def item_dimensions_in_inches(src: SourceTables) -> DataFrame:
    items = src.shipment_items.select(
        "id", "length_value", "length_unit", "width_value", "width_unit", "height_value", "height_unit"
    ).dropDuplicates(["id"])
    return items.select(
        "id",
        item_measure_in("length_value", "length_unit", "in").alias("length_in"),
        item_measure_in("width_value", "width_unit", "in").alias("width_in"),
        item_measure_in("height_value", "height_unit", "in").alias("height_in"),
    )


def _has_return(codes: str = "action_codes") -> F.Column:
    """True when the action list holds the return code; NULL or empty lists give false."""
    return F.coalesce(F.array_contains(F.col(codes), F.lit(RETURN_ACTION)), F.lit(False))


def shipment_return_flags(src: SourceTables) -> DataFrame:
    """Per shipment with strictly live items: any return action (never NULL) and how many items."""
    items = live_strict(src.shipment_items).select("id", "logistics_shipment_id", _has_return().alias("__ret"))
    per = items.groupBy("logistics_shipment_id").agg(
        F.max("__ret").alias("is_return"),
        F.count_distinct(F.when(F.col("__ret"), F.col("id"))).alias("return_items"),
    )
    return per.select("logistics_shipment_id", "is_return", F.col("return_items").cast("long"))


def shipment_items_nested(src: SourceTables, shipment_ids: DataFrame | None = None) -> DataFrame:
    """For each shipment: its strictly live items with SKU, product and packages, and the return flag.

    Each distinct item appears once; its actions are a list on the item row, so
    they set the return flag without repeating the item.
    """
    items = live_strict(src.shipment_items)
    if shipment_ids is not None:
        items = items.join(shipment_ids.select(F.col(shipment_ids.columns[0]).alias("logistics_shipment_id")), "logistics_shipment_id", "left_semi")
    order_items = live_lenient(src.order_items).dropDuplicates(["id"]).select(F.col("id").alias("__oi_id"), "fulfillment_product_id")
    pk = item_packages(src).withColumnRenamed("logistics_shipment_item_id", "__pk_item")
    joined = items.join(pk, F.col("id") == F.col("__pk_item"), "left").join(
        order_items, F.col("external_id") == F.col("__oi_id"), "left"
    )
    element = F.struct(
        F.col("id"),
        F.when(F.col("item_identifier_type") == F.lit(SKU_IDENTIFIER_TYPE), F.col("item_identifier_value")).alias("sku"),
        F.col("fulfillment_product_id"),
        F.col("logistics_shipment_item_group_id").alias("item_group_id"),
        F.lit(1).cast("long").alias("quantity"),
        F.col("packages"),
    )
    nested = joined.groupBy("logistics_shipment_id").agg(
        F.sort_array(F.collect_list(element)).alias("items"),
        F.max(_has_return()).alias("is_return"),
    )
    # Copies are neighbours in the sorted array; finding them before would sort all item rows once more.
    return without_copies(nested, "items", "id")


def shipments_mart(src: SourceTables, cutoff: dt.date | None = DEFAULT_CUTOFF, shipments: DataFrame | None = None) -> DataFrame:
    """The denormalised shipments table: strictly live external-carrier shipments with items and a carrier record."""
    s = live_strict(src.shipments if shipments is None else shipments)
    s = s.where((F.col("shipping_method_type") == F.lit(CARRIER_METHOD)) & created_since(cutoff))
    carrier = live_strict(src.carrier_shipments).select(
        F.col("id").alias("__cs_id"),
        F.col("carrier_id").alias("external_carrier_shipment_carrier_id"),
        code_text("status").alias("status_id"),
    )
    carrier = attach_label(carrier, F.col("status_id"), src.codes("carrier_shipment_statuses"), "status_name")
    ids = s.select("id") if shipments is not None else None
    items = shipment_items_nested(src, ids).withColumnRenamed("logistics_shipment_id", "id")
    out = s.join(carrier, F.col("shipping_method_id") == F.col("__cs_id"), "inner").join(items, "id", "inner")
    return out.select(
        "id",
        "shipment_number",
        "external_shipment_id",
        "facility_id",
        utc_instant("created_at").alias("created_at"),
        utc_instant("shipped_at").alias("shipped_at"),
        "items",
        "is_return",
        F.col("billed").alias("is_billed"),
        F.col("freight").alias("is_freight"),
        F.when(F.col("external_order_type") == F.lit(ORDER_SOURCE_TYPE), F.col("external_order_id")).alias("fulfillment_orders_id"),
        F.col("logistics_carrier_id").alias("logistics_carriers_id"),
        "organization_id",
        "external_carrier_shipment_carrier_id",
        "status_id",
        "status_name",
    )


def dropped_carrier_shipments(src: SourceTables) -> DataFrame:
    """Live external-carrier shipments that the shipments table leaves out, and why."""
    s = live_strict(src.shipments).where(F.col("shipping_method_type") == F.lit(CARRIER_METHOD)).select("id", "shipping_method_id")
    with_items = live_strict(src.shipment_items).select(F.col("logistics_shipment_id").alias("id")).distinct().withColumn("has_items", F.lit(True))
    with_carrier = live_strict(src.carrier_shipments).select(F.col("id").alias("__cs_id")).distinct().withColumn("has_carrier_record", F.lit(True))
    out = s.join(with_items, "id", "left").join(with_carrier, F.col("shipping_method_id") == F.col("__cs_id"), "left")
    out = out.select(
        "id",
        F.coalesce("has_items", F.lit(False)).alias("has_items"),
        F.coalesce("has_carrier_record", F.lit(False)).alias("has_carrier_record"),
    )
    return out.where(~F.col("has_items") | ~F.col("has_carrier_record"))


# Jobs over a data folder -------------------------------------------------------


def item_packages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_packages(open_sources(spark, data_dir))


def package_item_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return package_links(open_sources(spark, data_dir))


def shipment_return_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipment_return_flags(open_sources(spark, data_dir))


def dropped_carrier_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropped_carrier_shipments(open_sources(spark, data_dir))


def item_weight_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_weight_conversion(open_sources(spark, data_dir))


def item_dimensions_in_inches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_dimensions_in_inches(open_sources(spark, data_dir))


def package_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return package_measures(open_sources(spark, data_dir))


def carrier_service_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_service_labels(open_sources(spark, data_dir))
