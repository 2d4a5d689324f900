"""Declared schemas of the replicated source tables.

Every replicated table carries the replication columns ``_fivetran_deleted``
(tombstone: true dead, false live, NULL unknown) and ``_fivetran_synced`` (UTC
instant of the last replication); ``tickets`` has no tombstone. Business times
are wall-clock ``timestamp_ntz`` values that the jobs read as UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "string": StringType(),
    "bool": BooleanType(),
    "double": DoubleType(),
    "ntz": TimestampNTZType(),
    "ts": TimestampType(),
    "date": DateType(),
    "longs": ArrayType(LongType()),
}

_REPLICATION = "_fivetran_deleted bool, _fivetran_synced ts"
_MEASURES = (
    "length_value double, length_unit string, width_value double, width_unit string, "
    "height_value double, height_unit string, weight_value double, weight_unit string"
)


def _schema(spec: str) -> StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {
    "fulfillment_orders": _schema(
        "id long, order_id string, external_order_id string, external_order_number string, "
        "fulfillment_customer_id long, fulfillment_customer_address_id long, organization_id long, "
        "status long, stock_status long, facility long, platform long, shipment_tags string, "
        "shipping_service string, sales_channel string, notes string, internal_notes string, "
        "cancelled bool, on_hold bool, insurance_value double, created_at ntz, cancelled_at ntz, "
        "latest_booking_email_sent_at ntz, deleted_at ntz, " + _REPLICATION
    ),
    "fulfillment_order_items": _schema(
        "id long, fulfillment_order_id long, fulfillment_product_id long, fulfillment_stock_id long, "
        "quantity long, removed bool, deleted_at ntz, " + _REPLICATION
    ),
    "fulfillment_customers": _schema(
        "id long, name string, email_address string, deleted_at ntz, " + _REPLICATION
    ),
    "addresses": _schema(
        "id long, fulfillment_customer_id long, external_id string, contact_name string, "
        "address string, city string, province string, postal_code string, country string, "
        "latitude double, longitude double, longitude_latitude_x double, longitude_latitude_y double, "
        "deleted_at ntz, " + _REPLICATION
    ),
    "appointments": _schema(
        "id long, number string, job_type long, job_subtype string, status long, "
        "delivery_service_level long, failed_reason long, failed_notes string, user_id long, "
        "source_type string, source_id long, location_type string, location_id long, address_id long, "
        "delivery_type long, estimated_duration_seconds long, logistics_time_box_id long, air_skip bool, "
        "claim_number string, arrived_time ntz, start_time ntz, end_time ntz, cancelled_at ntz, "
        "incomplete_at ntz, completed_at ntz, created_at ntz, " + _REPLICATION
    ),
    "logistics_shipments": _schema(
        "id long, shipment_number string, external_shipment_id string, facility_id long, "
        "shipping_method_type string, shipping_method_id long, external_order_type string, "
        "external_order_id long, logistics_carrier_id long, organization_id long, billed bool, "
        "freight bool, created_at ntz, shipped_at ntz, " + _REPLICATION
    ),
    "carrier_shipments": _schema("id long, carrier_id long, status long, " + _REPLICATION),
    "shipment_items": _schema(
        "id long, logistics_shipment_id long, external_id long, logistics_shipment_item_group_id long, "
        "item_identifier_type long, item_identifier_value string, action_codes longs, "
        + _MEASURES
        + ", "
        + _REPLICATION
    ),
    "shipment_packages": _schema(
        "id long, package_id string, shipment_item_ids longs, failed_reason string, "
        "external_platform_service_code string, "
        + _MEASURES
        + ", tracking_number string, label_id string, tracking_url string, label_voided_at ntz, "
        + _REPLICATION
    ),
    "tickets": _schema(
        "id long, created_at ts, custom_order_appointment_number string, description string, "
        "_fivetran_synced ts"
    ),
    "reference_codes": _schema("list_name string, id string, name string, parent_id string"),
    "time_boxes": _schema(
        "id string, service_area_id long, base_date date, time_box_name string, starts_at ntz, ends_at ntz"
    ),
}

# Tables that replication keeps current; each has _fivetran_synced.
REPLICATED_TABLES = (
    "fulfillment_orders",
    "fulfillment_order_items",
    "fulfillment_customers",
    "addresses",
    "appointments",
    "logistics_shipments",
    "carrier_shipments",
    "shipment_items",
    "shipment_packages",
    "tickets",
)

# Tables into which replication can replay a row more than once; the copies share
# their id and every other value. Every other replicated table has unique ids.
TABLES_WITH_COPIES = ("fulfillment_order_items", "shipment_items", "tickets")
