"""Each query's Spark result equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from depotline.plans import (
    addresses,
    appointments,
    appointments_sql,
    maintenance,
    operations,
    operations_sql,
    orders,
    orders_sql,
    reports,
    reports_sql,
    service,
    service_sql,
    shipments,
    shipments_sql,
    tickets,
    tickets_sql,
)
from tests.support import data_root, diff, duck, duck_rows, spark_rows

CASES = {
    "live_order_items_with_status": (orders.live_order_items_with_status_job, orders_sql.LIVE_ORDER_ITEMS_WITH_STATUS_SQL),
    "order_item_positions": (orders.order_item_positions_job, orders_sql.ORDER_ITEM_POSITIONS_SQL),
    "order_items_nested": (orders.order_items_nested_job, orders_sql.ORDER_ITEMS_NESTED_SQL),
    "order_header": (orders.order_header_job, orders_sql.ORDER_HEADER_SQL),
    "order_shipping_address": (orders.order_shipping_address_job, orders_sql.ORDER_SHIPPING_ADDRESS_SQL),
    "order_formatted_tags": (orders.order_formatted_tags_job, orders_sql.ORDER_FORMATTED_TAGS_SQL),
    "order_tags": (orders.order_tags_job, orders_sql.ORDER_TAGS_SQL),
    "order_tag_ids": (orders.order_tag_ids_job, orders_sql.ORDER_TAG_IDS_SQL),
    "order_first_location": (orders.order_first_location_job, orders_sql.ORDER_FIRST_LOCATION_SQL),
    "customer_email_normalize": (orders.customer_email_normalize_job, orders_sql.CUSTOMER_EMAIL_NORMALIZE_SQL),
    "order_notes_cleanup": (orders.order_notes_cleanup_job, orders_sql.ORDER_NOTES_CLEANUP_SQL),
    "external_id_parts": (orders.external_id_parts_job, orders_sql.EXTERNAL_ID_PARTS_SQL),
    "order_number_collisions": (orders.order_number_collisions_job, orders_sql.ORDER_NUMBER_COLLISIONS_SQL),
    "location_type_classify": (addresses.location_type_classify_job, orders_sql.LOCATION_TYPE_CLASSIFY_SQL),
    "province_resolution": (addresses.province_resolution_job, appointments_sql.PROVINCE_RESOLUTION_SQL),
    "address_province_from_postal_code": (
        addresses.address_province_from_postal_code_job, appointments_sql.ADDRESS_PROVINCE_FROM_POSTAL_CODE_SQL),
    "address_title_case": (addresses.address_title_case_job, appointments_sql.ADDRESS_TITLE_CASE_SQL),
    "appointment_labels": (appointments.appointment_labels_job, appointments_sql.APPOINTMENT_LABELS_SQL),
    "appointment_header": (appointments.appointment_header_job, appointments_sql.APPOINTMENT_HEADER_SQL),
    "appointment_addresses": (appointments.appointment_addresses_job, appointments_sql.APPOINTMENT_ADDRESSES_SQL),
    "appointment_items": (appointments.appointment_items_job, appointments_sql.APPOINTMENT_ITEMS_SQL),
    "appointment_delivery_windows": (
        appointments.appointment_delivery_windows_job, appointments_sql.APPOINTMENT_DELIVERY_WINDOWS_SQL),
    "duplicate_appointment_shipments": (
        appointments.duplicate_appointment_shipments_job, appointments_sql.DUPLICATE_APPOINTMENT_SHIPMENTS_SQL),
    "one_person_flags": (appointments.one_person_flags_job, appointments_sql.ONE_PERSON_FLAGS_SQL),
    "job_subtype_labels": (appointments.job_subtype_labels_job, appointments_sql.JOB_SUBTYPE_LABELS_SQL),
    "item_packages": (shipments.item_packages_job, shipments_sql.ITEM_PACKAGES_SQL),
    "package_item_links": (shipments.package_item_links_job, shipments_sql.PACKAGE_ITEM_LINKS_SQL),
    "shipment_return_flags": (shipments.shipment_return_flags_job, shipments_sql.SHIPMENT_RETURN_FLAGS_SQL),
    "dropped_carrier_shipments": (shipments.dropped_carrier_shipments_job, shipments_sql.DROPPED_CARRIER_SHIPMENTS_SQL),
    "item_weight_conversion": (shipments.item_weight_conversion_job, shipments_sql.ITEM_WEIGHT_CONVERSION_SQL),
    "item_dimensions_in_inches": (shipments.item_dimensions_in_inches_job, shipments_sql.ITEM_DIMENSIONS_IN_INCHES_SQL),
    "package_measures": (shipments.package_measures_job, shipments_sql.PACKAGE_MEASURES_SQL),
    "carrier_service_labels": (shipments.carrier_service_labels_job, shipments_sql.CARRIER_SERVICE_LABELS_SQL),
    "recent_tickets": (tickets.recent_tickets_job, tickets_sql.RECENT_TICKETS_SQL),
    "ticket_reference_usability": (tickets.ticket_reference_usability_job, tickets_sql.TICKET_REFERENCE_USABILITY_SQL),
    "ticket_match_candidates": (tickets.ticket_match_candidates_job, tickets_sql.TICKET_MATCH_CANDIDATES_SQL),
    "ticket_field_matches": (tickets.ticket_field_matches_job, tickets_sql.TICKET_FIELD_MATCHES_SQL),
    "ticket_text_matches": (tickets.ticket_text_matches_job, tickets_sql.TICKET_TEXT_MATCHES_SQL),
    "ticket_order_number_extract": (tickets.ticket_order_number_extract_job, tickets_sql.TICKET_ORDER_NUMBER_EXTRACT_SQL),
    "unmapped_tickets": (tickets.unmapped_tickets_job, tickets_sql.UNMAPPED_TICKETS_SQL),
    "ticket_reference_ambiguity": (tickets.ticket_reference_ambiguity_job, tickets_sql.TICKET_REFERENCE_AMBIGUITY_SQL),
    "liveness_counts": (reports.liveness_counts_job, reports_sql.LIVENESS_COUNTS_SQL),
    "changed_keys": (reports.changed_keys_job, reports_sql.CHANGED_KEYS_SQL),
    "shipments_either_synced": (reports.shipments_either_synced_job, reports_sql.SHIPMENTS_EITHER_SYNCED_SQL),
    "order_timeline": (service.order_timeline_job, service_sql.ORDER_TIMELINE_SQL),
    "support_contact_rates": (service.support_contact_rates_job, service_sql.SUPPORT_CONTACT_RATES_SQL),
    "unshipped_backlog_by_product": (service.unshipped_backlog_by_product_job, service_sql.UNSHIPPED_BACKLOG_BY_PRODUCT_SQL),
    "order_lead_times": (operations.order_lead_times_job, operations_sql.ORDER_LEAD_TIMES_SQL),
    "carrier_scorecard": (operations.carrier_scorecard_job, operations_sql.CARRIER_SCORECARD_SQL),
    "peak_crews_by_area": (operations.peak_crews_by_area_job, operations_sql.PEAK_CREWS_BY_AREA_SQL),
    "orders_mart_build": (maintenance.orders_mart_build, orders_sql.ORDERS_MART_BUILD_SQL),
    "appointments_mart_build": (maintenance.appointments_mart_build, appointments_sql.APPOINTMENTS_MART_BUILD_SQL),
    "shipments_mart_build": (maintenance.shipments_mart_build, shipments_sql.SHIPMENTS_MART_BUILD_SQL),
    "ticket_order_mapping_build": (maintenance.ticket_order_mapping_build, tickets_sql.TICKET_ORDER_MAPPING_BUILD_SQL),
    "ticket_order_mapping_replace": (
        maintenance.ticket_order_mapping_replace, tickets_sql.TICKET_ORDER_MAPPING_REPLACE_SQL),
    "mart_month_partitions": (maintenance.mart_month_partitions, orders_sql.MART_MONTH_PARTITIONS_SQL),
}

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = f"{data_root()}/{scale}"
    got = job(spark, folder)
    want = duck_rows(duck(folder), sql, got.columns)
    have = spark_rows(got)
    assert have == want, diff(have, want)
