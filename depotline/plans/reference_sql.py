"""Reference SQL of the queries by name, for DuckDB over the source tables registered as views.

Each entry states what the query returns; queries whose result is not fixed
(such as a file layout report) have none. Refreshes, replays and streams are
checked against the full build they must equal.
"""

from __future__ import annotations

from depotline.plans import appointments_sql, maintenance_sql, operations_sql, orders_sql, reports_sql, service_sql, shipments_sql, tickets_sql

REFERENCE_SQL: dict[str, str] = {
    "live_order_items_with_status": orders_sql.LIVE_ORDER_ITEMS_WITH_STATUS_SQL,
    "order_item_positions": orders_sql.ORDER_ITEM_POSITIONS_SQL,
    "order_items_nested": orders_sql.ORDER_ITEMS_NESTED_SQL,
    "order_header": orders_sql.ORDER_HEADER_SQL,
    "order_shipping_address": orders_sql.ORDER_SHIPPING_ADDRESS_SQL,
    "order_formatted_tags": orders_sql.ORDER_FORMATTED_TAGS_SQL,
    "order_tags": orders_sql.ORDER_TAGS_SQL,
    "order_tag_ids": orders_sql.ORDER_TAG_IDS_SQL,
    "order_first_location": orders_sql.ORDER_FIRST_LOCATION_SQL,
    "customer_email_normalize": orders_sql.CUSTOMER_EMAIL_NORMALIZE_SQL,
    "order_notes_cleanup": orders_sql.ORDER_NOTES_CLEANUP_SQL,
    "external_id_parts": orders_sql.EXTERNAL_ID_PARTS_SQL,
    "order_number_collisions": orders_sql.ORDER_NUMBER_COLLISIONS_SQL,
    "location_type_classify": orders_sql.LOCATION_TYPE_CLASSIFY_SQL,
    "province_resolution": appointments_sql.PROVINCE_RESOLUTION_SQL,
    "address_province_from_postal_code": appointments_sql.ADDRESS_PROVINCE_FROM_POSTAL_CODE_SQL,
    "address_title_case": appointments_sql.ADDRESS_TITLE_CASE_SQL,
    "appointment_labels": appointments_sql.APPOINTMENT_LABELS_SQL,
    "appointment_header": appointments_sql.APPOINTMENT_HEADER_SQL,
    "appointment_addresses": appointments_sql.APPOINTMENT_ADDRESSES_SQL,
    "appointment_items": appointments_sql.APPOINTMENT_ITEMS_SQL,
    "appointment_delivery_windows": appointments_sql.APPOINTMENT_DELIVERY_WINDOWS_SQL,
    "duplicate_appointment_shipments": appointments_sql.DUPLICATE_APPOINTMENT_SHIPMENTS_SQL,
    "one_person_flags": appointments_sql.ONE_PERSON_FLAGS_SQL,
    "job_subtype_labels": appointments_sql.JOB_SUBTYPE_LABELS_SQL,
    "item_packages": shipments_sql.ITEM_PACKAGES_SQL,
    "package_item_links": shipments_sql.PACKAGE_ITEM_LINKS_SQL,
    "shipment_return_flags": shipments_sql.SHIPMENT_RETURN_FLAGS_SQL,
    "dropped_carrier_shipments": shipments_sql.DROPPED_CARRIER_SHIPMENTS_SQL,
    "item_weight_conversion": shipments_sql.ITEM_WEIGHT_CONVERSION_SQL,
    "item_dimensions_in_inches": shipments_sql.ITEM_DIMENSIONS_IN_INCHES_SQL,
    "package_measures": shipments_sql.PACKAGE_MEASURES_SQL,
    "carrier_service_labels": shipments_sql.CARRIER_SERVICE_LABELS_SQL,
    "recent_tickets": tickets_sql.RECENT_TICKETS_SQL,
    "ticket_reference_usability": tickets_sql.TICKET_REFERENCE_USABILITY_SQL,
    "ticket_match_candidates": tickets_sql.TICKET_MATCH_CANDIDATES_SQL,
    "ticket_field_matches": tickets_sql.TICKET_FIELD_MATCHES_SQL,
    "ticket_text_matches": tickets_sql.TICKET_TEXT_MATCHES_SQL,
    "ticket_order_number_extract": tickets_sql.TICKET_ORDER_NUMBER_EXTRACT_SQL,
    "ticket_reference_ambiguity": tickets_sql.TICKET_REFERENCE_AMBIGUITY_SQL,
    "unmapped_tickets": tickets_sql.UNMAPPED_TICKETS_SQL,
    "liveness_counts": reports_sql.LIVENESS_COUNTS_SQL,
    "changed_keys": reports_sql.CHANGED_KEYS_SQL,
    "shipments_either_synced": reports_sql.SHIPMENTS_EITHER_SYNCED_SQL,
    "order_timeline": service_sql.ORDER_TIMELINE_SQL,
    "support_contact_rates": service_sql.SUPPORT_CONTACT_RATES_SQL,
    "unshipped_backlog_by_product": service_sql.UNSHIPPED_BACKLOG_BY_PRODUCT_SQL,
    "order_lead_times": operations_sql.ORDER_LEAD_TIMES_SQL,
    "carrier_scorecard": operations_sql.CARRIER_SCORECARD_SQL,
    "peak_crews_by_area": operations_sql.PEAK_CREWS_BY_AREA_SQL,
    "orders_mart_build": orders_sql.ORDERS_MART_BUILD_SQL,
    "appointments_mart_build": appointments_sql.APPOINTMENTS_MART_BUILD_SQL,
    "shipments_mart_build": shipments_sql.SHIPMENTS_MART_BUILD_SQL,
    "ticket_order_mapping_build": tickets_sql.TICKET_ORDER_MAPPING_BUILD_SQL,
    "ticket_order_mapping_replace": tickets_sql.TICKET_ORDER_MAPPING_REPLACE_SQL,
    "mart_month_partitions": orders_sql.MART_MONTH_PARTITIONS_SQL,
    "orders_mart_refresh_from_children": orders_sql.ORDERS_MART_ALL_SQL,
    "orders_mart_stream": orders_sql.ORDERS_MART_ALL_SQL,
    "appointments_mart_stream": appointments_sql.APPOINTMENTS_MART_ALL_SQL,
    "shipments_mart_stream": shipments_sql.SHIPMENTS_MART_ALL_SQL,
    "ticket_order_mapping_stream": tickets_sql.TICKET_ORDER_MAPPING_BUILD_SQL,
    "orders_mart_refresh": orders_sql.ORDERS_MART_ALL_SQL,
    "appointments_mart_refresh": appointments_sql.APPOINTMENTS_MART_ALL_SQL,
    "ticket_order_mapping_refresh": tickets_sql.TICKET_ORDER_MAPPING_BUILD_SQL,
    "shipments_mart_refresh": shipments_sql.SHIPMENTS_MART_ALL_SQL,
    "mart_merge_upsert": maintenance_sql.UPSERTED_STALE_HEADER_SQL,
    "mart_delete_insert": maintenance_sql.DELETE_INSERTED_HEADER_SQL,
    "mart_tombstone_purge": maintenance_sql.PURGED_SHIPMENT_NUMBERS_SQL,
    "mart_schema_sync": maintenance_sql.SCHEMA_SYNCED_HEADER_SQL,
    "mart_nested_schema_sync": maintenance_sql.NESTED_LAYOUT_SYNCED_SQL,
    "ticket_order_mapping_refresh_from_orders": tickets_sql.TICKET_ORDER_MAPPING_BUILD_SQL,
    "mart_append_rows": maintenance_sql.APPENDED_HEADER_SQL,
}
