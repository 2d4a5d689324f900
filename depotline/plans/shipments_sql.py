"""Reference SQL (DuckDB) of the shipment and package queries."""

from __future__ import annotations

from depotline.plans.sql_expr import LENIENT, STRICT, carrier_label, codes, item_in, package_in, weight_kg, weight_lb

PACKAGE_STRUCT = f"""
CASE WHEN p.failed_reason IS NULL THEN struct_pack(
    id := p.id, name := p.package_id,
    height_in := {package_in('p.height_value', 'p.height_unit', 'in')},
    length_in := {package_in('p.length_value', 'p.length_unit', 'in')},
    width_in := {package_in('p.width_value', 'p.width_unit', 'in')},
    weight_lb := {package_in('p.weight_value', 'p.weight_unit', 'lb')},
    carrier_service_code := {carrier_label('p.external_platform_service_code')},
    tracking_number := CASE WHEN p.label_voided_at IS NULL THEN p.tracking_number END,
    label_id := CASE WHEN p.label_voided_at IS NULL THEN p.label_id END,
    tracking_url := CASE WHEN p.label_voided_at IS NULL THEN p.tracking_url END)
ELSE struct_pack(id := NULL::BIGINT, name := NULL::VARCHAR, height_in := NULL::DOUBLE, length_in := NULL::DOUBLE,
    width_in := NULL::DOUBLE, weight_lb := NULL::DOUBLE, carrier_service_code := NULL::VARCHAR,
    tracking_number := NULL::VARCHAR, label_id := NULL::VARCHAR, tracking_url := NULL::VARCHAR) END
"""

ITEM_PACKAGES_SQL = f"""
SELECT item_id AS logistics_shipment_item_id, list(pkg ORDER BY pkg.id NULLS FIRST) AS packages
FROM (SELECT unnest(p.shipment_item_ids) AS item_id, {PACKAGE_STRUCT} AS pkg
      FROM shipment_packages p WHERE {STRICT})
GROUP BY item_id
"""

PACKAGE_ITEM_LINKS_SQL = """
SELECT id AS package_id_ref, CAST(i - 1 AS INTEGER) AS element_index, shipment_item_ids[i] AS logistics_shipment_item_id,
       coalesce(_fivetran_deleted = false, false) AS is_live, failed_reason IS NOT NULL AS is_failed,
       label_voided_at IS NOT NULL AS is_label_void
FROM (SELECT *, unnest(generate_series(1, len(shipment_item_ids))) AS i FROM shipment_packages)
"""

SHIPMENT_RETURN_FLAGS_SQL = f"""
SELECT logistics_shipment_id, bool_or(coalesce(list_contains(action_codes, 8), false)) AS is_return,
       CAST(count(DISTINCT CASE WHEN list_contains(action_codes, 8) THEN id END) AS BIGINT) AS return_items
FROM shipment_items WHERE {STRICT} GROUP BY logistics_shipment_id
"""

DROPPED_CARRIER_SHIPMENTS_SQL = f"""
SELECT * FROM (
  SELECT s.id,
         EXISTS (SELECT 1 FROM shipment_items i WHERE i.logistics_shipment_id = s.id AND i._fivetran_deleted = false) AS has_items,
         EXISTS (SELECT 1 FROM carrier_shipments c WHERE c.id = s.shipping_method_id AND c._fivetran_deleted = false) AS has_carrier_record
  FROM logistics_shipments s
  WHERE s._fivetran_deleted = false AND s.shipping_method_type = 'Logistics::ExternalCarrierShipment')
WHERE NOT has_items OR NOT has_carrier_record
"""

ITEM_WEIGHT_CONVERSION_SQL = f"""
SELECT DISTINCT id, {weight_lb('weight_value', 'weight_unit')} AS weight_lb, {weight_kg('weight_value', 'weight_unit')} AS weight_kg
FROM shipment_items
"""

ITEM_DIMENSIONS_IN_INCHES_SQL = f"""
SELECT DISTINCT id, {item_in('length_value', 'length_unit')} AS length_in, {item_in('width_value', 'width_unit')} AS width_in,
       {item_in('height_value', 'height_unit')} AS height_in
FROM shipment_items
"""

PACKAGE_MEASURES_SQL = f"""
SELECT id, {package_in('height_value', 'height_unit', 'in')} AS height_in, {package_in('length_value', 'length_unit', 'in')} AS length_in,
       {package_in('width_value', 'width_unit', 'in')} AS width_in, {package_in('weight_value', 'weight_unit', 'lb')} AS weight_lb
FROM shipment_packages
"""

CARRIER_SERVICE_LABELS_SQL = f"""
SELECT DISTINCT external_platform_service_code AS code, {carrier_label('external_platform_service_code')} AS label
FROM shipment_packages WHERE external_platform_service_code IS NOT NULL
"""


def shipments_mart_sql(cutoff: str | None = "2023-03-01") -> str:
    where = f"AND s.created_at >= TIMESTAMP '{cutoff} 00:00:00'" if cutoff else ""
    return f"""
WITH pk AS ({ITEM_PACKAGES_SQL}),
items AS (
  SELECT i.logistics_shipment_id,
         list(struct_pack(id := i.id, sku := CASE WHEN i.item_identifier_type = 0 THEN i.item_identifier_value END,
                          fulfillment_product_id := oi.fulfillment_product_id,
                          item_group_id := i.logistics_shipment_item_group_id, quantity := CAST(1 AS BIGINT),
                          packages := pk.packages) ORDER BY i.id) AS items,
         bool_or(coalesce(list_contains(i.action_codes, 8), false)) AS is_return
  FROM (SELECT DISTINCT * FROM shipment_items WHERE {STRICT}) i
  LEFT JOIN (SELECT DISTINCT * FROM fulfillment_order_items WHERE {LENIENT}) oi ON oi.id = i.external_id
  LEFT JOIN pk ON pk.logistics_shipment_item_id = i.id
  GROUP BY i.logistics_shipment_id)
SELECT s.id, s.shipment_number, s.external_shipment_id, s.facility_id, s.created_at, s.shipped_at, it.items,
       it.is_return, s.billed AS is_billed, s.freight AS is_freight,
       CASE WHEN s.external_order_type = 'Fulfillment::Order' THEN s.external_order_id END AS fulfillment_orders_id,
       s.logistics_carrier_id AS logistics_carriers_id, s.organization_id,
       c.carrier_id AS external_carrier_shipment_carrier_id, CAST(c.status AS VARCHAR) AS status_id, cs.name AS status_name
FROM logistics_shipments s
JOIN items it ON it.logistics_shipment_id = s.id
JOIN (SELECT * FROM carrier_shipments WHERE {STRICT}) c ON c.id = s.shipping_method_id
LEFT JOIN {codes('carrier_shipment_statuses')} cs ON CAST(c.status AS VARCHAR) = cs.id
WHERE s._fivetran_deleted = false AND s.shipping_method_type = 'Logistics::ExternalCarrierShipment' {where}
"""


SHIPMENTS_MART_BUILD_SQL = shipments_mart_sql("2023-03-01")
SHIPMENTS_MART_ALL_SQL = shipments_mart_sql(None)
