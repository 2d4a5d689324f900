"""Reference SQL (DuckDB) of the order queries, restating each rule plainly."""

from __future__ import annotations

from depotline.plans.sql_expr import (
    LENIENT,
    blank_to_null,
    classify,
    codes,
    lenient,
    normalize_email,
    part,
    province_joins,
    strip,
    tag_ids,
    title,
)

LIVE_ORDERS = f"(SELECT * FROM fulfillment_orders WHERE {LENIENT} AND deleted_at IS NULL)"

ORDER_ITEM_POSITIONS_SQL = """
SELECT id, fulfillment_order_id, CAST(row_number() OVER (PARTITION BY fulfillment_order_id ORDER BY id) AS BIGINT) AS position
FROM (SELECT DISTINCT * FROM fulfillment_order_items)
"""

KEPT_ITEMS = f"""
(SELECT p.*, s.name AS sku FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY fulfillment_order_id ORDER BY id) AS BIGINT) AS position
    FROM (SELECT DISTINCT * FROM fulfillment_order_items)) p
 LEFT JOIN {codes('products')} s ON CAST(p.fulfillment_product_id AS VARCHAR) = s.id
 WHERE {lenient('p')} AND p.deleted_at IS NULL AND p.removed = false)
"""

ORDER_ITEMS_NESTED_SQL = f"""
SELECT fulfillment_order_id,
       list(struct_pack(id := id, fulfillment_product_id := fulfillment_product_id, quantity := quantity,
                        position := position, sku := sku, fulfillment_stock_id := fulfillment_stock_id) ORDER BY id) AS items
FROM {KEPT_ITEMS} k
GROUP BY fulfillment_order_id
"""

LIVE_ORDER_ITEMS_WITH_STATUS_SQL = f"""
SELECT o.id AS order_id_ref, k.id AS item_id, k.position, k.fulfillment_product_id, k.quantity, k.sku,
       o.status AS status_id, st.name AS status_name
FROM {LIVE_ORDERS} o
JOIN {KEPT_ITEMS} k ON k.fulfillment_order_id = o.id
LEFT JOIN {codes('order_statuses')} st ON CAST(o.status AS VARCHAR) = st.id
"""

ORDER_HEADER_SQL = f"""
SELECT o.id, o.fulfillment_customer_id, o.created_at, o.cancelled AS is_cancelled, o.cancelled_at,
       o.order_id AS name, o.external_order_number AS external_order_name,
       {blank_to_null('o.notes')} AS notes, {blank_to_null('o.internal_notes')} AS internal_notes,
       o.insurance_value, o.on_hold AS is_on_hold, o.status AS status_id, st.name AS status_name,
       o.stock_status AS stock_status_id, ss.name AS stock_status_name, CAST(o.facility AS VARCHAR) AS facility_id,
       c.name AS customer_name, {normalize_email('c.email_address')} AS customer_email, o.organization_id,
       CAST(o.platform AS VARCHAR) AS platform_id, pl.name AS platform_name, o.latest_booking_email_sent_at,
       o.shipping_service, o.sales_channel
FROM {LIVE_ORDERS} o
LEFT JOIN {codes('order_statuses')} st ON CAST(o.status AS VARCHAR) = st.id
LEFT JOIN {codes('order_stock_statuses')} ss ON CAST(o.stock_status AS VARCHAR) = ss.id
LEFT JOIN {codes('order_platforms')} pl ON CAST(o.platform AS VARCHAR) = pl.id
LEFT JOIN (SELECT * FROM fulfillment_customers WHERE {LENIENT} AND deleted_at IS NULL) c ON c.id = o.fulfillment_customer_id
"""

ORDER_SHIPPING_ADDRESS_SQL = f"""
SELECT o.id, struct_pack(
    street := a.address, city := {title('a.city')}, name := a.contact_name, province_iso := r_al.name,
    province := coalesce(r_pv.name, {title('a.province')}), postal_code := upper(a.postal_code),
    country := coalesce(r_cn.name, {title('a.country')}), country_iso := r_pv.parent_id,
    latitude := coalesce(a.latitude, a.longitude_latitude_y), longitude := coalesce(a.longitude, a.longitude_latitude_x)
) AS shipping_address
FROM {LIVE_ORDERS} o
LEFT JOIN (SELECT * FROM addresses WHERE {LENIENT} AND deleted_at IS NULL) a ON a.id = o.fulfillment_customer_address_id
{province_joins('a.country', 'a.province')}
"""

ORDER_FORMATTED_TAGS_SQL = f"""
SELECT id, external_order_number, replace(shipment_tags, '"', '') AS shipment_tags FROM {LIVE_ORDERS} o
"""

TAG_ELEMENTS = f"""
(SELECT id, CASE WHEN placeholder THEN NULL ELSE CAST(i - 1 AS INTEGER) END AS element_index, a[i] AS tag_id
 FROM (SELECT id, a, placeholder, unnest(generate_series(1, len(a))) AS i FROM (
     SELECT id, CASE WHEN arr IS NULL OR len(arr) = 0 THEN [NULL::VARCHAR] ELSE arr END AS a,
            (arr IS NULL OR len(arr) = 0) AS placeholder
     FROM (SELECT id, {tag_ids('shipment_tags')} AS arr FROM {LIVE_ORDERS} o))))
"""

ORDER_TAG_IDS_SQL = f"SELECT id AS fulfillment_order_id, element_index, tag_id FROM {TAG_ELEMENTS} e"

ORDER_TAGS_SQL = f"""
SELECT e.id AS fulfillment_order_id,
       list(struct_pack(id := e.tag_id, name := t.name) ORDER BY e.element_index NULLS FIRST) AS shipment_tags,
       replace(replace(replace(replace(CAST(to_json(list(t.name ORDER BY t.id NULLS FIRST)) AS VARCHAR),
           '[', ''), ']', ''), ',', ' | '), '"', '') AS all_shipment_tags,
       CAST(count(*) AS BIGINT) AS count_shipment_tags
FROM {TAG_ELEMENTS} e
LEFT JOIN {codes('shipment_tags')} t ON e.tag_id = t.id
GROUP BY e.id
"""

APPOINTMENT_LOCATIONS = f"""
(SELECT CASE WHEN a.source_type = 'Fulfillment::Order' THEN a.source_id END AS fulfillment_orders_id,
        ty.name AS type_name, tb.base_date AS delivery_date, ad.external_id AS external_location_name
 FROM (SELECT * FROM appointments WHERE _fivetran_deleted = false) a
 LEFT JOIN {codes('appointment_types')} ty ON CAST(a.job_type AS VARCHAR) = ty.id
 LEFT JOIN time_boxes tb ON CAST(a.logistics_time_box_id AS VARCHAR) = tb.id
 LEFT JOIN (SELECT * FROM addresses WHERE _fivetran_deleted = false) ad ON ad.id = a.location_id)
"""

ORDER_FIRST_LOCATION_SQL = f"""
SELECT DISTINCT fulfillment_orders_id,
       first_value(external_location_name) OVER (PARTITION BY fulfillment_orders_id
           ORDER BY delivery_date ASC NULLS FIRST, external_location_name ASC NULLS FIRST) AS ikea_location_name
FROM {APPOINTMENT_LOCATIONS} l
WHERE type_name IN ('Inventory Pickup', 'Return to Sender')
  AND fulfillment_orders_id IN (
      SELECT o.id FROM {LIVE_ORDERS} o JOIN {codes('organizations')} g ON CAST(o.organization_id AS VARCHAR) = g.id
      WHERE g.name = 'IKEA')
"""

CUSTOMER_EMAIL_NORMALIZE_SQL = f"""
SELECT DISTINCT id, {normalize_email('email_address')} AS customer_email FROM fulfillment_customers
"""

ORDER_NOTES_CLEANUP_SQL = f"""
SELECT id, {blank_to_null('notes')} AS notes, {blank_to_null('internal_notes')} AS internal_notes FROM fulfillment_orders
"""

EXTERNAL_ID_PARTS_SQL = f"""
SELECT id, {part(strip('external_order_id'), 0)} AS part0, {part(strip('external_order_id'), 1)} AS part1
FROM fulfillment_orders
"""

ORDER_NUMBER_COLLISIONS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS order_count, list(id ORDER BY id) AS order_ids
FROM fulfillment_orders GROUP BY order_id HAVING count(*) >= 2
"""

LOCATION_TYPE_CLASSIFY_SQL = f"""
SELECT DISTINCT external_id, {classify('external_id')} AS location_type FROM addresses WHERE external_id IS NOT NULL
"""


def orders_mart_sql(cutoff: str | None = "2023-03-01") -> str:
    """The orders table as one query; ``cutoff`` None builds every live order."""
    where = f"WHERE h.created_at >= TIMESTAMP '{cutoff} 00:00:00'" if cutoff else ""
    return f"""
SELECT h.id, h.fulfillment_customer_id, h.created_at, h.is_cancelled, h.cancelled_at, h.name, h.external_order_name,
       h.notes, h.internal_notes, i.items, t.shipment_tags, t.all_shipment_tags, t.count_shipment_tags,
       s.shipping_address, h.insurance_value, h.is_on_hold, h.status_id, h.status_name, h.stock_status_id,
       h.stock_status_name, h.facility_id, h.customer_name, h.customer_email, h.organization_id,
       l.ikea_location_name, {classify('l.ikea_location_name')} AS ikea_location_type, h.platform_id, h.platform_name,
       h.latest_booking_email_sent_at, h.shipping_service, h.sales_channel
FROM ({ORDER_HEADER_SQL}) h
LEFT JOIN ({ORDER_ITEMS_NESTED_SQL}) i ON i.fulfillment_order_id = h.id
LEFT JOIN ({ORDER_TAGS_SQL}) t ON t.fulfillment_order_id = h.id
LEFT JOIN ({ORDER_SHIPPING_ADDRESS_SQL}) s ON s.id = h.id
LEFT JOIN ({ORDER_FIRST_LOCATION_SQL}) l ON l.fulfillment_orders_id = h.id
{where}
"""


ORDERS_MART_BUILD_SQL = orders_mart_sql("2023-03-01")
ORDERS_MART_ALL_SQL = orders_mart_sql(None)

MART_MONTH_PARTITIONS_SQL = f"""
SELECT strftime(created_at, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS row_count FROM ({ORDERS_MART_ALL_SQL}) m GROUP BY 1
"""
