"""Reference SQL (DuckDB) of the maintained tables, stated as the results their laws require."""

from __future__ import annotations

from depotline.plans.appointments_sql import APPOINTMENT_HEADER_SQL
from depotline.plans.orders_sql import ORDER_HEADER_SQL, ORDERS_MART_ALL_SQL
from depotline.plans.sql_expr import since

RECENT_ORDER_IDS = f"(SELECT id FROM fulfillment_orders WHERE {since('_fivetran_synced')})"
RECENT_APPOINTMENT_IDS = f"(SELECT id FROM appointments WHERE {since('_fivetran_synced')})"

# A stale header table upserted with the recently synced orders: only those carry a status label.
UPSERTED_STALE_HEADER_SQL = f"""
SELECT * REPLACE (CASE WHEN id IN {RECENT_ORDER_IDS} THEN status_name END AS status_name) FROM ({ORDER_HEADER_SQL})
"""

# Appointment headers whose rows were replaced only for recently synced appointments.
DELETE_INSERTED_HEADER_SQL = f"""
SELECT * REPLACE (CASE WHEN id IN {RECENT_APPOINTMENT_IDS} THEN shipment_name END AS shipment_name)
FROM ({APPOINTMENT_HEADER_SQL})
"""

# Shipment numbers left after purging tombstoned and non-carrier shipments.
PURGED_SHIPMENT_NUMBERS_SQL = """
SELECT id, shipment_number FROM logistics_shipments
WHERE NOT (coalesce(_fivetran_deleted, false)
           OR (shipping_method_type IS NOT NULL AND shipping_method_type <> 'Logistics::ExternalCarrierShipment'))
"""

# Older header rows (synced before the window) lose sales_channel; recent ones are upserted whole.
SCHEMA_SYNCED_HEADER_SQL = f"""
SELECT * REPLACE (CASE WHEN id IN {RECENT_ORDER_IDS} THEN sales_channel END AS sales_channel) FROM ({ORDER_HEADER_SQL})
"""

# Every live order header, then the recent ones again.
APPENDED_HEADER_SQL = f"""
SELECT * FROM ({ORDER_HEADER_SQL})
UNION ALL
SELECT * FROM ({ORDER_HEADER_SQL}) WHERE id IN {RECENT_ORDER_IDS}
"""

# Orders stored before the window with an older layout of their nested columns: two fields weren't stored then.
NESTED_LAYOUT_SYNCED_SQL = f"""
SELECT id, created_at,
       CASE WHEN id IN {RECENT_ORDER_IDS} THEN items ELSE list_transform(items, lambda x: {{
           'id': x.id, 'fulfillment_product_id': x.fulfillment_product_id, 'quantity': x.quantity, 'position': x.position,
           'sku': x.sku, 'fulfillment_stock_id': CAST(NULL AS BIGINT)}}) END AS items,
       CASE WHEN shipping_address IS NULL OR id IN {RECENT_ORDER_IDS} THEN shipping_address ELSE {{
           'street': shipping_address.street, 'city': shipping_address.city, 'name': shipping_address.name,
           'province_iso': shipping_address.province_iso, 'province': shipping_address.province,
           'postal_code': shipping_address.postal_code, 'country': shipping_address.country,
           'country_iso': CAST(NULL AS VARCHAR), 'latitude': shipping_address.latitude, 'longitude': shipping_address.longitude}} END
           AS shipping_address
FROM ({ORDERS_MART_ALL_SQL})
"""
