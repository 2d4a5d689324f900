"""Reference SQL (DuckDB) of the service reports."""

from __future__ import annotations

from depotline.plans.appointments_sql import APPOINTMENT_LABELS_SQL
from depotline.plans.orders_sql import LIVE_ORDER_ITEMS_WITH_STATUS_SQL
from depotline.plans.sql_expr import LENIENT, STRICT, utc
from depotline.plans.tickets_sql import TICKET_ORDER_MAPPING_BUILD_SQL

LIVE_ORDERS = f"(SELECT * FROM fulfillment_orders WHERE {LENIENT} AND deleted_at IS NULL)"


def _times(source: str, order_id: str, table: str, where: str, *names: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {order_id} AS fulfillment_orders_id, '{source}' AS source, id AS source_id, '{name}' AS event, {name} AS event_at FROM {table} WHERE {where}"
        for name in names
    )


ORDER_TIMELINE_SQL = f"""
SELECT fulfillment_orders_id, row_number() OVER w AS position, event_at, source, source_id, event,
       (epoch_us(event_at) - epoch_us(lag(event_at) OVER w)) / 1000000.0::DOUBLE AS seconds_since_previous
FROM (
    {_times('order', 'id', 'fulfillment_orders', 'true', 'created_at', 'cancelled_at', 'latest_booking_email_sent_at')}
    UNION ALL
    {_times('shipment', 'external_order_id', 'logistics_shipments', STRICT + " AND external_order_type = 'Fulfillment::Order'", 'created_at', 'shipped_at')}
    UNION ALL
    {_times('appointment', 'source_id', 'appointments', STRICT + " AND source_type = 'Fulfillment::Order'",
            'created_at', 'arrived_time', 'start_time', 'end_time', 'cancelled_at', 'incomplete_at', 'completed_at')}
    UNION ALL
    SELECT m.fulfillment_orders_id, 'ticket', t.id, 'created_at', t.created_at
    FROM ({TICKET_ORDER_MAPPING_BUILD_SQL}) m
    JOIN (SELECT DISTINCT id, {utc('created_at')} AS created_at FROM tickets) t ON CAST(t.id AS VARCHAR) = m.ticket_id
)
WHERE event_at IS NOT NULL AND fulfillment_orders_id IN (SELECT id FROM {LIVE_ORDERS})
WINDOW w AS (PARTITION BY fulfillment_orders_id ORDER BY event_at, source, source_id, event)
"""

SUPPORT_CONTACT_RATES_SQL = f"""
WITH visits AS (
    SELECT l.id, strftime(l.delivery_date, '%Y-%m') AS delivery_month, l.service_area_id, l.service_area_name, l.status_id, l.status_name,
           m.ticket_id
    FROM (SELECT * FROM appointments WHERE {STRICT} AND source_type = 'Fulfillment::Order') a
    JOIN ({APPOINTMENT_LABELS_SQL}) l ON l.id = a.id
    LEFT JOIN ({TICKET_ORDER_MAPPING_BUILD_SQL}) m ON m.fulfillment_orders_id = a.source_id
)
SELECT delivery_month, service_area_id, service_area_name, status_id, status_name,
       count(DISTINCT id) AS appointments,
       count(DISTINCT CASE WHEN ticket_id IS NOT NULL THEN id END) AS contacted_appointments,
       count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT CASE WHEN ticket_id IS NOT NULL THEN id END)::DOUBLE / count(DISTINCT id) AS contact_rate
FROM visits GROUP BY ALL
"""

UNSHIPPED_BACKLOG_BY_PRODUCT_SQL = f"""
SELECT i.fulfillment_product_id, i.sku, count(*) AS waiting_items, count(DISTINCT i.order_id_ref) AS waiting_orders,
       CAST(sum(coalesce(i.quantity, 0)) AS BIGINT) AS waiting_quantity, min(o.created_at) AS oldest_order_at
FROM ({LIVE_ORDER_ITEMS_WITH_STATUS_SQL}) i
JOIN fulfillment_orders o ON o.id = i.order_id_ref AND o.cancelled IS NOT TRUE
WHERE NOT EXISTS (
    SELECT 1 FROM shipment_items si JOIN logistics_shipments s ON s.id = si.logistics_shipment_id
    WHERE si.external_id = i.item_id AND si._fivetran_deleted = false AND s._fivetran_deleted = false AND s.shipped_at IS NOT NULL
)
GROUP BY i.fulfillment_product_id, i.sku
"""
