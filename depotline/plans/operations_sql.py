"""Reference SQL (DuckDB) of the operations reports."""

from __future__ import annotations

from depotline.plans.appointments_sql import APPOINTMENT_LABELS_SQL
from depotline.plans.orders_sql import LIVE_ORDER_ITEMS_WITH_STATUS_SQL
from depotline.plans.shipments_sql import SHIPMENTS_MART_ALL_SQL
from depotline.plans.sql_expr import STRICT

ORDER_LEAD_TIMES_SQL = f"""
WITH items AS (
    SELECT DISTINCT i.order_id_ref AS order_ref, i.item_id,
           (SELECT min(s.shipped_at) FROM shipment_items si JOIN logistics_shipments s ON s.id = si.logistics_shipment_id
            WHERE si.external_id = i.item_id AND si._fivetran_deleted = false AND s._fivetran_deleted = false) AS shipped_at
    FROM ({LIVE_ORDER_ITEMS_WITH_STATUS_SQL}) i),
done AS (
    SELECT o.id, strftime(o.created_at, '%Y-%m') AS order_month, o.organization_id,
           CASE WHEN bool_and(i.shipped_at IS NOT NULL) THEN (epoch_us(max(i.shipped_at)) - epoch_us(o.created_at)) / 3600000000.0::DOUBLE END AS hours
    FROM items i JOIN fulfillment_orders o ON o.id = i.order_ref AND o.cancelled IS NOT TRUE GROUP BY o.id, o.created_at, o.organization_id)
SELECT order_month, organization_id, count(*) AS orders, count(hours) AS complete_orders,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM done GROUP BY ALL
"""

CARRIER_SCORECARD_SQL = f"""
WITH m AS (SELECT id, external_carrier_shipment_carrier_id AS carrier_id, strftime(shipped_at, '%Y-%m') AS shipped_month, status_name, is_return, items
           FROM ({SHIPMENTS_MART_ALL_SQL})),
p AS (SELECT id, unnest(flatten(list_transform(items, lambda i: list_transform(i.packages, lambda k: k.id)))) AS parcel FROM m)
SELECT m.carrier_id, m.shipped_month, count(DISTINCT m.id) AS shipments, count(DISTINCT p.parcel) AS packages,
       count(DISTINCT CASE WHEN status_name = 'Delivered' THEN m.id END) AS delivered,
       count(DISTINCT CASE WHEN status_name = 'Exception' THEN m.id END) AS exceptions,
       count(DISTINCT CASE WHEN is_return THEN m.id END) AS returns,
       count(DISTINCT CASE WHEN status_name = 'Delivered' THEN m.id END)::DOUBLE / count(DISTINCT m.id) AS delivered_rate
FROM m LEFT JOIN p ON p.id = m.id GROUP BY ALL
"""

# Crews are counted at the start of every visit: a peak can begin at no other time.
PEAK_CREWS_BY_AREA_SQL = f"""
WITH v AS (SELECT l.service_area_id, l.service_area_name, l.delivery_date, a.id, a.arrived_time AS b, a.end_time AS e
           FROM (SELECT * FROM appointments WHERE {STRICT} AND arrived_time IS NOT NULL AND end_time >= arrived_time) a
           JOIN ({APPOINTMENT_LABELS_SQL}) l ON l.id = a.id),
c AS (SELECT x.id, x.b, x.service_area_id AS s, x.delivery_date AS d, count(y.id) AS crews
      FROM v x LEFT JOIN v y ON y.service_area_id IS NOT DISTINCT FROM x.service_area_id AND y.delivery_date IS NOT DISTINCT FROM x.delivery_date
                            AND y.b <= x.b AND y.e > x.b GROUP BY ALL),
p AS (SELECT s, d, max(crews) AS peak_crews, arg_min(b, (-crews, b)) AS peak_at FROM c GROUP BY ALL)
SELECT v.service_area_id, v.service_area_name, v.delivery_date, count(*) AS visits,
       sum(epoch_us(e) - epoch_us(b)) / 3600000000.0::DOUBLE AS on_site_hours, any_value(p.peak_crews) AS peak_crews,
       CASE WHEN any_value(p.peak_crews) > 0 THEN any_value(p.peak_at) END AS peak_at
FROM v JOIN p ON p.s IS NOT DISTINCT FROM v.service_area_id AND p.d IS NOT DISTINCT FROM v.delivery_date GROUP BY ALL
"""
