"""Reference SQL (DuckDB) of the appointment and address queries."""

from __future__ import annotations

from depotline.functions.text import WHITESPACE_CLASS
from depotline.plans.sql_expr import (
    LENIENT,
    STRICT,
    codes,
    humanize,
    item_in,
    province_joins,
    strip,
    title,
    weight_kg,
    weight_lb,
)

STRICT_APPOINTMENTS = f"(SELECT * FROM appointments WHERE {STRICT})"

APPOINTMENT_LABELS_SQL = f"""
SELECT a.id, CAST(a.job_type AS VARCHAR) AS type_id, ty.name AS type_name, CAST(a.status AS VARCHAR) AS status_id,
       st.name AS status_name, tb.service_area_id, upper(rg.name) AS service_area_name, tb.base_date AS delivery_date,
       CAST(a.delivery_service_level AS VARCHAR) AS delivery_service_level_id, dl.name AS delivery_service_level_name,
       CASE WHEN lower(dl.name) LIKE '%1-person%' THEN true END AS is_one_person_appointment,
       tb.time_box_name AS timeslot_name, tb.starts_at AS timeslot_starts_at, tb.ends_at AS timeslot_ends_at,
       CAST(a.failed_reason AS VARCHAR) AS failed_reason_id, fr.name AS failed_reason_name,
       {humanize('a.job_subtype')} AS job_subtype
FROM {STRICT_APPOINTMENTS} a
LEFT JOIN {codes('appointment_types')} ty ON CAST(a.job_type AS VARCHAR) = ty.id
LEFT JOIN {codes('appointment_statuses')} st ON CAST(a.status AS VARCHAR) = st.id
LEFT JOIN time_boxes tb ON CAST(a.logistics_time_box_id AS VARCHAR) = tb.id
LEFT JOIN {codes('regions')} rg ON CAST(tb.service_area_id AS VARCHAR) = rg.id
LEFT JOIN {codes('delivery_service_levels')} dl ON CAST(a.delivery_service_level AS VARCHAR) = dl.id
LEFT JOIN {codes('appointment_failed_reasons')} fr ON CAST(a.failed_reason AS VARCHAR) = fr.id
"""

APPOINTMENT_HEADER_SQL = f"""
SELECT a.id, a.number AS name, CAST(NULL AS BIGINT) AS timeslot_id, a.arrived_time AS arrived_at,
       a.start_time AS started_at, a.end_time AS ended_at, a.cancelled_at AS canceled_at, a.incomplete_at,
       {strip('a.failed_notes')} AS failed_notes, a.user_id, ad.external_id AS external_location_name,
       CASE WHEN a.source_type = 'Fulfillment::Order' THEN a.source_id END AS fulfillment_orders_id,
       CASE WHEN a.delivery_type = 1 THEN true END AS is_parcel, a.estimated_duration_seconds, s.organization_id,
       a.air_skip AS is_air_skip, s.id AS logistics_shipment_id, s.shipment_number AS shipment_name, a.completed_at,
       a.logistics_time_box_id, a.created_at, a.claim_number
FROM {STRICT_APPOINTMENTS} a
LEFT JOIN (SELECT * FROM addresses WHERE {STRICT}) ad ON ad.id = a.location_id
LEFT JOIN (SELECT * FROM logistics_shipments WHERE {STRICT}) s ON s.shipping_method_id = a.id
"""

APPOINTMENT_ADDRESSES_SQL = f"""
SELECT a.id AS appointment_id, struct_pack(
    street := coalesce(c.address, p.address),
    city := {title('coalesce(c.city, p.city)')},
    province_iso := r_al.name,
    province := coalesce(r_pv.name, {title('c.province')}, {title('p.province')}),
    postal_code := upper(coalesce(c.postal_code, p.postal_code)),
    country := coalesce(r_cn.name, {title('c.country')}, {title('p.country')}),
    country_iso := r_pv.parent_id,
    latitude := coalesce(c.latitude, p.latitude, c.longitude_latitude_y, p.longitude_latitude_y),
    longitude := coalesce(c.longitude, c.longitude_latitude_x, p.longitude)
) AS address
FROM (SELECT * FROM appointments WHERE {LENIENT}) a
LEFT JOIN (SELECT * FROM addresses WHERE {LENIENT}) c
    ON c.id = CASE WHEN a.location_type = 'Fulfillment::CustomerAddress' THEN a.location_id END
LEFT JOIN (SELECT * FROM addresses WHERE {LENIENT}) p ON p.id = a.address_id
{province_joins('coalesce(c.country, p.country)', 'coalesce(c.province, p.province)')}
"""

APPOINTMENT_ITEMS_SQL = f"""
SELECT s.shipping_method_id AS appointment_id,
       list(struct_pack(
           id := i.id,
           dimensions := struct_pack(
               length_in := {item_in('i.length_value', 'i.length_unit')},
               width_in := {item_in('i.width_value', 'i.width_unit')},
               height_in := {item_in('i.height_value', 'i.height_unit')},
               weight_lb := {weight_lb('i.weight_value', 'i.weight_unit')},
               weight_kg := {weight_kg('i.weight_value', 'i.weight_unit')}),
           quantity := CAST(1 AS BIGINT),
           fulfillment_product_id := oi.fulfillment_product_id,
           item_group_id := i.logistics_shipment_item_group_id) ORDER BY i.id NULLS FIRST) AS items
FROM (SELECT * FROM logistics_shipments WHERE {LENIENT} AND shipping_method_type = 'Appointment') s
LEFT JOIN (SELECT DISTINCT * FROM shipment_items WHERE {LENIENT}) i ON i.logistics_shipment_id = s.id
LEFT JOIN (SELECT DISTINCT * FROM fulfillment_order_items WHERE {LENIENT}) oi ON oi.id = i.external_id
GROUP BY s.shipping_method_id
"""

APPOINTMENT_DELIVERY_WINDOWS_SQL = f"""
SELECT a.id, a.logistics_time_box_id, tb.base_date AS delivery_date, tb.service_area_id, rg.name AS service_area_name,
       tb.time_box_name, tb.starts_at, tb.ends_at
FROM (SELECT DISTINCT id, logistics_time_box_id FROM appointments) a
LEFT JOIN time_boxes tb ON CAST(a.logistics_time_box_id AS VARCHAR) = tb.id
LEFT JOIN {codes('regions')} rg ON CAST(tb.service_area_id AS VARCHAR) = rg.id
"""

DUPLICATE_APPOINTMENT_SHIPMENTS_SQL = f"""
SELECT a.id, CAST(count(*) AS BIGINT) AS shipment_count, list(s.id ORDER BY s.id) AS shipment_ids
FROM {STRICT_APPOINTMENTS} a JOIN (SELECT * FROM logistics_shipments WHERE {STRICT}) s ON s.shipping_method_id = a.id
GROUP BY a.id HAVING count(*) >= 2
"""

ONE_PERSON_FLAGS_SQL = f"""
SELECT a.id, dl.name AS level_name, CASE WHEN lower(dl.name) LIKE '%1-person%' THEN true END AS is_one_person_appointment,
       CASE WHEN a.delivery_type = 1 THEN true END AS is_parcel
FROM (SELECT DISTINCT id, delivery_service_level, delivery_type FROM appointments) a
LEFT JOIN {codes('delivery_service_levels')} dl ON CAST(a.delivery_service_level AS VARCHAR) = dl.id
"""

JOB_SUBTYPE_LABELS_SQL = f"""
SELECT DISTINCT job_subtype, {humanize('job_subtype')} AS label FROM appointments WHERE job_subtype IS NOT NULL
"""

PROVINCE_RESOLUTION_SQL = f"""
SELECT a.id, r_al.name AS province_iso, r_pv.name AS province_name, r_pv.parent_id AS country_iso,
       r_cn.name AS country_name
FROM addresses a
{province_joins('a.country', 'a.province')}
"""

ADDRESS_TITLE_CASE_SQL = f"""
SELECT id, {title('city')} AS city, {title('province')} AS province, {title('country')} AS country,
       upper(postal_code) AS postal_code
FROM addresses
"""


def appointments_mart_sql(cutoff: str | None = "2023-03-01") -> str:
    """The appointments table as one query; ``cutoff`` None builds every live appointment."""
    where = f"WHERE h.created_at >= TIMESTAMP '{cutoff} 00:00:00'" if cutoff else ""
    return f"""
SELECT h.id, h.name, l.type_id, l.type_name, l.status_id, l.status_name, l.service_area_id, l.service_area_name,
       l.delivery_date, l.delivery_service_level_id, l.delivery_service_level_name, l.is_one_person_appointment,
       h.timeslot_id, l.timeslot_name, l.timeslot_starts_at, l.timeslot_ends_at, h.arrived_at, h.started_at,
       h.ended_at, h.canceled_at, h.incomplete_at, l.failed_reason_id, l.failed_reason_name, h.failed_notes,
       h.user_id, h.external_location_name, h.fulfillment_orders_id, i.items, d.address, h.is_parcel,
       h.estimated_duration_seconds, h.organization_id, h.is_air_skip, h.logistics_shipment_id, h.shipment_name,
       h.completed_at, h.logistics_time_box_id, h.created_at, h.claim_number, l.job_subtype
FROM ({APPOINTMENT_HEADER_SQL}) h
LEFT JOIN ({APPOINTMENT_LABELS_SQL}) l ON l.id = h.id
LEFT JOIN ({APPOINTMENT_ITEMS_SQL}) i ON i.appointment_id = h.id
LEFT JOIN ({APPOINTMENT_ADDRESSES_SQL}) d ON d.appointment_id = h.id
{where}
"""


APPOINTMENTS_MART_BUILD_SQL = appointments_mart_sql("2023-03-01")
APPOINTMENTS_MART_ALL_SQL = appointments_mart_sql(None)

# Every open address is compared with every known one, letter by letter of its postal code.
ADDRESS_PROVINCE_FROM_POSTAL_CODE_SQL = f"""
WITH a AS (SELECT ad.id, r_al.name AS iso, r_ck.cid AS c, regexp_replace(upper(ad.postal_code), '[{WHITESPACE_CLASS}]+', '', 'g') AS code
           FROM addresses ad {province_joins('ad.country', 'ad.province')}),
     missing AS (SELECT * FROM a WHERE iso IS NULL AND c IS NOT NULL),
     shared AS (SELECT o.id, left(o.code, n.size) AS prefix, k.iso, count(*) AS found
                FROM missing o JOIN (SELECT unnest(generate_series(1, 60)) AS size) n ON n.size <= length(o.code)
                JOIN a k ON k.c = o.c AND k.iso IS NOT NULL AND starts_with(k.code, left(o.code, n.size)) GROUP BY ALL),
     longest AS (SELECT * FROM shared QUALIFY length(prefix) = max(length(prefix)) OVER (PARTITION BY id)),
     best AS (SELECT *, sum(found) OVER (PARTITION BY id) AS known FROM longest
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY found DESC, iso) = 1)
SELECT m.id, b.prefix AS postal_prefix, CAST(coalesce(b.known, 0) AS BIGINT) AS known_addresses, b.iso AS province_iso,
       CAST(b.found / b.known AS DOUBLE) AS share
FROM missing m LEFT JOIN best b ON b.id = m.id
"""
