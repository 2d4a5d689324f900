"""Reference SQL (DuckDB) of the ticket linking queries, with the five-way OR join written out."""

from __future__ import annotations

from depotline.plans.sql_expr import after_marker, part, since, strip, utc

TICKETS = f"""
(SELECT DISTINCT id, {utc('created_at')} AS created_at, custom_order_appointment_number, description, _fivetran_synced,
        {strip('custom_order_appointment_number')} AS r
 FROM tickets)
"""

USABLE = "(r IS NOT NULL AND r <> '' AND lower(r) <> 'na')"

ORDER_MATCH = f"""
(t.r = o.order_id OR t.r = {strip('o.external_order_id')} OR t.r = {strip('o.external_order_number')}
 OR t.r = {part(strip('o.external_order_id'), 0)} OR t.r = {part(strip('o.external_order_id'), 1)})
"""


def _candidates(tickets: str) -> str:
    return f"""
SELECT t.id AS ticket_id, o.id AS fulfillment_orders_id, o.created_at AS order_created_at, t.created_at AS ticket_created_at
FROM (SELECT * FROM {tickets} WHERE {USABLE}) t
JOIN fulfillment_orders o ON {ORDER_MATCH} AND o.created_at < t.created_at
"""


def _field_matches(tickets: str) -> str:
    return f"""
SELECT DISTINCT CAST(ticket_id AS VARCHAR) AS ticket_id,
       first_value(fulfillment_orders_id) OVER (PARTITION BY ticket_id ORDER BY order_created_at, fulfillment_orders_id) AS fulfillment_orders_id
FROM ({_candidates(tickets)})
"""


def _text_matches(tickets: str) -> str:
    return f"""
SELECT CAST(t.id AS VARCHAR) AS ticket_id, o.id AS fulfillment_orders_id
FROM (SELECT * FROM {tickets} WHERE NOT {USABLE}) t
JOIN fulfillment_orders o ON o.order_id = {after_marker('t.description')}
"""


def mapping_sql(tickets: str = TICKETS) -> str:
    return f"SELECT * FROM ({_field_matches(tickets)}) UNION ALL SELECT * FROM ({_text_matches(tickets)})"


RECENT_TICKETS = f"(SELECT * FROM {TICKETS} WHERE {since('_fivetran_synced')})"

RECENT_TICKETS_SQL = f"SELECT id, created_at, custom_order_appointment_number, description FROM {RECENT_TICKETS}"

TICKET_REFERENCE_USABILITY_SQL = f"""
SELECT id, custom_order_appointment_number AS reference, coalesce({USABLE}, false) AS is_usable FROM {TICKETS}
"""

TICKET_MATCH_CANDIDATES_SQL = f"SELECT ticket_id, fulfillment_orders_id, order_created_at FROM ({_candidates(TICKETS)})"

TICKET_FIELD_MATCHES_SQL = _field_matches(TICKETS)

TICKET_TEXT_MATCHES_SQL = _text_matches(TICKETS)

TICKET_ORDER_NUMBER_EXTRACT_SQL = f"SELECT id, {after_marker('description')} AS order_number_text FROM {TICKETS}"

UNMAPPED_TICKETS_SQL = f"""
SELECT id, r AS reference FROM {TICKETS} t
WHERE {USABLE} AND CAST(id AS VARCHAR) NOT IN (SELECT ticket_id FROM ({_field_matches(TICKETS)}))
"""

TICKET_ORDER_MAPPING_BUILD_SQL = mapping_sql(TICKETS)

TICKET_ORDER_MAPPING_REPLACE_SQL = mapping_sql(RECENT_TICKETS)

TICKET_REFERENCE_AMBIGUITY_SQL = f"""
SELECT t.id AS ticket_id, count(DISTINCT c.fulfillment_orders_id) AS candidate_orders
FROM {TICKETS} t LEFT JOIN ({_candidates(TICKETS)}) c ON c.ticket_id = t.id WHERE {USABLE} GROUP BY t.id
"""
