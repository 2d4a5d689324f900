"""Reference SQL (DuckDB) of the replication reports."""

from __future__ import annotations

from depotline.plans.sql_expr import since
from depotline.sources.schemas import REPLICATED_TABLES

LIVENESS_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE _fivetran_deleted = false) AS BIGINT) AS strict_live,
       CAST(count(*) FILTER (WHERE _fivetran_deleted IS NULL OR NOT _fivetran_deleted) AS BIGINT) AS lenient_live,
       CAST(count(*) FILTER (WHERE _fivetran_deleted) AS BIGINT) AS tombstoned,
       CAST(count(*) FILTER (WHERE _fivetran_deleted IS NULL) AS BIGINT) AS unknown
FROM (SELECT DISTINCT * FROM {t})"""
    for t in REPLICATED_TABLES
    if t != "tickets"
)

CHANGED_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, id FROM {t} WHERE {since('_fivetran_synced')}" for t in REPLICATED_TABLES
)

SHIPMENTS_EITHER_SYNCED_SQL = f"""
SELECT * FROM (
  SELECT s.id, coalesce({since('s._fivetran_synced')}, false) AS shipment_recent,
         coalesce({since('c._fivetran_synced')}, false) AS carrier_recent
  FROM logistics_shipments s LEFT JOIN carrier_shipments c ON c.id = s.shipping_method_id)
WHERE shipment_recent OR carrier_recent
"""
