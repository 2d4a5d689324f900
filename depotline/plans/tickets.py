"""Support tickets linked to the orders they concern.

A ticket whose typed reference is usable maps to the earliest order created
strictly before it that matches the reference on any of five order keys. Any
other ticket maps to every order whose public number follows an ``Order ID:``
marker line in its description. A usable reference without a match does not
fall back to the description.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.text import split_part, strip_ws, text_after_marker
from depotline.functions.times import DEFAULT_AS_OF, as_date, month_of, synced_since, utc_instant
from depotline.operators.linking import count_prior_matches, earliest_per_key, earliest_prior_match, explode_keys, prior_matches
from depotline.sources.tables import SourceTables, open_sources

# Separator of composite marketplace ids such as STORE___REF.
COMPOSITE_SEPARATOR = "___"
# A typed reference equal to this, in any case, means "no reference".
PLACEHOLDER_REFERENCE = "na"

MAPPING_COLUMNS = ("ticket_id", "fulfillment_orders_id")


def distinct_tickets(src: SourceTables, tickets: DataFrame | None = None) -> DataFrame:
    """Tickets with replayed copies removed (copies share the id)."""
    return (src.tickets if tickets is None else tickets).dropDuplicates(["id"])


def typed_reference(c: Column | str = "custom_order_appointment_number") -> Column:
    """The typed reference with white space of any kind stripped from both ends."""
    return strip_ws(c)


def is_usable(reference: Column) -> Column:
    """Usable: not NULL, not empty and not ``na`` in any case. Never NULL."""
    return F.coalesce(
        reference.isNotNull() & (reference != F.lit("")) & (F.lower(reference) != F.lit(PLACEHOLDER_REFERENCE)),
        F.lit(False),
    )


def recent_tickets(src: SourceTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tickets replicated since the start of the day before ``as_of``, copies once."""
    t = src.tickets.where(synced_since(as_of))
    return distinct_tickets(src, t).select("id", "created_at", "custom_order_appointment_number", "description")


def ticket_reference_usability(src: SourceTables) -> DataFrame:
    t = distinct_tickets(src)
    return t.select(
        "id", F.col("custom_order_appointment_number").alias("reference"), is_usable(typed_reference()).alias("is_usable")
    )


def _usable_refs(src: SourceTables, tickets: DataFrame | None) -> DataFrame:
    t = distinct_tickets(src, tickets).select(
        F.col("id").alias("ticket_id"), F.col("created_at").alias("ticket_created_at"), typed_reference().alias("reference")
    )
    return t.where(is_usable(F.col("reference")))


def _unusable_tickets(src: SourceTables, tickets: DataFrame | None) -> DataFrame:
    t = distinct_tickets(src, tickets)
    return t.where(~is_usable(typed_reference())).select(
        F.col("id").alias("ticket_id"), F.col("created_at").alias("ticket_created_at"), "description"
    )


def order_keys(src: SourceTables, orders: DataFrame | None = None) -> DataFrame:
    """Every order (live or not; all orders by default) once per distinct candidate key (``match_key``).

    Keys: the public number as stored, the stripped marketplace id and number,
    and the first two pieces of the stripped marketplace id split on ``___``.
    """
    o = src.orders if orders is None else orders
    ext = strip_ws("external_order_id")
    keys = [
        F.col("order_id"),
        ext,
        strip_ws("external_order_number"),
        split_part(ext, COMPOSITE_SEPARATOR, 0),
        split_part(ext, COMPOSITE_SEPARATOR, 1),
    ]
    keyed = o.select(
        F.col("id").alias("fulfillment_orders_id"),
        utc_instant("created_at").alias("order_created_at"),
        *[k.alias(f"__k{i}") for i, k in enumerate(keys)],
    )
    return explode_keys(keyed, [F.col(f"__k{i}") for i in range(len(keys))], ["fulfillment_orders_id", "order_created_at"])


def ticket_match_candidates(src: SourceTables) -> DataFrame:
    """Every (ticket, order) where the order matches the usable reference and is older than the ticket."""
    refs = _usable_refs(src, None)
    matched = prior_matches(refs, "reference", "ticket_created_at", order_keys(src), "order_created_at")
    return matched.select("ticket_id", "fulfillment_orders_id", "order_created_at")


def _field_matches(src: SourceTables, tickets: DataFrame | None) -> DataFrame:
    refs = _usable_refs(src, tickets)
    first = earliest_prior_match(refs, "reference", "ticket_created_at", order_keys(src), "order_created_at", "fulfillment_orders_id")
    return first.select("ticket_id", "ticket_created_at", "reference", "fulfillment_orders_id")


def _mapping_columns(df: DataFrame, with_month: bool) -> DataFrame:
    cols = [F.col("ticket_id").cast("string").alias("ticket_id"), "fulfillment_orders_id"]
    if with_month:
        cols.append(month_of("ticket_created_at").alias("month"))
    return df.select(*cols)


def ticket_field_matches(src: SourceTables, tickets: DataFrame | None = None, with_month: bool = False) -> DataFrame:
    """Each usable-reference ticket mapped to the earliest earlier matching order."""
    return _mapping_columns(_field_matches(src, tickets), with_month)


def unmapped_tickets(src: SourceTables) -> DataFrame:
    """Usable-reference tickets that match no earlier order."""
    first = earliest_per_key(order_keys(src), "order_created_at", "fulfillment_orders_id")
    found = _usable_refs(src, None).join(first, F.col("reference") == F.col("match_key"), "left")
    matched = F.coalesce(F.col("order_created_at") < F.col("ticket_created_at"), F.lit(False))
    return found.where(~matched).select(F.col("ticket_id").alias("id"), "reference")


def ticket_order_number_extract(src: SourceTables) -> DataFrame:
    t = distinct_tickets(src)
    return t.select("id", text_after_marker("description").alias("order_number_text"))


def ticket_text_matches(src: SourceTables, tickets: DataFrame | None = None, with_month: bool = False) -> DataFrame:
    """Tickets without a usable reference mapped to every order numbered as in their description."""
    t = _unusable_tickets(src, tickets).select(
        "ticket_id", "ticket_created_at", text_after_marker("description").alias("__number")
    )
    t = t.where(F.col("__number").isNotNull())
    o = src.orders.select(F.col("order_id").alias("__number"), F.col("id").alias("fulfillment_orders_id"))
    return _mapping_columns(t.join(o, "__number", "inner"), with_month)


def ticket_order_mapping(src: SourceTables, tickets: DataFrame | None = None) -> DataFrame:
    """The ticket to order mapping of the given tickets (all tickets by default)."""
    return ticket_field_matches(src, tickets).unionByName(ticket_text_matches(src, tickets))


def ticket_order_mapping_with_month(src: SourceTables, tickets: DataFrame | None = None) -> DataFrame:
    """The mapping with the month of each ticket's creation, the stored table's partition value.

    Recently replicated tickets are mostly recent ones, so a refresh rewrites few months.
    """
    return ticket_field_matches(src, tickets, True).unionByName(ticket_text_matches(src, tickets, True))


def tickets_to_map_again(src: SourceTables, changed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct ids of the tickets whose rows in the stored ``mapping`` the ``changed`` orders may alter.

    These are tickets with a typed reference for which a changed order is an
    earlier match than the stored one, or the first; tickets that the mapping
    links to a changed order; and tickets whose description cites one.
    """
    stored = mapping.select(F.col("ticket_id").cast("long").alias("id"), "fulfillment_orders_id")
    created = src.orders.select(F.col("id").alias("fulfillment_orders_id"), utc_instant("created_at").alias("stored_created_at"))
    first = earliest_prior_match(
        _usable_refs(src, None), "reference", "ticket_created_at", order_keys(src, changed), "order_created_at", "fulfillment_orders_id"
    ).select(F.col("ticket_id").alias("id"), F.struct("order_created_at", "fulfillment_orders_id").alias("found"))
    # Only the stored matches of these tickets are looked up.
    matches = stored.join(first, "id", "left_semi").join(created, "fulfillment_orders_id")
    matches = matches.select("id", F.struct("stored_created_at", "fulfillment_orders_id").alias("stored"))
    earlier = first.join(matches, "id", "left").where(F.col("stored").isNull() | (F.col("found") < F.col("stored"))).select("id")
    linked = stored.join(changed.select(F.col("id").alias("fulfillment_orders_id")), "fulfillment_orders_id", "left_semi").select("id")
    cited = _unusable_tickets(src, None).select("ticket_id", text_after_marker("description").alias("order_id"))
    cited = cited.join(changed.select("order_id").distinct(), "order_id", "left_semi").select(F.col("ticket_id").alias("id"))
    return earlier.union(linked).union(cited).distinct()


def ticket_reference_ambiguity(src: SourceTables) -> DataFrame:
    """How many earlier orders each ticket's usable reference matches."""
    refs = _usable_refs(src, None)
    counted = count_prior_matches(refs, "ticket_id", "reference", "ticket_created_at", order_keys(src), "order_created_at")
    return counted.select("ticket_id", F.col("matches").alias("candidate_orders"))


# Jobs over a data folder -------------------------------------------------------


def recent_tickets_job(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    return recent_tickets(open_sources(spark, data_dir), as_date(as_of, DEFAULT_AS_OF))


def ticket_reference_usability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_reference_usability(open_sources(spark, data_dir))


def ticket_match_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_match_candidates(open_sources(spark, data_dir))


def ticket_field_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_field_matches(open_sources(spark, data_dir))


def ticket_text_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_text_matches(open_sources(spark, data_dir))


def ticket_order_number_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_order_number_extract(open_sources(spark, data_dir))


def unmapped_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_tickets(open_sources(spark, data_dir))


def ticket_reference_ambiguity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_reference_ambiguity(open_sources(spark, data_dir))
