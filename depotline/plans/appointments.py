"""Appointments: staging results and the denormalised appointments table.

An appointment row of the table is one (appointment, live shipment naming it)
pair, or one row with NULL shipment columns. Everything else attached is keyed
by the appointment id: labels come from broadcast lookups on the appointment
row itself, and items and address are aggregated or resolved per appointment
id before the final joins on that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.measures import item_measure_in, item_weights
from depotline.functions.text import humanize_code, strip_ws, title_case
from depotline.functions.times import DEFAULT_CUTOFF, created_since, utc_instant
from depotline.operators.liveness import live_lenient, live_strict
from depotline.operators.lookups import attach_label, code_text
from depotline.operators.nesting import nest_sorted
from depotline.plans.addresses import resolve_province
from depotline.sources.tables import SourceTables, open_sources

# Polymorphic reference values used by the appointment jobs.
ORDER_SOURCE_TYPE = "Fulfillment::Order"
CUSTOMER_ADDRESS_TYPE = "Fulfillment::CustomerAddress"
APPOINTMENT_METHOD = "Appointment"

APPOINTMENT_LABEL_COLUMNS = (
    "id", "type_id", "type_name", "status_id", "status_name", "service_area_id", "service_area_name", "delivery_date",
    "delivery_service_level_id", "delivery_service_level_name", "is_one_person_appointment", "timeslot_name",
    "timeslot_starts_at", "timeslot_ends_at", "failed_reason_id", "failed_reason_name", "job_subtype",
)

APPOINTMENT_HEADER_COLUMNS = (
    "id", "name", "timeslot_id", "arrived_at", "started_at", "ended_at", "canceled_at", "incomplete_at",
    "failed_notes", "user_id", "external_location_name", "fulfillment_orders_id", "is_parcel",
    "estimated_duration_seconds", "organization_id", "is_air_skip", "logistics_shipment_id", "shipment_name",
    "completed_at", "logistics_time_box_id", "created_at", "claim_number",
)

APPOINTMENTS_MART_COLUMNS = (
    "id", "name", "type_id", "type_name", "status_id", "status_name", "service_area_id", "service_area_name",
    "delivery_date", "delivery_service_level_id", "delivery_service_level_name", "is_one_person_appointment",
    "timeslot_id", "timeslot_name", "timeslot_starts_at", "timeslot_ends_at", "arrived_at", "started_at", "ended_at",
    "canceled_at", "incomplete_at", "failed_reason_id", "failed_reason_name", "failed_notes", "user_id",
    "external_location_name", "fulfillment_orders_id", "items", "address", "is_parcel", "estimated_duration_seconds",
    "organization_id", "is_air_skip", "logistics_shipment_id", "shipment_name", "completed_at",
    "logistics_time_box_id", "created_at", "claim_number", "job_subtype",
)


def one_person_flag(level_name: Column) -> Column:
    """True when the lower-cased service level name contains ``1-person``, else NULL (never false)."""
    return F.when(F.lower(level_name).contains("1-person"), F.lit(True))


def parcel_flag(delivery_type: Column) -> Column:
    """True when the delivery type is 1, else NULL (never false)."""
    return F.when(delivery_type == F.lit(1), F.lit(True))


def _attach_time_box(df: DataFrame, src: SourceTables) -> DataFrame:
    """Time box by ``logistics_time_box_id`` as decimal text: area, date, window; NULLs when none."""
    tb = src.time_boxes().select(
        F.col("id").alias("__tb_id"),
        F.col("service_area_id").alias("service_area_id"),
        F.col("base_date").alias("delivery_date"),
        F.col("time_box_name").alias("timeslot_name"),
        utc_instant("starts_at").alias("timeslot_starts_at"),
        utc_instant("ends_at").alias("timeslot_ends_at"),
    )
    return df.join(tb, code_text("logistics_time_box_id") == F.col("__tb_id"), "left").drop("__tb_id")


def with_appointment_labels(src: SourceTables, appointments: DataFrame) -> DataFrame:
    """Appointment rows with decoded codes, time box and service area; lookups only, so rows stay where they are."""
    a = appointments.withColumns({
        "type_id": code_text("job_type"),
        "status_id": code_text("status"),
        "delivery_service_level_id": code_text("delivery_service_level"),
        "failed_reason_id": code_text("failed_reason"),
        "job_subtype": humanize_code("job_subtype"),
    })
    a = attach_label(a, F.col("type_id"), src.codes("appointment_types"), "type_name")
    a = attach_label(a, F.col("status_id"), src.codes("appointment_statuses"), "status_name")
    a = attach_label(a, F.col("delivery_service_level_id"), src.codes("delivery_service_levels"), "delivery_service_level_name")
    a = attach_label(a, F.col("failed_reason_id"), src.codes("appointment_failed_reasons"), "failed_reason_name")
    a = _attach_time_box(a, src)
    a = attach_label(a, code_text("service_area_id"), src.codes("regions"), "__region")
    return a.withColumn("service_area_name", F.upper("__region")).withColumn(
        "is_one_person_appointment", one_person_flag(F.col("delivery_service_level_name"))
    )


def appointment_labels(src: SourceTables, appointments: DataFrame | None = None) -> DataFrame:
    """Each strictly live appointment with decoded codes, time box and service area."""
    a = live_strict(src.appointments if appointments is None else appointments)
    return with_appointment_labels(src, a).select(*APPOINTMENT_LABEL_COLUMNS)


def _location_names(src: SourceTables) -> DataFrame:
    """(location id, external location name) of strictly live address rows."""
    return live_strict(src.addresses).select(
        F.col("id").alias("__loc_id"), F.col("external_id").alias("external_location_name")
    )


def _location_part(src: SourceTables, a: DataFrame) -> DataFrame:
    """(id, external_location_name) of the given appointments, from a narrow (id, location id) projection."""
    narrow = a.select("id", "location_id")
    return narrow.join(_location_names(src), F.col("location_id") == F.col("__loc_id"), "inner").select(
        "id", "external_location_name"
    )


def _appointment_core(a: DataFrame, *others: str) -> DataFrame:
    """Appointment columns from the row itself, and ``others`` as they are."""
    return a.select(
        "id",
        F.col("number").alias("name"),
        F.lit(None).cast("long").alias("timeslot_id"),
        utc_instant("arrived_time").alias("arrived_at"),
        utc_instant("start_time").alias("started_at"),
        utc_instant("end_time").alias("ended_at"),
        utc_instant("cancelled_at").alias("canceled_at"),
        utc_instant("incomplete_at").alias("incomplete_at"),
        strip_ws("failed_notes").alias("failed_notes"),
        "user_id",
        F.when(F.col("source_type") == F.lit(ORDER_SOURCE_TYPE), F.col("source_id")).alias("fulfillment_orders_id"),
        parcel_flag(F.col("delivery_type")).alias("is_parcel"),
        "estimated_duration_seconds",
        F.col("air_skip").alias("is_air_skip"),
        utc_instant("completed_at").alias("completed_at"),
        "logistics_time_box_id",
        utc_instant("created_at").alias("created_at"),
        "claim_number",
        *others,
    )


def _live_shipments_by_appointment(src: SourceTables) -> DataFrame:
    return live_strict(src.shipments).select(
        F.col("shipping_method_id").alias("__method_id"),
        "organization_id",
        F.col("id").alias("logistics_shipment_id"),
        F.col("shipment_number").alias("shipment_name"),
    )


def appointment_header(src: SourceTables, appointments: DataFrame | None = None) -> DataFrame:
    """Each strictly live appointment with its milestones, location name, order link and live shipments.

    One row per live shipment whose method id names the appointment (any
    method type), or one row with NULL shipment columns.
    """
    a = live_strict(src.appointments if appointments is None else appointments)
    core = _appointment_core(a, "location_id").join(_location_names(src), F.col("location_id") == F.col("__loc_id"), "left")
    out = core.join(_live_shipments_by_appointment(src), F.col("id") == F.col("__method_id"), "left")
    return out.select(*APPOINTMENT_HEADER_COLUMNS)


def appointment_locations(src: SourceTables, appointments: DataFrame | None = None) -> DataFrame:
    """(fulfillment_orders_id, type_name, delivery_date, external_location_name) of strictly live appointments.

    These are the appointments-table columns that the orders table reads; the
    shipment fan-out of the appointments table does not change them.
    """
    a = live_strict(src.appointments if appointments is None else appointments).select(
        "id", "job_type", "logistics_time_box_id", "location_id",
        F.when(F.col("source_type") == F.lit(ORDER_SOURCE_TYPE), F.col("source_id")).alias("fulfillment_orders_id"),
    )
    a = attach_label(a, code_text("job_type"), src.codes("appointment_types"), "type_name")
    tb = src.time_boxes().select(F.col("id").alias("__tb_id"), F.col("base_date").alias("delivery_date"))
    a = a.join(tb, code_text("logistics_time_box_id") == F.col("__tb_id"), "left")
    a = a.join(_location_names(src), F.col("location_id") == F.col("__loc_id"), "left")
    return a.select("fulfillment_orders_id", "type_name", "delivery_date", "external_location_name")


def appointment_items(src: SourceTables, appointment_ids: DataFrame | None = None) -> DataFrame:
    """Items of appointment shipments nested under the appointment (the shipment's method id).

    Item measures are kept only in inches and weights converted to pounds and
    kilograms. An itemless shipment contributes one struct with NULL fields.
    ``appointment_ids`` (a one-column frame of ids) restricts the work to those
    appointments before any shuffle.
    """
    s = live_lenient(src.shipments).where(F.col("shipping_method_type") == F.lit(APPOINTMENT_METHOD))
    s = s.select(F.col("id").alias("__shipment_id"), F.col("shipping_method_id").alias("appointment_id"))
    if appointment_ids is not None:
        s = s.join(appointment_ids.select(F.col(appointment_ids.columns[0]).alias("appointment_id")), "appointment_id", "left_semi")
    lb, kg = item_weights("weight_value", "weight_unit")
    items = live_lenient(src.shipment_items).select(
        F.col("id").alias("__item_id"),
        F.col("logistics_shipment_id").alias("__item_shipment"),
        F.col("external_id").alias("__order_item_id"),
        F.col("logistics_shipment_item_group_id").alias("item_group_id"),
        item_measure_in("length_value", "length_unit", "in").alias("length_in"),
        item_measure_in("width_value", "width_unit", "in").alias("width_in"),
        item_measure_in("height_value", "height_unit", "in").alias("height_in"),
        lb.alias("weight_lb"),
        kg.alias("weight_kg"),
    )
    # Copies share their shipment, so one exchange on the shipment id removes them and feeds the join. Only
    # numbers are left by now, so they are found by hashing; rows with text would be sorted.
    items = items.repartition("__item_shipment").dropDuplicates(["__item_shipment", "__item_id"])
    order_items = live_lenient(src.order_items).dropDuplicates(["id"]).select(
        F.col("id").alias("__oi_id"), "fulfillment_product_id"
    )
    joined = s.join(items, F.col("__shipment_id") == F.col("__item_shipment"), "left")
    joined = joined.join(order_items, F.col("__order_item_id") == F.col("__oi_id"), "left")
    element = F.struct(
        F.col("__item_id").alias("id"),
        F.struct("length_in", "width_in", "height_in", "weight_lb", "weight_kg").alias("dimensions"),
        F.lit(1).cast("long").alias("quantity"),
        F.col("fulfillment_product_id"),
        F.col("item_group_id"),
    )
    return nest_sorted(joined, "appointment_id", element, "items")


def appointment_addresses(src: SourceTables, appointments: DataFrame | None = None) -> DataFrame:
    """One cleaned address per leniently live appointment, customer address first field by field.

    The customer address is the live address row named by ``location_id`` when
    the location type is a customer address; the plain address is the one
    named by ``address_id``. The struct is never NULL.
    """
    a = live_lenient(src.appointments if appointments is None else appointments).select(
        F.col("id").alias("appointment_id"),
        F.when(F.col("location_type") == F.lit(CUSTOMER_ADDRESS_TYPE), F.col("location_id")).alias("__c_ref"),
        F.col("address_id").alias("__p_ref"),
    )
    book = live_lenient(src.addresses)

    def side(prefix: str) -> DataFrame:
        return book.select(
            F.col("id").alias(prefix + "id"),
            *[F.col(c).alias(prefix + c) for c in (
                "address", "city", "province", "postal_code", "country", "latitude", "longitude",
                "longitude_latitude_x", "longitude_latitude_y",
            )],
        )

    out = a.join(side("c_"), F.col("__c_ref") == F.col("c_id"), "left")
    out = out.join(side("p_"), F.col("__p_ref") == F.col("p_id"), "left")
    out = resolve_province(
        out,
        src,
        F.coalesce(F.col("c_country"), F.col("p_country")),
        F.coalesce(F.col("c_province"), F.col("p_province")),
    )
    address = F.struct(
        F.coalesce("c_address", "p_address").alias("street"),
        title_case(F.coalesce("c_city", "p_city")).alias("city"),
        F.col("province_iso"),
        F.coalesce(F.col("province_name"), title_case("c_province"), title_case("p_province")).alias("province"),
        F.upper(F.coalesce("c_postal_code", "p_postal_code")).alias("postal_code"),
        F.coalesce(F.col("country_name"), title_case("c_country"), title_case("p_country")).alias("country"),
        F.col("country_iso"),
        F.coalesce("c_latitude", "p_latitude", "c_longitude_latitude_y", "p_longitude_latitude_y").alias("latitude"),
        F.coalesce("c_longitude", "c_longitude_latitude_x", "p_longitude").alias("longitude"),
    )
    return out.select("appointment_id", address.alias("address"))


def appointments_mart(
    src: SourceTables,
    cutoff: dt.date | None = DEFAULT_CUTOFF,
    appointments: DataFrame | None = None,
) -> DataFrame:
    """The denormalised appointments table over strictly live appointments created on or after ``cutoff``.

    ``appointments`` restricts the build to some appointment rows (a change
    batch); item and address work is then limited to those appointments.
    """
    a = live_strict(src.appointments if appointments is None else appointments).where(created_since(cutoff))
    # Every piece joins on the appointment id, so the appointment rows are shuffled once; the location
    # name is resolved on a narrow projection first.
    labels = [name for name in APPOINTMENT_LABEL_COLUMNS if name != "id"]
    core = _appointment_core(with_appointment_labels(src, a), *labels).join(_location_part(src, a), "id", "left")
    header = core.join(_live_shipments_by_appointment(src), F.col("id") == F.col("__method_id"), "left")
    # Items are nested only for the appointments being built: shipments without an appointment
    # (a NULL method id) never form a group, and the semi-join shares the grouping key.
    items = appointment_items(src, a.select("id")).withColumnRenamed("appointment_id", "id")
    address = appointment_addresses(src, a).withColumnRenamed("appointment_id", "id")
    out = header.join(items, "id", "left").join(address, "id", "left")
    return out.select(*APPOINTMENTS_MART_COLUMNS)


def appointment_delivery_windows(src: SourceTables) -> DataFrame:
    """Every appointment chained to its time box and the time box's service area name (as stored)."""
    a = src.appointments.select("id", "logistics_time_box_id")
    tb = src.time_boxes().select(
        F.col("id").alias("__tb_id"),
        F.col("base_date").alias("delivery_date"),
        "service_area_id",
        "time_box_name",
        utc_instant("starts_at").alias("starts_at"),
        utc_instant("ends_at").alias("ends_at"),
    )
    out = a.join(tb, code_text("logistics_time_box_id") == F.col("__tb_id"), "left")
    out = attach_label(out, code_text("service_area_id"), src.codes("regions"), "service_area_name")
    return out.select(
        "id", "logistics_time_box_id", "delivery_date", "service_area_id", "service_area_name", "time_box_name",
        "starts_at", "ends_at",
    )


def duplicate_appointment_shipments(src: SourceTables) -> DataFrame:
    """Strictly live appointments named by two or more strictly live shipments."""
    a = live_strict(src.appointments).select("id")
    # Only shipments naming a live appointment are grouped, so shipments without a method id
    # (one NULL key) never form a group.
    s = live_strict(src.shipments).select(F.col("shipping_method_id").alias("id"), F.col("id").alias("__sid"))
    s = s.join(a, "id", "left_semi")
    per = s.groupBy("id").agg(F.count(F.lit(1)).alias("shipment_count"), F.sort_array(F.collect_list("__sid")).alias("shipment_ids"))
    return per.where(F.col("shipment_count") >= 2).select("id", F.col("shipment_count").cast("long"), "shipment_ids")


def one_person_flags(src: SourceTables) -> DataFrame:
    a = src.appointments.select("id", "delivery_service_level", "delivery_type")
    a = attach_label(a, code_text("delivery_service_level"), src.codes("delivery_service_levels"), "level_name")
    return a.select(
        "id",
        "level_name",
        one_person_flag(F.col("level_name")).alias("is_one_person_appointment"),
        parcel_flag(F.col("delivery_type")).alias("is_parcel"),
    )


def job_subtype_labels(src: SourceTables) -> DataFrame:
    subtypes = src.appointments.select("job_subtype").where(F.col("job_subtype").isNotNull()).distinct()
    return subtypes.select("job_subtype", humanize_code("job_subtype").alias("label"))


# Jobs over a data folder -------------------------------------------------------


def appointment_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointment_labels(open_sources(spark, data_dir))


def appointment_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointment_header(open_sources(spark, data_dir))


def appointment_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointment_addresses(open_sources(spark, data_dir))


def appointment_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointment_items(open_sources(spark, data_dir))


def appointment_delivery_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appointment_delivery_windows(open_sources(spark, data_dir))


def duplicate_appointment_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_appointment_shipments(open_sources(spark, data_dir))


def one_person_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_person_flags(open_sources(spark, data_dir))


def job_subtype_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_subtype_labels(open_sources(spark, data_dir))
