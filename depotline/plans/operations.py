"""Operations reports: how long orders take to ship, how carriers compare, and how many crews an area needs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.times import month_of, utc_instant
from depotline.operators.liveness import leniently_live, live_strict
from depotline.operators.ranking import exact_quantiles
from depotline.plans.appointments import with_appointment_labels
from depotline.plans.orders import live_orders, still_on_order
from depotline.plans.shipments import shipments_mart
from depotline.sources.tables import SourceTables, open_sources

MICROS_PER_HOUR = 3_600_000_000


def order_lead_times(src: SourceTables) -> DataFrame:
    """Per month and organization: orders, how many have shipped completely, and the hours that took."""
    orders = live_orders(src).where(leniently_live("cancelled")).select(
        F.col("id").alias("fulfillment_order_id"), month_of("created_at").alias("order_month"), "organization_id", utc_instant("created_at").alias("created_at")
    )
    items = src.order_items.where(still_on_order()).dropDuplicates(["id"]).select("id", "fulfillment_order_id")
    sent = live_strict(src.shipments).where(F.col("shipped_at").isNotNull()).select(F.col("id").alias("logistics_shipment_id"), utc_instant("shipped_at").alias("at"))
    shipped = live_strict(src.shipment_items).join(sent, "logistics_shipment_id").groupBy(F.col("external_id").alias("id")).agg(F.min("at").alias("at"))
    done = items.join(shipped, "id", "left").groupBy("fulfillment_order_id").agg((F.count("at") == F.count("*")).alias("complete"), F.max("at").alias("at"))
    hours = (F.unix_micros("at") - F.unix_micros("created_at")) / MICROS_PER_HOUR
    timed = done.join(orders, "fulfillment_order_id").select("order_month", "organization_id", F.when(F.col("complete"), hours).alias("hours"))

    group = ["order_month", "organization_id"]
    counts = timed.groupBy(*group).agg(F.count("*").alias("orders"), F.count("hours").alias("complete_orders"))
    return counts.join(exact_quantiles(timed, group, "hours", {"median_hours": 0.5, "p90_hours": 0.9}), group, "left")


def carrier_scorecard(src: SourceTables) -> DataFrame:
    """Per carrier and month: shipments, parcels, deliveries, exceptions and returns."""
    parcels = F.array_distinct(F.flatten(F.transform("items", lambda item: F.coalesce(item["packages"]["id"], F.array().cast("array<bigint>")))))
    rows = shipments_mart(src, None).select(
        F.col("external_carrier_shipment_carrier_id").alias("carrier_id"), month_of("shipped_at").alias("shipped_month"),
        "status_name", "is_return", F.posexplode_outer(parcels).alias("place", "parcel"),
    )
    once = F.coalesce(F.col("place"), F.lit(0)) == 0  # a shipment's first parcel stands for the shipment
    found = rows.groupBy("carrier_id", "shipped_month").agg(
        F.count_if(once).alias("shipments"),
        F.count_distinct("parcel").alias("packages"),
        F.count_if(once & (F.col("status_name") == "Delivered")).alias("delivered"),
        F.count_if(once & (F.col("status_name") == "Exception")).alias("exceptions"),
        F.count_if(once & F.col("is_return")).alias("returns"),
    )
    return found.withColumn("delivered_rate", F.col("delivered") / F.col("shipments"))


def peak_crews_by_area(src: SourceTables) -> DataFrame:
    """Per service area and delivery day: visits, their hours, and the most that were under way at once.

    Arrivals and departures are netted per instant and summed in order. Time is cut
    into days, so that visits without an area, however many, are summed by many tasks.
    """
    visits = live_strict(src.appointments).where("arrived_time is not null and end_time >= arrived_time")
    visits = with_appointment_labels(src, visits).select(
        F.struct("service_area_id", "service_area_name", "delivery_date").alias("area"),
        utc_instant("arrived_time").alias("begin"), utc_instant("end_time").alias("end"),
    )
    micros = F.unix_micros("end") - F.unix_micros("begin")
    totals = visits.groupBy("area").agg(F.count("*").alias("visits"), (F.sum(micros) / MICROS_PER_HOUR).alias("on_site_hours"))

    steps = visits.select("area", F.inline(F.array(*(F.struct(F.col(at).alias("at"), F.lit(step).alias("step")) for at, step in (("begin", 1), ("end", -1))))))
    steps = steps.groupBy("area", F.date_trunc("day", "at").alias("day"), "at").agg(F.sum("step").alias("step"))
    days = steps.groupBy("area", "day").agg(F.sum("step").alias("change"))
    earlier = days.select("area", "day", (F.sum("change").over(Window.partitionBy("area").orderBy("day")) - F.col("change")).alias("earlier"))
    within = steps.withColumn("within", F.sum("step").over(Window.partitionBy("area", "day").orderBy("at")))
    crews = within.join(earlier, ["area", "day"]).withColumn("crews", F.col("earlier") + F.col("within"))
    # The smallest of (-crews, time) is the earliest peak.
    peaks = crews.groupBy("area").agg(F.min(F.struct((-F.col("crews")).alias("less"), "at")).alias("peak"))
    return totals.join(peaks, "area").select(
        "area.*", "visits", "on_site_hours", (-F.col("peak.less")).alias("peak_crews"), F.when(F.col("peak.less") < 0, F.col("peak.at")).alias("peak_at")
    )


def order_lead_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lead_times(open_sources(spark, data_dir))


def carrier_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_scorecard(open_sources(spark, data_dir))


def peak_crews_by_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_crews_by_area(open_sources(spark, data_dir))
