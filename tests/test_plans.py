"""Physical plans: no nested-loop joins, no Python UDFs, broadcast lookups, filters at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from depotline.plans import addresses, appointments, orders, reports, shipments, tickets
from depotline.sources.tables import open_sources
from tests.support import data_root

JOBS = {
    "order_header": orders.order_header_job,
    "order_tags": orders.order_tags_job,
    "order_items_nested": orders.order_items_nested_job,
    "order_shipping_address": orders.order_shipping_address_job,
    "order_first_location": orders.order_first_location_job,
    "province_resolution": addresses.province_resolution_job,
    "appointment_labels": appointments.appointment_labels_job,
    "appointment_items": appointments.appointment_items_job,
    "item_packages": shipments.item_packages_job,
    "ticket_field_matches": tickets.ticket_field_matches_job,
    "ticket_match_candidates": tickets.ticket_match_candidates_job,
    "ticket_text_matches": tickets.ticket_text_matches_job,
    "liveness_counts": reports.liveness_counts_job,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_and_no_nested_loop(spark, name):
    plan = plan_text(JOBS[name](spark, f"{data_root()}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_ticket_matching_aggregates_keys_before_the_shuffle(spark):
    plan = plan_text(tickets.ticket_field_matches_job(spark, f"{data_root()}/sf0.01"))
    assert "partial_min" in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_lookups_are_broadcast_and_liveness_reaches_the_scan(spark):
    plan = plan_text(orders.order_header_job(spark, f"{data_root()}/sf0.01"))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "EqualTo(list_name,order_statuses)" in plan
    assert "IsNull(deleted_at)" in plan
    assert "Or(IsNull(_fivetran_deleted)" in plan


def test_item_positions_split_orders_into_id_ranges(spark):
    import re

    plan = plan_text(orders.order_item_positions_job(spark, f"{data_root()}/sf0.01"))
    # Rows are exchanged on (order, id range) and numbered within it, never in one window per order.
    assert re.search(r"hashpartitioning\(fulfillment_order_id#\d+L, __range#\d+L", plan)
    assert re.search(r"row_number\(\) windowspecdefinition\(fulfillment_order_id#\d+L, __range#\d+L", plan)
    assert "dense_rank" not in plan


def test_nested_items_share_one_exchange(spark):
    plan = plan_text(orders.order_items_nested_job(spark, f"{data_root()}/sf0.01"))
    # Copies, numbering and nesting per order all run on one hash exchange of the item rows.
    assert plan.count("hashpartitioning(") == 1


def test_copies_of_shipment_items_are_found_without_sorting_all_items(spark):
    src = open_sources(spark, f"{data_root()}/sf0.01")
    for built in (appointments.appointment_items(src), shipments.shipment_items_nested(src)):
        assert "SortAggregate" not in plan_text(built)


def test_appointment_labels_need_no_join_of_appointments_with_themselves(spark):
    plan = plan_text(appointments.appointment_labels_job(spark, f"{data_root()}/sf0.01"))
    assert plan.count("/appointments.parquet") == 1
    built = appointments.appointments_mart(open_sources(spark, f"{data_root()}/sf0.01"))
    # The row itself, its location name, its items and its address.
    assert plan_text(built).count("/appointments.parquet") == 4
