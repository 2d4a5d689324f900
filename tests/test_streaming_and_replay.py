"""Streams and the daily replay converge on the full build; restarts and reruns change nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from depotline.plans import maintenance
from depotline.plans.appointments_sql import APPOINTMENTS_MART_ALL_SQL
from depotline.plans.orders_sql import ORDERS_MART_ALL_SQL
from depotline.plans.shipments_sql import SHIPMENTS_MART_ALL_SQL
from depotline.plans.tickets_sql import TICKET_ORDER_MAPPING_BUILD_SQL
from depotline.session import fresh_path
from depotline.sources.sinks import read_table
from depotline.streaming import refresh as streaming
from tests.support import TABLES, data_root, diff, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def split_folder(spark):
    """The sf0.01 tables rewritten as folders, the streamed ones split into several files."""
    source = f"{data_root()}/sf0.01"
    target = fresh_path(spark, "split_tables")
    for t in TABLES:
        df = spark.read.parquet(f"{source}/{t}.parquet")
        if t in ("fulfillment_orders", "appointments", "tickets"):
            df = df.orderBy("_fivetran_synced").repartition(3)
        df.write.parquet(f"{target}/{t}.parquet")
    return source, target


def _check(spark, source, table_df, sql):
    have = spark_rows(table_df)
    want = duck_rows(duck(source), sql, table_df.columns)
    assert have == want, diff(have, want)


def test_orders_stream_in_batches_then_restart(spark, split_folder):
    source, folder = split_folder
    table = fresh_path(spark, "orders_mart")
    checkpoint = fresh_path(spark, "orders_checkpoint")
    streaming.stream_orders_table(spark, folder, table, checkpoint, max_files_per_trigger=1)
    first = read_table(spark, table).select(*maintenance.ORDERS_MART_COLUMNS)
    _check(spark, source, first, ORDERS_MART_ALL_SQL)
    # A restart from the checkpoint finds nothing new and leaves the table as it is.
    streaming.stream_orders_table(spark, folder, table, checkpoint, max_files_per_trigger=1)
    again = read_table(spark, table).select(*maintenance.ORDERS_MART_COLUMNS)
    assert spark_rows(again) == spark_rows(first)


def test_orders_stream_replayed_from_scratch_checkpoint_is_idempotent(spark, split_folder):
    source, folder = split_folder
    table = fresh_path(spark, "orders_mart")
    streaming.stream_orders_table(spark, folder, table, fresh_path(spark, "ck"), max_files_per_trigger=2)
    # Every batch applied a second time (a lost checkpoint) gives the same table.
    streaming.stream_orders_table(spark, folder, table, fresh_path(spark, "ck"), max_files_per_trigger=1)
    _check(spark, source, read_table(spark, table).select(*maintenance.ORDERS_MART_COLUMNS), ORDERS_MART_ALL_SQL)


def test_appointments_stream_in_batches(spark, split_folder):
    source, folder = split_folder
    table = fresh_path(spark, "appointments_mart")
    streaming.stream_appointments_table(spark, folder, table, fresh_path(spark, "ck"), max_files_per_trigger=1)
    _check(spark, source, read_table(spark, table).select(*maintenance.APPOINTMENTS_MART_COLUMNS), APPOINTMENTS_MART_ALL_SQL)


def test_ticket_stream_in_batches(spark, split_folder):
    source, folder = split_folder
    table = fresh_path(spark, "ticket_order_mapping")
    streaming.stream_ticket_mapping(spark, folder, table, fresh_path(spark, "ck"), max_files_per_trigger=1)
    _check(spark, source, read_table(spark, table).select("ticket_id", "fulfillment_orders_id"), TICKET_ORDER_MAPPING_BUILD_SQL)


def test_refresh_rerun_changes_nothing(spark):
    folder = f"{data_root()}/sf0.01"
    table = fresh_path(spark, "orders_mart")
    created = maintenance.refresh_orders_table(spark, folder, table, dt.date(2025, 1, 1))
    assert created.created
    rerun = maintenance.refresh_orders_table(spark, folder, table, dt.date(2025, 1, 1))
    assert rerun.rewritten_partitions == [] and rerun.emptied_partitions == []
    _check(spark, folder, read_table(spark, table).select(*maintenance.ORDERS_MART_COLUMNS), ORDERS_MART_ALL_SQL)


def test_daily_replay_over_a_short_span_equals_build(spark):
    folder = f"{data_root()}/sf0.001"
    path = fresh_path(spark, "orders_mart")
    maintenance.replay_orders_refresh(spark, folder, path, dt.date(2024, 12, 30), dt.date(2025, 1, 1))
    _check(spark, folder, read_table(spark, path).select(*maintenance.ORDERS_MART_COLUMNS), ORDERS_MART_ALL_SQL)


def test_orders_stream_resumes_with_newly_arrived_files(spark):
    """A stopped stream picks up files that arrive later, from its checkpoint."""
    source = f"{data_root()}/sf0.01"
    folder = fresh_path(spark, "arriving_tables")
    for t in TABLES:
        if t != "fulfillment_orders":
            spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    orders = spark.read.parquet(f"{source}/fulfillment_orders.parquet")
    # Arrival order follows replication time: older rows first, the rest in a later file.
    cut = orders.selectExpr("percentile_approx(_fivetran_synced, 0.7)").collect()[0][0]
    orders.where(orders["_fivetran_synced"] <= cut).write.parquet(f"{folder}/fulfillment_orders.parquet")
    table = fresh_path(spark, "orders_mart")
    checkpoint = fresh_path(spark, "orders_checkpoint")
    streaming.stream_orders_table(spark, folder, table, checkpoint)
    first = read_table(spark, table).count()
    orders.where(orders["_fivetran_synced"] > cut).write.mode("append").parquet(f"{folder}/fulfillment_orders.parquet")
    streaming.stream_orders_table(spark, folder, table, checkpoint)
    final = read_table(spark, table).select(*maintenance.ORDERS_MART_COLUMNS)
    assert final.count() > first
    _check(spark, source, final, ORDERS_MART_ALL_SQL)


def test_continuous_ticket_stream_can_be_drained_and_stopped(spark, split_folder):
    source, folder = split_folder
    table = fresh_path(spark, "ticket_order_mapping")
    query = streaming.stream_ticket_mapping(spark, folder, table, fresh_path(spark, "ck"), available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _check(spark, source, read_table(spark, table).select("ticket_id", "fulfillment_orders_id"), TICKET_ORDER_MAPPING_BUILD_SQL)


@pytest.mark.parametrize(
    ("late", "stream", "columns", "sql"),
    [
        ("fulfillment_order_items", streaming.stream_orders_with_parts, maintenance.ORDERS_MART_COLUMNS, ORDERS_MART_ALL_SQL),
        ("carrier_shipments", streaming.stream_shipments_table, maintenance.SHIPMENTS_MART_COLUMNS, SHIPMENTS_MART_ALL_SQL),
    ],
)
def test_parts_that_arrive_alone_update_their_parents(spark, late, stream, columns, sql):
    source = f"{data_root()}/sf0.01"
    folder = fresh_path(spark, "arriving_parts")
    for t in TABLES:
        rows = spark.read.parquet(f"{source}/{t}.parquet")
        (rows.where("id % 3 != 0") if t == late else rows).write.parquet(f"{folder}/{t}.parquet")
    table, checkpoint = fresh_path(spark, "mart"), fresh_path(spark, "ck")
    stream(spark, folder, table, checkpoint)
    first = spark_rows(read_table(spark, table).select(*columns))
    spark.read.parquet(f"{source}/{late}.parquet").where("id % 3 = 0").write.mode("append").parquet(f"{folder}/{late}.parquet")
    stream(spark, folder, table, checkpoint)
    final = read_table(spark, table).select(*columns)
    assert spark_rows(final) != first
    _check(spark, source, final, sql)
