"""The stored orders table is clustered by id within each month partition."""

from __future__ import annotations

from depotline.plans import maintenance
from depotline.plans.orders_sql import ORDERS_MART_ALL_SQL
from tests.support import data_root, duck


def test_files_of_a_month_cover_disjoint_id_ranges(spark):
    folder = f"{data_root()}/sf0.01"
    files = maintenance.mart_clustered_write(spark, folder).collect()
    by_month: dict[str, list[tuple[int, int]]] = {}
    for f in files:
        assert f.min_id <= f.max_id
        by_month.setdefault(f.month, []).append((f.min_id, f.max_id))
    for ranges in by_month.values():
        ranges.sort()
        for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
            assert hi < lo
    # Every live order is stored once, in the month of its creation.
    want = duck(folder).sql(f"SELECT count(*) FROM ({ORDERS_MART_ALL_SQL})").fetchall()[0][0]
    assert sum(f.rows for f in files) == want
    months = duck(folder).sql(f"SELECT DISTINCT strftime(created_at, '%Y-%m') FROM ({ORDERS_MART_ALL_SQL})").fetchall()
    assert set(by_month) == {m[0] for m in months}


def test_orders_table_can_read_partner_locations_from_the_stored_appointments_table(spark):
    from depotline.session import fresh_path
    from tests.support import spark_rows

    folder = f"{data_root()}/sf0.01"
    appointments_path = fresh_path(spark, "appointments_mart")
    maintenance.appointments_mart_build(spark, folder, "none", appointments_path)
    from_table = maintenance.orders_mart_build(spark, folder, "none", appointments_path=appointments_path)
    from_sources = maintenance.orders_mart_build(spark, folder, "none")
    assert spark_rows(from_table) == spark_rows(from_sources)
