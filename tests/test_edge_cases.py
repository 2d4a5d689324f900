"""Edge cases on small rows built here, including NULLs, padding and repeated keys.

Every row, e-mail address, ticket text and order number in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotline.functions.measures import item_measure_in, item_weights, package_measure_in
from depotline.functions.text import (
    blank_to_null,
    carrier_service_label,
    normalize_email,
    split_part,
    strip_ws,
    text_after_marker,
    title_case,
)
from depotline.operators.liveness import live_lenient, live_strict
from depotline.operators.maintain import DuplicateKeyError, merge_upsert, refresh_stored_table
from depotline.plans import orders, tickets
from depotline.session import fresh_path
from depotline.sources.schemas import SOURCE_SCHEMAS
from depotline.sources.sinks import read_table
from depotline.sources.tables import SourceTables


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, fn, values, kind="string"):
    return [r[0] for r in one_col(spark, values, kind).select(fn(F.col("v"))).collect()]


def table(spark, name, rows):
    """A source table with its declared schema; unnamed columns are NULL."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sources(spark, **tables):
    return SourceTables(spark, "unused", {name: table(spark, name, rows) for name, rows in tables.items()})


def test_title_case(spark):
    values = ["saint-JEAN", "o'brannock", "san/marel", "", None, "a\tb", "x(y)z,w", "\u0001a b", "ÉCOLE du lac"]
    assert apply(spark, title_case, values) == [
        "Saint-Jean", "O'brannock", "San/Marel", "", None, "A\tB", "X(Y)Z,W", "\u0001a B", "École Du Lac",
    ]


def test_carrier_labels(spark):
    values = ["ups_ground", "fedex_usa_2day", "dhl_express", "  usage_x\t", None]
    assert apply(spark, carrier_service_label, values) == ["UPS Ground", "FedEx USA 2day", "Dhl Express", "USAge X", None]


def test_strip_blank_email(spark):
    assert apply(spark, strip_ws, ["  a b \t\n", None, "　"]) == ["a b", None, ""]
    assert apply(spark, blank_to_null, ["  ", " a ", "\t\n", None]) == [None, " a ", None, None]
    assert apply(spark, normalize_email, [" A@Example.com ", " ", None]) == ["a@example.com", None, None]


def test_weights_and_measures(spark):
    df = spark.createDataFrame(
        [(2.0, "KG"), (2.0, "g"), (0.0, "lb"), (2.0, "oz"), (2.0, " kg"), (None, "lb"), (3.0, "lb")], "w double, u string"
    )
    lb, kg = item_weights("w", "u")
    got = [(r[0], r[1]) for r in df.select(lb, kg).collect()]
    assert got[0] == pytest.approx((4.40924, 2.0))
    assert got[1] == pytest.approx((4409.24, 2000.0))
    assert got[2:6] == [(None, None)] * 4
    assert got[6] == pytest.approx((3.0, 3.0 / 2.20462))
    m = spark.createDataFrame([(0.0, "in"), (5.0, " IN "), (5.0, "IN")], "v double, u string")
    assert [r[0] for r in m.select(item_measure_in("v", "u", "in")).collect()] == [None, None, 5.0]
    assert [r[0] for r in m.select(package_measure_in("v", "u", "in")).collect()] == [0.0, 5.0, 5.0]


def test_marker_and_parts(spark):
    texts = ["Hi\nOrder ID: X\r\nBye", "Order ID: X", None, "a\nOrder ID: Y\nOrder ID: Z", "a\norder id: Q"]
    assert apply(spark, text_after_marker, texts) == ["X\r", None, None, "Y", None]
    ids = ["___9", "A___", "AB", "", None, "S___R___T"]
    assert apply(spark, lambda c: split_part(c, "___", 0), ids) == ["", "A", "AB", "", None, "S"]
    assert apply(spark, lambda c: split_part(c, "___", 1), ids) == ["9", "", None, None, None, "R"]


def test_liveness_rules(spark):
    df = spark.createDataFrame([(1, False), (2, None), (3, True)], "id long, _fivetran_deleted boolean")
    assert [r.id for r in live_strict(df).collect()] == [1]
    assert sorted(r.id for r in live_lenient(df).collect()) == [1, 2]


def test_tag_labels_order_and_placeholders(spark):
    codes = [
        {"list_name": "shipment_tags", "id": "2", "name": "A,B"},
        {"list_name": "shipment_tags", "id": "10", "name": "C"},
    ]
    base = {"created_at": dt.datetime(2024, 1, 1), "organization_id": 1, "_fivetran_deleted": False}
    src = sources(
        spark,
        fulfillment_orders=[
            {**base, "id": 1, "order_id": "R1", "shipment_tags": "[2,10,99]"},
            {**base, "id": 2, "order_id": "R2", "shipment_tags": "[]"},
            {**base, "id": 3, "order_id": "R3", "shipment_tags": None},
            {**base, "id": 4, "order_id": "R4", "shipment_tags": '["2","2"'},
            {**base, "id": 5, "order_id": "R5", "shipment_tags": '["10", 2]', "_fivetran_deleted": None},
        ],
        reference_codes=codes,
    )
    got = {r.fulfillment_order_id: r for r in orders.order_tags(src).collect()}
    assert got[1].all_shipment_tags == "null | C | A | B" and got[1].count_shipment_tags == 3
    assert [(t.id, t.name) for t in got[1].shipment_tags] == [("2", "A,B"), ("10", "C"), ("99", None)]
    for placeholder in (2, 3, 4):
        assert [(t.id, t.name) for t in got[placeholder].shipment_tags] == [(None, None)]
        assert got[placeholder].all_shipment_tags == "null" and got[placeholder].count_shipment_tags == 1
    assert got[5].all_shipment_tags == "C | A | B" and got[5].count_shipment_tags == 2


def test_ticket_matching_cases(spark):
    t0 = dt.datetime(2024, 5, 1, 12, 0)
    src = sources(
        spark,
        fulfillment_orders=[
            {"id": 1, "order_id": "R1", "external_order_id": "A___B", "created_at": t0 - dt.timedelta(days=3)},
            {"id": 2, "order_id": "R2", "external_order_id": " B ", "created_at": t0 - dt.timedelta(days=2)},
            {"id": 3, "order_id": "X", "created_at": t0 + dt.timedelta(days=9)},
            {"id": 4, "order_id": "X", "created_at": t0 - dt.timedelta(days=9)},
            {"id": 5, "order_id": "SAME", "created_at": t0},
        ],
        tickets=[
            {"id": 10, "created_at": t0, "custom_order_appointment_number": " B\t"},
            {"id": 10, "created_at": t0, "custom_order_appointment_number": " B\t"},
            {"id": 11, "created_at": t0, "custom_order_appointment_number": "SAME"},
            {"id": 12, "created_at": t0, "custom_order_appointment_number": " Na ", "description": "Hi\nOrder ID: X\nBye"},
            {"id": 13, "created_at": t0, "custom_order_appointment_number": None, "description": "Order ID: X"},
            {"id": 14, "created_at": t0, "custom_order_appointment_number": "nothing", "description": "x\nOrder ID: X"},
        ],
    )
    mapping = sorted((r.ticket_id, r.fulfillment_orders_id) for r in tickets.ticket_order_mapping(src).collect())
    # 10: earliest of the two matches; 11: the only match is not strictly older; 12: both orders numbered X;
    # 13: marker on the first line; 14: a usable reference never falls back to the text.
    assert mapping == [("10", 1), ("12", 3), ("12", 4)]
    assert sorted(r.id for r in tickets.unmapped_tickets(src).collect()) == [11, 14]


def test_partner_location_prefers_null_date(spark):
    src = sources(
        spark,
        fulfillment_orders=[{"id": 1, "order_id": "R1", "organization_id": 7, "created_at": dt.datetime(2024, 1, 1)}],
        reference_codes=[
            {"list_name": "organizations", "id": "7", "name": "IKEA"},
            {"list_name": "appointment_types", "id": "1", "name": "Inventory Pickup"},
        ],
        appointments=[
            {"id": 1, "job_type": 1, "source_type": "Fulfillment::Order", "source_id": 1, "location_id": 50,
             "logistics_time_box_id": 900, "_fivetran_deleted": False},
            {"id": 2, "job_type": 1, "source_type": "Fulfillment::Order", "source_id": 1, "location_id": 51,
             "_fivetran_deleted": False},
        ],
        addresses=[
            {"id": 50, "external_id": "1-STO", "_fivetran_deleted": False},
            {"id": 51, "external_id": "2-CDC", "_fivetran_deleted": False},
        ],
        time_boxes=[{"id": "900", "service_area_id": 1, "base_date": dt.date(2024, 1, 5), "time_box_name": "AM"}],
    )
    got = [(r.fulfillment_orders_id, r.ikea_location_name) for r in orders.order_first_location(src).collect()]
    assert got == [(1, "2-CDC")]


def test_refresh_moves_rows_between_months_and_empties_old_month(spark):
    path = fresh_path(spark, "edge_table")
    month = F.date_format("day", "yyyy-MM")
    first = spark.createDataFrame([(1, dt.date(2024, 1, 5), "a"), (2, dt.date(2024, 2, 1), "b")], "id long, day date, v string")
    refresh_stored_table(spark, path, first, ["id"], "month", month)
    moved = spark.createDataFrame([(1, dt.date(2024, 2, 9), "a2")], "id long, day date, v string")
    result = refresh_stored_table(spark, path, moved, ["id"], "month", month, unique=True)
    assert result.emptied_partitions == ["2024-01"]
    stored = read_table(spark, path)
    assert sorted((r.id, r.month, r.v) for r in stored.collect()) == [(1, "2024-02", "a2"), (2, "2024-02", "b")]
    # Running the same batch again rewrites nothing.
    again = refresh_stored_table(spark, path, moved, ["id"], "month", month, unique=True)
    assert again.rewritten_partitions == [] and again.emptied_partitions == []


def test_refresh_aligns_columns_and_purges(spark):
    path = fresh_path(spark, "edge_table")
    month = F.date_format("day", "yyyy-MM")
    old = spark.createDataFrame([(1, dt.date(2024, 1, 5), "x"), (2, dt.date(2024, 1, 6), "y")], "id long, day date, a string")
    refresh_stored_table(spark, path, old, ["id"], "month", month)
    delta = spark.createDataFrame([(3, dt.date(2024, 1, 7), 5)], "id long, day date, b int")
    dead = spark.createDataFrame([(2,)], "id long")
    result = refresh_stored_table(spark, path, delta, ["id"], "month", month, dead_keys=dead)
    assert result.schema_changed
    stored = read_table(spark, path)
    assert [c for c in stored.columns if c != "month"] == ["id", "day", "b"]
    assert sorted((r.id, r.b) for r in stored.collect()) == [(1, None), (3, 5)]


def test_repeated_key_is_rejected_before_writing(spark):
    path = fresh_path(spark, "edge_table")
    month = F.date_format("day", "yyyy-MM")
    base = spark.createDataFrame([(1, dt.date(2024, 1, 5), "x")], "id long, day date, v string")
    refresh_stored_table(spark, path, base, ["id"], "month", month)
    dup = spark.createDataFrame([(1, dt.date(2024, 1, 5), "p"), (1, dt.date(2024, 1, 5), "q")], "id long, day date, v string")
    with pytest.raises(DuplicateKeyError):
        refresh_stored_table(spark, path, dup, ["id"], "month", month, unique=True)
    assert [(r.id, r.v) for r in read_table(spark, path).collect()] == [(1, "x")]
    with pytest.raises(DuplicateKeyError):
        merge_upsert(base, dup, ["id"])


def _title_case_by_hand(text: str | None) -> str | None:
    """Per-character title-casing, written plainly for comparison."""
    if text is None:
        return None
    low = text.lower()
    out = []
    for i, ch in enumerate(low):
        if i == 0 or low[i - 1].isspace() or low[i - 1] in "-./_,():;":
            out.append(ch.upper())
        else:
            out.append(ch)
    return "".join(out)


def test_title_case_matches_a_per_character_version(spark):
    import random

    rng = random.Random(7)
    alphabet = "abcXYZé ÉØ-./_,():;'\t\n !?#1"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    texts += ["  --a", "a--b", "a- -b", "-- --", "\t\ta", "x ,y", "((a))", "o'neil-smith", None]
    got = apply(spark, title_case, texts)
    assert got == [_title_case_by_hand(t) for t in texts]


def test_positions_split_by_id_ranges_match_a_plain_count(spark):
    from depotline.operators.nesting import rank_ids_in_group

    # Made-up items: one hot order with sparse ids across many ranges, copies, and small orders.
    rows = [(1, i * 7 + (i % 3)) for i in range(300)] + [(1, 14), (1, 14), (2, 5), (2, 3), (3, 1_000_000), (4, 2**62 + 5), (4, 2**62 + 3)]
    df = spark.createDataFrame(rows, "g long, id long")
    got = {(r.g, r.id): r.position for r in rank_ids_in_group(df, "g", "id", range_bits=4).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        ids = sorted({i for gg, i in rows if gg == g})
        expected.update({(g, i): n + 1 for n, i in enumerate(ids)})
    assert got == expected
