"""The table of current shipments is the same however its days are merged, and the
daily summaries answer for any period. All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from compare import duckdb_views, multiset
from conftest import good_row, make_shipments
from freightflow.plans.current import CurrentShipments, merge_versions, overdue
from freightflow.plans.periods import ShipmentSummaries
from freightflow.plans.queries_sql import DISTINCT_SHIPMENTS_SQL
from freightflow.sources.io import overwrite_parquet
from freightflow.sources.tables import read_table


def landed_on(day, **over):
    return good_row(loaded_at=dt.datetime(2024, 1, day, 6), **over)


@pytest.fixture(scope="module")
def days():
    """Rows per load day: corrections, rejected corrections and ids repeated in a day."""
    draw = random.Random(7)
    out = {}
    for day in range(1, 7):
        out[day] = [
            landed_on(day, shipment_id=f"S{draw.randrange(25)}", status=draw.choice(["delivered", "in_transit", None, "lost"]), quantity=str(day), carrier_name=draw.choice(["A", None]))
            for _ in range(14)
        ]
    return out


def expected(days):
    """{id: (quantity, first day, last day)} of the valid versions."""
    found = {}
    for day in sorted(days):
        ids = [r["shipment_id"] for r in days[day]]
        for r in days[day]:
            if ids.count(r["shipment_id"]) == 1 and r["status"] != "lost":
                first = found.get(r["shipment_id"], (0, day))[1]
                found[r["shipment_id"]] = (day, first, day)
    return found


def merged(table):
    return {r.shipment_id: (r.quantity, r.first_load_date.day, r.last_load_date.day) for r in table.collect()}


def test_order_split_and_repetition_of_days_change_nothing(spark, days, tmp_path):
    land = lambda *which: make_shipments(spark, [r for d in which for r in days[d]])
    orders = [[(1, 2, 3, 4, 5, 6)], [(6,), (3, 1), (1, 3), (5, 4, 2), (2,)], [(1, 2), (1, 2, 3), (1, 2, 3, 4, 5, 6)]]
    for k, runs in enumerate(orders):
        current = CurrentShipments(spark, str(tmp_path / f"w{k}"), full_every=3)
        for run in runs:
            table = current.merge(land(*run))
        assert merged(table) == expected(days)


def test_day_that_gains_rows_counts_as_if_whole_from_the_start(spark, days, tmp_path):
    late = {d: rows + [dict(r) for r in rows[:4]] for d, rows in days.items() if d in (2, 6)}
    assert set(expected(days)) - set(expected(days | late)) or expected(days) != expected(days | late)
    current = CurrentShipments(spark, str(tmp_path))
    current.merge(make_shipments(spark, [r for rows in days.values() for r in rows]))
    table = current.merge(make_shipments(spark, [r for rows in (days | late).values() for r in rows]))
    assert merged(table) == expected(days | late)


def test_run_that_died_is_done_again(spark, days, tmp_path):
    current = CurrentShipments(spark, str(tmp_path))
    first = make_shipments(spark, days[1])
    current.merge(first)
    # What a run leaves behind that wrote its outputs but not its log.
    for name in ("shipments", "versions"):
        overwrite_parquet(spark.read.parquet(f"{tmp_path}/{name}/run=1"), f"{tmp_path}/{name}/run=2")
    assert merged(current.table()) == expected({1: days[1]})
    table = current.merge(make_shipments(spark, days[1] + days[2]))
    assert merged(table) == expected({1: days[1], 2: days[2]})


def test_only_changed_days_are_merged(spark, days, tmp_path):
    current = CurrentShipments(spark, str(tmp_path))
    current.merge(make_shipments(spark, days[1]))
    current.merge(make_shipments(spark, days[1]))
    assert current.runs.last_run() == 1
    current.merge(make_shipments(spark, days[1] + days[3]))
    assert [r.load_date.day for r in spark.read.parquet(f"{tmp_path}/versions/run=2").select("load_date").distinct().collect()] == [3]
    assert current.merge(make_shipments(spark, [])).count() == len(expected({1: days[1], 3: days[3]}))


def test_overdue_counts_from_the_correction(spark, tmp_path):
    rows = [
        landed_on(2, shipment_id="late", status="in_transit"),
        landed_on(2, shipment_id="done", status="in_transit"), landed_on(3, shipment_id="done"),
        landed_on(2, shipment_id="none", status=None), landed_on(2, shipment_id="due", status="delayed", promised_delivery_date="2024-01-09"),
    ]
    current = CurrentShipments(spark, str(tmp_path)).merge(make_shipments(spark, rows))
    scans = spark.createDataFrame([("late", "delivered", None), ("other", "picked", None)], "shipment_id string, event_status string, event_ts timestamp_ntz")
    found = {r.shipment_id: (r.days_overdue, r.last_scan_status) for r in overdue(current, scans, "2024-01-09").collect()}
    assert found == {"late": (5, "delivered"), "none": (5, None)}


def test_no_versions_give_no_shipments(spark):
    schema = ", ".join(f"{c} string" for c in ("shipment_id", "part_name", "carrier_name", "quantity", "cost", "shipment_date", "status", "warehouse_id", "order_date", "promised_delivery_date", "actual_delivery_date"))
    assert merge_versions(spark.createDataFrame([], schema + ", first_load_date date, last_load_date date")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_shipments_of_any_period(spark, data_dir, tmp_path, folder):
    landed = read_table(spark, f"{data_dir}/{folder}", "shipments_raw")
    summaries = ShipmentSummaries(spark, str(tmp_path))
    summaries.update(landed.where("loaded_at < '2025-03-01 03:00:00'"))
    summaries.update(landed)
    summaries.update(landed)
    assert summaries.runs.last_run() == 2
    con = duckdb_views(f"{data_dir}/{folder}")
    for first, last in (("2000-01-01", "2100-01-01"), ("2025-02-27", "2025-03-02"), ("2024-05-05", "2024-05-05"), ("1999-01-01", "1999-01-02")):
        con.execute(f"CREATE OR REPLACE VIEW period AS SELECT * FROM shipments_raw WHERE CAST(loaded_at AS DATE) BETWEEN '{first}' AND '{last}'")
        exact = {(t, v): (n, ids) for t, v, n, ids in con.execute(DISTINCT_SHIPMENTS_SQL).fetchall()}
        got = {(r.group_type, r.group_value): (r.row_count, r.approx_distinct_ids) for r in summaries.distinct_shipments(first, last).collect()}
        assert got.keys() == exact.keys()
        for key, (rows, ids) in exact.items():
            assert got[key][0] == rows and abs(got[key][1] - ids) <= 0.05 * ids
    assert multiset(summaries.distinct_shipments().collect()) == multiset(summaries.distinct_shipments("2000-01-01", "2100-01-01").collect())
