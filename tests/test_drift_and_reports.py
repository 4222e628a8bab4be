"""Profile comparison rules, perturbations and the report log."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import good_row, make_shipments
from freightflow.operators import drift, perturb, reports

HISTORY = ("run_id bigint, feed string, run_ts timestamp_ntz, row_count bigint, "
           "null_rates map<string,double>, distinct_statuses array<string>, columns array<string>")
COLS = sorted(["shipment_id", "part_name", "carrier_name", "quantity", "cost", "shipment_date",
               "status", "warehouse_id", "order_date", "promised_delivery_date",
               "actual_delivery_date"])


def history(spark, runs):
    rows = []
    for i, (count, rates, statuses, cols) in enumerate(runs):
        rows.append((i, "f", dt.datetime(2024, 1, 1 + i, 6), count, rates, statuses, cols or COLS))
    return spark.createDataFrame(rows, HISTORY)


def test_row_count_rule(spark):
    h = history(spark, [(100, {}, [], None), (80, {}, [], None), (100, {}, [], None),
                        (79, {}, [], None), (0, {}, [], None), (50, {}, [], None)])
    fired = {r.run_id for r in drift.row_count_drift(h).collect()}
    # 100->80 is exactly 20% (quiet); 80->100 is +25%; 100->79 is -21%;
    # 79->0 is -100%; a previous count of 0 never fires.
    assert fired == {2, 3, 4}


def test_null_rate_rule(spark):
    h = history(spark, [(1, {"c": 0.0}, [], None), (1, {"c": 0.02}, [], None),
                        (1, {"c": 0.15}, [], None), (1, {"c": 0.0}, [], None),
                        (1, None, [], None), (1, {"c": 0.03}, [], None), (1, {"c": 0.05}, [], None)])
    fired = {r.run_id for r in drift.null_rate_drift(h).collect()}
    assert fired == {2, 5, 6}


def test_first_run_only_reports_missing_columns(spark):
    cols = [c for c in COLS if c != "carrier_name"]
    h = history(spark, [(10, {"c": 0.5}, ["x"], cols)])
    found = [(r.check_name, r.column_name) for r in drift.drift_findings_all_runs(h).collect()]
    assert found == [("missing_column", "carrier_name")]


def test_dropped_column_is_reported_not_raised(spark):
    landed = make_shipments(spark, [good_row(shipment_id=f"S{i}") for i in range(5)])
    before = drift.profile_batch(landed)
    after = drift.profile_batch(perturb.drop_column(landed))
    found = drift.drift_findings(drift.pair_profiles(after, before), ids=[]).collect()
    checks = {(r.check_name, r.column_name, r.value) for r in found}
    assert checks == {("schema", "carrier_name", "removed"), ("missing_column", "carrier_name", None)}


def test_each_perturbation_triggers_its_monitor(spark):
    rows = [good_row(shipment_id=f"id-{i:03d}", status="delivered") for i in range(300)]
    landed = make_shipments(spark, rows)
    base = drift.profile_batch(landed)
    expected = {
        "row_drop": "row_count", "null_spike": "null_rate", "new_status": "new_value",
        "drop_column": "schema", "add_column": "schema",
    }
    for name, fn in perturb.SCENARIOS.items():
        found = drift.drift_findings(drift.pair_profiles(drift.profile_batch(fn(landed)), base), ids=[])
        assert expected[name] in {r.check_name for r in found.collect()}, name


def test_key_sampling_keeps_copies_together(spark):
    rows = [good_row(shipment_id=f"id-{i % 50}") for i in range(200)] + [good_row(shipment_id=None)]
    kept = perturb.drop_rows(make_shipments(spark, rows)).groupBy("shipment_id").count().collect()
    assert all(r["count"] == 4 for r in kept if r.shipment_id is not None)
    assert any(r.shipment_id is None for r in kept)


def test_relabel_picks_the_smallest_ids(spark):
    rows = [good_row(shipment_id=i) for i in ["b", "a", "a", "c", None]]
    out = perturb.relabel_rows(make_shipments(spark, rows), count=2).collect()
    relabelled = sorted(r.shipment_id for r in out if r.status == "returned")
    assert relabelled == ["a", "a", "b"]


LOG = "run_ts timestamp_ntz, report_type string, content string"


def test_latest_report_ties_are_stable(spark):
    t = dt.datetime(2024, 5, 1, 6)
    log = spark.createDataFrame(
        [(t, "q", "zeta"), (t, "q", "alpha"), (t, "q", None), (t - dt.timedelta(days=1), "q", "a"),
         (t, "m", None)], LOG
    )
    got = {r.report_type: r.content for r in reports.latest_reports(log).collect()}
    assert got == {"q": "alpha", "m": None}


def test_report_history_ranks_newest_first(spark):
    log = spark.createDataFrame(
        [(dt.datetime(2024, 1, d, 6), "quality_review", f"r{d}") for d in range(1, 15)]
        + [(dt.datetime(2024, 1, 14, 6), "quality_review", "r14")], LOG
    )
    got = reports.report_history(log, limit=3).collect()
    assert [(r.history_rank, r.content) for r in got] == [(1, "r14"), (2, "r14"), (3, "r13")]


def test_append_creates_then_appends(spark, tmp_path):
    target = str(tmp_path / "log")
    batch = spark.createDataFrame([("a", "x"), ("a", "x")], "report_type string, content string")
    assert reports.append_reports(batch, target, dt.datetime(2024, 1, 1)).count() == 2
    assert reports.append_reports(batch, target, dt.datetime(2024, 1, 2)).count() == 4
    assert reports.append_reports(batch, target, dt.datetime(2024, 1, 2)).where(
        F.col("run_ts") == dt.datetime(2024, 1, 1)).count() == 2
