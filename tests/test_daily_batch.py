"""The daily chain stops on a failed gate, and runs every step on clean data."""

import datetime as dt
import os

import pytest

from conftest import good_row, make_shipments
from freightflow.plans import ingest, marts
from freightflow.plans.batch import STEPS, run_daily_batch


def statuses(log):
    rows = {r.step: r.status for r in log.collect()}
    return [rows[s] for s in STEPS]


def test_chain_stops_on_the_gate(spark, data_dir, tmp_path):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    log = run_daily_batch(spark, odd, str(tmp_path / "run"))
    assert statuses(log) == ["failed"] + ["skipped"] * (len(STEPS) - 1)


def _clean_tables(spark, root):
    """Small landed tables that satisfy every declared check (made up for the test)."""
    rows, events, stock = [], [], []
    start = dt.date(2024, 1, 1)
    stages = ["created", "picked", "packed", "shipped", "out_for_delivery", "delivered"]
    for i in range(120):
        day = start + dt.timedelta(days=i % 40)
        part = f"Part {i % 3}"
        sid = f"S{i:04d}"
        rows.append(good_row(
            shipment_id=sid, part_name=part, carrier_name=f"Carrier {i % 2}",
            quantity=str(5 + i % 7), order_date=day.isoformat(), shipment_date=day.isoformat(),
            promised_delivery_date=(day + dt.timedelta(days=3)).isoformat(),
            actual_delivery_date=(day + dt.timedelta(days=2 + i % 3)).isoformat(),
            loaded_at=dt.datetime(2024, 3, 1, 5, 0) + dt.timedelta(hours=i % 30),
        ))
        for k, st in enumerate(stages):
            ts = dt.datetime.combine(day, dt.time(8)) + dt.timedelta(hours=7 * k)
            events.append((sid, st, ts.isoformat(), k, ts + dt.timedelta(minutes=5)))
        stock.append((day.isoformat(), part, "DC-0001", i % 4, 2.5))
    make_shipments(spark, rows).write.parquet(f"{root}/shipments_raw.parquet")
    spark.createDataFrame(events, "shipment_id string, event_status string, event_ts string, "
                          "event_sequence int, received_at timestamp_ntz"
                          ).write.parquet(f"{root}/shipment_events.parquet")
    spark.createDataFrame(stock, "snapshot_date string, part_name string, warehouse_id string, "
                          "warehouse_inventory int, inventory_cost_per_unit double"
                          ).write.parquet(f"{root}/inventory_snapshots.parquet")
    spark.createDataFrame([(1, "Part 0", "Family", 2.5)],
                          "part_id bigint, part_name string, part_family string, unit_cost double"
                          ).write.parquet(f"{root}/part_catalog.parquet")
    spark.createDataFrame([], "run_id bigint, feed string, run_ts timestamp_ntz, row_count bigint, "
                          "null_rates map<string,double>, distinct_statuses array<string>, "
                          "columns array<string>").write.parquet(f"{root}/quality_history.parquet")
    spark.createDataFrame([(dt.datetime(2024, 2, 1, 6), "quality_review", "steady")],
                          "run_ts timestamp_ntz, report_type string, content string"
                          ).write.parquet(f"{root}/report_log.parquet")


def test_chain_runs_every_step_on_clean_tables(spark, tmp_path):
    root = str(tmp_path / "landed")
    _clean_tables(spark, root)
    work = str(tmp_path / "run")
    log = run_daily_batch(spark, root, work)
    assert statuses(log) == ["passed"] * len(STEPS)
    forecast = spark.read.parquet(f"{work}/demand_forecast")
    assert forecast.count() == 3 * 7
    assert spark.read.parquet(f"{work}/report_log").count() == 3
    assert spark.read.parquet(f"{work}/quality_history").count() == 1


def test_chain_validates_the_landed_shipments_once(spark, tmp_path, monkeypatch):
    root, work, validated = str(tmp_path / "landed"), str(tmp_path / "run"), []
    _clean_tables(spark, root)

    def counted(module, name):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args: validated.append(name) or real(*args))

    counted(ingest, "annotate_shipments")
    counted(marts, "valid_from_landed")
    # A null carrier ends the chain at the checks, after the load; the row is made up.
    extra = good_row(shipment_id="S9999", carrier_name=None)
    make_shipments(spark, [extra]).write.mode("append").parquet(f"{root}/shipments_raw.parquet")
    assert statuses(run_daily_batch(spark, root, work))[:4] == ["passed"] * 3 + ["failed"]
    assert validated == ["annotate_shipments"]
    assert spark.read.parquet(f"{work}/raw/shipments").count() == 121
