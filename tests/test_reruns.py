"""Second runs, late rows and odd values."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import good_row, make_shipments
from freightflow.functions.numeric import money_mean_half_up
from freightflow.functions.parse import parse_date, parse_int
from freightflow.functions.times import wall_time
from freightflow.plans import monitor, queries
from freightflow.plans.forecasting import landed_state
from freightflow.plans.ingest import ingest_by_load_day
from freightflow.sources.tables import read_table
from freightflow.streaming.common import landed_stream
from freightflow.streaming.drift import StreamingDriftMonitor
from freightflow.streaming.ingest import StreamingIngest

DAY = dt.datetime(2024, 1, 3, 6)


def test_rows_of_a_day_that_land_after_a_restart_count(spark, tmp_path):
    root, work = str(tmp_path / "landed"), str(tmp_path / "work")
    ids = iter(range(100))

    def land(n):
        rows = [good_row(shipment_id=f"S{next(ids)}", loaded_at=DAY) for _ in range(n)]
        make_shipments(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/shipments_raw.parquet")

    for arrived, total in ((2, 2), (3, 5)):
        land(arrived)
        stream = landed_stream(spark, root, "shipments_raw")
        gate = StreamingIngest(spark, f"{work}/ingest").run(stream).collect()
        assert [r.total_rows for r in gate] == [total]
        assert spark.read.parquet(f"{work}/ingest/staged/shipments").count() == total
        drift = StreamingDriftMonitor(spark, f"{work}/drift", stream.columns)
        drift.run(stream)
        assert [r.row_count for r in spark.read.parquet(drift.history).collect()] == [total]


def test_a_rerun_replaces_a_day_in_both_outputs(spark, tmp_path):
    staged, rejected, gate = (str(tmp_path / n) for n in ("staged", "rejected", "gate"))
    good, bad = good_row(shipment_id="A"), good_row(shipment_id="B", quantity="none")
    for rows, counts in (([good, bad], (1, 1)), ([good], (1, 0)), ([bad], (0, 1))):
        ingest_by_load_day(make_shipments(spark, rows), staged, rejected, gate)
        assert (spark.read.parquet(staged).count(), spark.read.parquet(rejected).count()) == counts


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_stamps_do_not_depend_on_the_clients_zone(spark, tmp_path, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        path = str(tmp_path / "history")
        batch = make_shipments(spark, [good_row()])
        monitor.append_profile(batch, path, 1, "feed", DAY)
        assert spark.read.parquet(path).select(F.col("run_ts").cast("string")).first()[0] == "2024-01-03 06:00:00"
        assert spark.range(1).select(wall_time(None)).first()[0] is None
    finally:
        monkeypatch.undo()
        time.tzset()


def test_huge_costs_have_a_mean(spark):
    for cost in (1e30, 1e300):
        costs = spark.createDataFrame([(cost,), (cost,)], "cost double")
        assert costs.agg(money_mean_half_up(F.col("cost"))).first()[0] == pytest.approx(cost)


def test_text_with_a_final_line_break_is_not_a_value(spark):
    row = spark.createDataFrame([("12\n", "2024-01-01\n")], "n string, d string").select(parse_int("n"), parse_date("d")).first()
    assert tuple(row) == (None, None)


def test_new_files_change_the_state_that_a_model_is_kept_for(spark, data_dir, tmp_path):
    root = str(tmp_path)
    for name in ("shipments_raw", "inventory_snapshots"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(5).write.parquet(f"{root}/{name}.parquet")
    before = landed_state(spark, root)
    assert landed_state(spark, root) == before
    make_shipments(spark, [good_row()]).write.mode("append").parquet(f"{root}/shipments_raw.parquet")
    assert landed_state(spark, root) != before


def test_metric_queries_write_no_files(spark, data_dir):
    from freightflow.session import shared_dir

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(shared_dir(spark)) for f in names}

    before = files()
    for name in ("carrier_scorecard", "carrier_performance", "delay_rate_by_carrier", "headline_metrics", "approx_lead_time_percentiles"):
        getattr(queries, name)(spark, f"{data_dir}/sf0.001").collect()
    stock = queries.stockout_rate_pct(spark, f"{data_dir}/sf0.001")
    assert not any("shipments_raw" in f for f in stock.inputFiles())
    assert files() == before


def test_jobs_go_on_in_a_folder_given_again(spark, data_dir, tmp_path):
    root, work = f"{data_dir}/sf0.001", str(tmp_path / "work")
    stored = read_table(spark, root, "quality_history")
    for _ in range(2):
        queries.append_profile(spark, root, f"{work}/profiles")
    history = spark.read.parquet(f"{work}/profiles/quality_history")
    assert history.count() == stored.count() + 2
    assert history.agg(F.max("run_id")).first()[0] == stored.agg(F.max("run_id")).first()[0] + 2
    first, again = (sorted(queries.streaming_hourly_scan_counts(spark, root, f"{work}/scans").collect(), key=str) for _ in range(2))
    assert first == again and first
