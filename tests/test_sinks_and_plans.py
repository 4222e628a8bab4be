"""Sinks round-trip and reruns replace; jobs keep their laws; plans stay in
the JVM."""

import pytest
from pyspark.sql import functions as F

from compare import multiset
from conftest import good_row, make_shipments
from freightflow.operators import validate
from freightflow.operators.checks import CheckSuiteFailed
from freightflow.plans import marts, monitor, queries
from freightflow.sources.io import full_refresh_load, overwrite_parquet, write_quarantine
from freightflow.sources.tables import read_table


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


def test_conform_matches_names_ignoring_case_and_fills_missing(spark):
    df = spark.createDataFrame([("A", "7", "x")], "SHIPMENT_ID string, Quantity string, extra string")
    out = validate.conform_by_name(df, validate.SHIPMENT_SCHEMA)
    assert out.columns == [c for c, _ in validate.SHIPMENT_SCHEMA]
    r = out.first()
    assert (r.shipment_id, r.quantity, r.cost) == ("A", 7, None)


def test_full_refresh_load_replaces_and_restores(spark, tmp_path):
    target = str(tmp_path / "shipments")
    src = make_shipments(spark, [good_row(shipment_id=f"S{i}") for i in range(5)])
    assert full_refresh_load(src, target, validate.SHIPMENT_SCHEMA) == 5
    first = rows(spark.read.parquet(target))
    assert full_refresh_load(src, target, validate.SHIPMENT_SCHEMA) == 5
    # damage the table, then restore it from the same source
    overwrite_parquet(spark.read.parquet(target).limit(1), target + "_tmp")
    overwrite_parquet(spark.read.parquet(target + "_tmp"), target)
    assert full_refresh_load(src, target, validate.SHIPMENT_SCHEMA) == 5
    assert rows(spark.read.parquet(target)) == first


def test_quarantine_rerun_replaces_its_day(spark, tmp_path):
    rejects = make_shipments(spark, [good_row(shipment_id="X", quantity="bad")])
    path = str(tmp_path / "quarantine")
    write_quarantine(rejects, path, "2024-01-03")
    write_quarantine(rejects, path, "2024-01-03")
    write_quarantine(rejects, path, "2024-01-04")
    got = spark.read.parquet(path)
    assert got.count() == 2
    assert {str(r.run_date) for r in got.select("run_date").collect()} == {"2024-01-03", "2024-01-04"}


def test_star_build_laws_and_rerun(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    raw = str(tmp_path / "raw")
    loaded = {r.table_name: r.row_count for r in marts.load_raw_tables(spark, root, raw).collect()}
    counts, suite = marts.build_star_schema(spark, raw, str(tmp_path / "marts"))
    c = {r.model: r.row_count for r in counts.collect()}
    assert c["fact_shipments"] == c["stg_shipments"] == loaded["shipments"]
    assert c["fact_inventory_snapshot"] == c["stg_inventory_snapshots"] == loaded["inventory_snapshots"]
    assert c["fact_shipment_status_history"] == loaded["shipment_status_history"]
    assert c["dim_date"] == 1826
    assert suite.count() == 35
    failing = suite.where(~F.col("passed")).count()
    again, _ = marts.build_star_schema(spark, raw, str(tmp_path / "marts"))
    assert rows(again) == rows(counts)
    if failing:
        with pytest.raises(CheckSuiteFailed):
            marts.build_star_schema(spark, raw, str(tmp_path / "marts2"), stop_on_failure=True)


def test_drift_monitor_reads_previous_before_storing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    history = str(tmp_path / "history")
    overwrite_parquet(read_table(spark, root, "quality_history"), history)
    before = spark.read.parquet(history).count()
    landed = read_table(spark, root, "shipments_raw")
    stamp = F.lit("2030-01-01 06:00:00").cast("timestamp_ntz")
    found = monitor.drift_monitor_run(spark, monitor.latest_load_day(landed), history,
                                      str(tmp_path / "findings"), monitor.DEFAULT_FEED, 10**6, stamp)
    found.collect()
    after = spark.read.parquet(history)
    assert after.count() == before + 1
    # a second run compares with the profile just stored: identical, so quiet
    again = monitor.drift_monitor_run(spark, monitor.latest_load_day(landed), history,
                                      str(tmp_path / "findings2"), monitor.DEFAULT_FEED, 10**6 + 1,
                                      F.lit("2030-01-02 06:00:00").cast("timestamp_ntz"))
    assert [r.check_name for r in again.collect()] == []


def test_append_profile_creates_history_when_absent(spark, data_dir, tmp_path):
    landed = read_table(spark, f"{data_dir}/sf0.001", "shipments_raw")
    path = str(tmp_path / "new_history")
    out = monitor.append_profile(landed, path, 1, "feed-a", F.lit("2024-01-01 06:00:00"))
    assert out.count() == 1
    out = monitor.append_profile(landed, path, 2, "feed-a", F.lit("2024-01-02 06:00:00"))
    assert sorted(r.run_id for r in out.collect()) == [1, 2]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", ["validate_shipments", "fact_shipments", "carrier_scorecard",
                                  "headline_metrics", "status_transition_avg_hours",
                                  "drift_findings_by_load_day", "lag_features", "check_suite"])
def test_plans_have_no_python_evaluation(spark, data_dir, name):
    df = getattr(queries, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_drift_findings_read_shipments_once(spark, data_dir):
    df = queries.drift_findings_by_load_day(spark, f"{data_dir}/sf0.001")
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


@pytest.mark.parametrize("name", ["validate_shipments", "carrier_scorecard", "lag_features",
                                  "status_transition_avg_hours", "milestone_transition_hours",
                                  "check_suite", "latest_reports"])
def test_fact_plans_have_no_unpartitioned_window(spark, data_dir, name):
    df = getattr(queries, name)(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not unpartitioned_windows(plan), plan


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed with two bracket groups (expressions, order)
    instead of three (expressions, partition keys, order)."""
    found = []
    for line in plan.split("\n"):
        at = line.find("Window [")
        if at < 0:
            continue
        groups, depth = 0, 0
        for ch in line[at + len("Window "):]:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups += 1
        if groups == 2:
            found.append(line)
    return found


def test_window_check_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window

    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn(
        "r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id"))
    )
    for df in (bad, good):
        df.collect()
    assert unpartitioned_windows(bad._jdf.queryExecution().executedPlan().toString())
    assert not unpartitioned_windows(good._jdf.queryExecution().executedPlan().toString())
