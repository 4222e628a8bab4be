"""Restock alerts, the replay of past weeks and what is read off a forecast, on small
series made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightflow.operators import forecast as fc
from freightflow.operators import metrics
from freightflow.plans import queries, restock

DEMAND = "order_date date, part_name string, total_quantity bigint"
START = dt.date(2024, 1, 1)


def series(spark, parts):
    """Rows from {part: {day number: total}}."""
    return spark.createDataFrame([(START + dt.timedelta(d), p, q) for p, days in parts.items() for d, q in days.items()], DEMAND)


@pytest.fixture(scope="module")
def forecast(spark):
    rows = [(START + dt.timedelta(d), p, q) for p, q in (("b", 2.0), ("a", 2.0), ("c", 5.5), ("d", -1.0)) for d in range(7)]
    return spark.createDataFrame(rows, "order_date date, part_name string, predicted_quantity double")


def test_alerts_compare_the_week_with_the_latest_stock(spark, forecast):
    day, before = dt.date(2024, 2, 1), dt.date(2024, 1, 31)
    rows = [
        (day, "a", "W1", 10, 1.0), (day, "a", "W1", 10, 1.0), (day, "a", "W2", 4, 1.0), (day, "a", "W3", None, 1.0), (before, "a", "W1", 99, 1.0),
        (day, "b", "W1", 13, 1.0), (day, "c", "W1", None, 1.0), (before, "d", "W1", 5, 1.0), (None, "d", "W1", 5, 1.0),
    ]
    stock = spark.createDataFrame(rows, "snapshot_date date, part_name string, warehouse_id string, warehouse_inventory int, inventory_cost_per_unit double")
    got = {r.part_name: (r.stock_units, r.next_7_day_total, r.runs_short) for r in restock.restock_alerts(forecast, restock.part_stock(stock)).collect()}
    assert got == {"a": (14, 14.0, False), "b": (13, 14.0, True), "c": (None, 38.5, None), "d": (None, -7.0, None)}


def test_run_reports_both_errors_and_covers_every_part(spark, tmp_path):
    parts = {f"p{k}": {d: 50 * k + 40 * (d % 2) for d in range(60)} for k in range(5)} | {"new": {58: 7}}
    stock = spark.createDataFrame([(START, "new", "W", 1, 1.0)], "snapshot_date date, part_name string, warehouse_id string, warehouse_inventory int, inventory_cost_per_unit double")
    got = restock.restock_run(series(spark, parts), stock, str(tmp_path))
    assert {r.part_name for r in got.collect()} == set(parts)
    errors = {r.predictor: r for r in spark.read.parquet(f"{tmp_path}/holdout").collect()}
    assert errors["model"].test_rows == errors["lag_1"].test_rows == 35 and errors["model"].mae <= errors["lag_1"].mae == 40


def test_run_without_a_known_history(spark, tmp_path):
    stock = spark.createDataFrame([], "snapshot_date date, part_name string, warehouse_id string, warehouse_inventory int, inventory_cost_per_unit double")
    got = restock.restock_run(series(spark, {"a": {0: 3}, "b": {1: 4}}), stock, str(tmp_path / "a")).collect()
    assert sorted((r.part_name, r.next_7_day_total, r.runs_short) for r in got) == [("a", 21.0, None), ("b", 28.0, None)]
    assert restock.restock_run(series(spark, {}), stock, str(tmp_path / "b")).count() == 0


def test_replay_feeds_predictions_back_and_skips_new_parts(spark):
    parts = {"a": {d: d + 1 for d in range(10)} | {12: 100, 15: 200, 17: 5}, "short": {8: 4, 11: 6}, "new": {12: 5}, "idle": {3: 1}}
    predict = lambda rows: rows.withColumn("prediction", F.col("lag_1") + F.col("lag_7") / 10 + F.col("rolling_mean_7") / 100 + F.col("day_of_month") / 1000)
    got = sorted(tuple(r) for r in restock.replay_week(series(spark, parts), predict, START + dt.timedelta(9)).collect())
    expected = []
    for part in ("a", "short"):
        past = [q for d, q in sorted(parts[part].items()) if d <= 9]
        last = past[-1]
        for step, (day, total) in enumerate([(d, q) for d, q in sorted(parts[part].items()) if 9 < d <= 16], 1):
            window = past[-7:]
            past.append(past[-1] + window[0] / 10 + sum(window) / len(window) / 100 + (START + dt.timedelta(day)).day / 1000)
            expected.append((START + dt.timedelta(9), step, total, pytest.approx(past[-1]), last))
    assert got == sorted(expected, key=lambda r: (r[1], r[2]))


def test_backtest_counts_every_row_of_the_weeks(spark, tmp_path):
    parts = {f"p{k}": {d: 50 * k + 40 * (d % 2) for d in range(0, 60, k + 1)} for k in range(4)}
    got = restock.backtest(series(spark, parts), str(tmp_path), weeks=2, settings=dict(fc.GBT_SETTINGS, maxIter=3)).collect()
    last = max(d for days in parts.values() for d in days)
    for week in (1, 2):
        cutoff = last - 7 * week
        sizes = [sum(cutoff < d <= cutoff + 7 for d in days) for days in parts.values()]
        found = {r.step: r.test_rows for r in got if r.cutoff_date == START + dt.timedelta(cutoff)}
        assert found == {s: sum(n >= s for n in sizes) for s in range(1, max(sizes) + 1)}


def test_totals_and_top_parts_of_a_forecast(forecast):
    totals = [tuple(r) for r in metrics.forecast_totals(forecast).collect()]
    assert totals == [("c", 38.5), ("a", 14.0), ("b", 14.0), ("d", -7.0)]
    assert [tuple(r) for r in metrics.top_forecast_parts(forecast).collect()] == totals
    assert [r[0] for r in metrics.top_forecast_parts(forecast, 2).collect()] == ["c", "a"]


def test_written_forecast_replaces_the_one_before(spark, forecast, tmp_path, monkeypatch):
    for part in (forecast, forecast.where("part_name = 'c'")):
        monkeypatch.setattr(queries, "recursive_forecast", lambda *_: part)
        written = queries.write_demand_forecast(spark, "unused", str(tmp_path))
        assert sorted(written.collect()) == sorted(part.collect())
