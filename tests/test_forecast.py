"""Demand features, the roll-forward and the model round trip."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import good_row, make_shipments
from freightflow.operators import forecast as fc
from freightflow.plans import queries
from freightflow.plans.forecasting import landed_state, load_model, save_model
from freightflow.plans.models import demand_models

DEMAND = "order_date date, part_name string, total_quantity bigint"


def demand(spark, series):
    rows = [(d, p, q) for p, pts in series.items() for d, q in pts]
    return spark.createDataFrame(rows, DEMAND)


def test_lags_count_rows_not_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(8)]
    d = demand(spark, {"P": list(zip(days, range(1, 9)))})
    rows = fc.lag_features(fc.calendar_features(d)).orderBy("order_date").collect()
    assert (rows[7].lag_1, rows[7].lag_7, rows[7].rolling_mean_7) == (7, 1, 4.0)
    assert all(r.rolling_mean_7 is None for r in rows[:7])
    assert rows[0].day_of_week == 0  # 2024-01-01 is a Monday


def test_naive_roll_forward_feeds_predictions_back(spark):
    d = demand(spark, {"P": [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 4), (dt.date(2024, 1, 5), 6)]})
    out = fc.recursive_forecast(d, fc.rolling_mean_predictor).orderBy("order_date").collect()
    assert [r.predicted_quantity for r in out][:2] == [4.0, 4.0]
    assert [r.order_date for r in out] == [dt.date(2024, 1, 5) + dt.timedelta(days=s) for s in range(1, 8)]


def test_roll_forward_features_with_a_fixed_predictor(spark):
    # prediction = lag_1 + lag_7 / 10 + rolling_mean_7 / 100, checked by hand
    def predictor(rows):
        return rows.withColumn(
            "prediction", F.col("lag_1") + F.col("lag_7") / 10 + F.col("rolling_mean_7") / 100
        )

    hist = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), q) for i, q in enumerate([2, 4, 6])]
    out = fc.recursive_forecast(demand(spark, {"P": hist}), predictor).orderBy("order_date").collect()
    values = [2.0, 4.0, 6.0]
    expected = []
    for _ in range(7):
        last7 = values[-7:]
        lag7 = values[-7] if len(values) >= 7 else values[0]
        p = values[-1] + lag7 / 10 + sum(last7) / len(last7) / 100
        expected.append(p)
        values.append(p)
    assert [round(r.predicted_quantity, 9) for r in out] == [round(p, 9) for p in expected]


def test_every_part_gets_seven_rows_and_the_model_round_trips(spark, tmp_path):
    series = {}
    for k, part in enumerate(["Alpha", "Beta", "Gamma"]):
        series[part] = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 10 + k + (i % 5)) for i in range(40)]
    series["Lone"] = [(dt.date(2024, 1, 3), 5)]
    d = demand(spark, series)
    layout = fc.feature_layout(fc.part_positions(d))
    split = fc.time_split(fc.lag_features(fc.calendar_features(d)))
    model = fc.train_demand_model(split, layout, dict(fc.GBT_SETTINGS, maxIter=5))
    features = dict(layout.collect())
    assert features[0] == "day_of_week" and features[5] == "part_Alpha" and features[8] == "part_Lone"
    path = str(tmp_path / "model")
    save_model(model, path)
    again = load_model(spark, path)
    scored = fc.score_holdout(split, model.predict).orderBy("part_name", "order_date").collect()
    rescored = fc.score_holdout(split, again.predict).orderBy("part_name", "order_date").collect()
    assert scored == rescored and scored
    out = fc.recursive_forecast(d, model.predict)
    per_part = {r.part_name: r["count"] for r in out.groupBy("part_name").count().collect()}
    assert per_part == {"Alpha": 7, "Beta": 7, "Gamma": 7, "Lone": 7}


def test_part_positions_are_ranks_over_all_partitions(spark):
    names = [f"part {chr(97 + i % 26)}{i}" for i in range(300)] + ["Z", "é", ""]
    d = demand(spark, {n: [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 1)] for n in names})
    got = dict(fc.part_positions(d.repartition(7)).collect())
    assert got == {n: i for i, n in enumerate(sorted(names))}


def test_evaluation_has_no_row_for_an_empty_holdout(spark):
    empty = spark.createDataFrame([], "total_quantity bigint, prediction double")
    assert fc.evaluate_forecast(empty).count() == 0


def test_model_beats_the_previous_value_on_the_holdout(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    trained = queries._trained(spark, root)
    model = fc.evaluate_forecast(fc.score_holdout(trained.split, trained.model.predict)).first()
    naive = fc.evaluate_forecast(fc.score_holdout(trained.split, fc.lag_1_predictor)).first()
    assert model.test_rows == naive.test_rows > 0
    assert 0 <= model.mae <= model.rmse
    assert model.mae <= naive.mae


def test_part_mean_model_beats_the_previous_value_and_takes_new_parts(spark, data_dir):
    scored = queries.part_mean_demand_model(spark, f"{data_dir}/sf0.01").cache()
    model = fc.evaluate_forecast(scored).first()
    split = fc.time_split(queries.lag_features(spark, f"{data_dir}/sf0.01")).cache()
    naive = fc.evaluate_forecast(fc.score_holdout(split, fc.lag_1_predictor)).first()
    assert model.test_rows == naive.test_rows > 0 and model.mae <= naive.mae
    predict = fc.train_part_mean_model(split, dict(fc.GBT_SETTINGS, maxIter=2))
    unseen = split.limit(3).withColumn("part_name", F.lit("made up for the test"))
    assert all(r.prediction >= 0 for r in predict(unseen).collect())


def test_demand_is_stored_per_day_and_part_not_per_shipment(spark, tmp_path):
    days = [f"2024-01-0{1 + i % 4}" for i in range(40)]
    names = [None if i == 39 else f"Part {i % 2}" for i in range(40)]
    rows = [good_row(shipment_id=f"S{i}", order_date=d, part_name=p, quantity=str(i + 1)) for i, (d, p) in enumerate(zip(days, names))]
    make_shipments(spark, [*rows, good_row(shipment_id="S0"), good_row(shipment_id="bad", quantity="-1")]).write.parquet(f"{tmp_path}/shipments_raw.parquet")
    stock = "snapshot_date string, part_name string, warehouse_id string, warehouse_inventory int, inventory_cost_per_unit double"
    spark.createDataFrame([("2024-01-01", "Part 2", "DC-0001", 1, 2.5)], stock).write.parquet(f"{tmp_path}/inventory_snapshots.parquet")
    fact, parts = demand_models(spark, str(tmp_path))
    assert fact.count() == 5  # four days with one part each, and one without a name
    assert {r.part_name for r in parts.collect()} == {"Part 0", "Part 1", "Part 2", None}
    expected = {}
    for i in range(1, 39):  # both rows of the repeated id are rejected
        expected[days[i], names[i]] = expected.get((days[i], names[i]), 0) + i + 1
    assert {(str(r.order_date), r.part_name): r.total_quantity for r in fc.daily_demand(fact, parts).collect()} == expected


def test_state_of_landed_tables_is_told_without_opening_them(spark, tmp_path):
    for name in ("shipments_raw", "inventory_snapshots"):
        (tmp_path / f"{name}.parquet").mkdir()
        (tmp_path / f"{name}.parquet" / "part-0.parquet").write_text("made up for the test, not Parquet")
    first = landed_state(spark, str(tmp_path))
    assert landed_state(spark, str(tmp_path)) == first
    (tmp_path / "shipments_raw.parquet" / "part-1.parquet").write_text("one more file")
    assert landed_state(spark, str(tmp_path)) != first
