"""Star schema laws, milestone expansion and metric edge cases on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import good_row, make_shipments
from freightflow.operators import expand, metrics, star
from freightflow.plans.models import models_from_staging, valid_from_landed


def staged(spark, rows):
    return star.stg_shipments(valid_from_landed(make_shipments(spark, rows)))


def inventory(spark, rows):
    schema = ("snapshot_date string, part_name string, warehouse_id string, "
              "warehouse_inventory int, inventory_cost_per_unit double")
    return star.stg_inventory_snapshots(spark.createDataFrame(rows, schema))


def events(spark, rows):
    schema = "shipment_id string, event_status string, event_ts string, event_sequence int"
    return star.stg_status_history(spark.createDataFrame(rows, schema))


def test_facts_keep_every_row_and_unmatched_warehouses_get_null_keys(spark):
    stg = staged(spark, [good_row(shipment_id="A", carrier_name=None), good_row(shipment_id="B")])
    inv = inventory(spark, [("2024-01-01", "Part A", "DC-9999", 3, 1.0),
                            ("2024-01-01", "Part A", "DC-0001", 0, 1.0),
                            ("2024/01/02", "Part Z", None, None, None)])
    m = models_from_staging(spark, stg, inv, events(spark, [("A", "created", None, 0)]))
    assert m["fact_shipments"].count() == 2
    keys = {r.warehouse_key is None for r in m["fact_inventory_snapshot"].collect()}
    assert keys == {True, False}
    carriers = m["dim_carrier"].collect()
    assert sorted((r.carrier_key is None, r.carrier_name is None) for r in carriers) == [
        (False, False), (True, True)]
    assert m["dim_date"].count() == 1826
    assert {r.part_name for r in m["dim_part"].collect()} == {"Part A", "Part Z"}


def test_milestones_for_delayed_delivered_and_null_status(spark):
    stg = valid_from_landed(make_shipments(spark, [
        good_row(shipment_id="D", status="delayed", order_date="2024-01-01",
                 promised_delivery_date="2024-01-04", actual_delivery_date=None),
        good_row(shipment_id="V", status="delivered", order_date="2024-01-01",
                 actual_delivery_date="2024-01-01"),
        good_row(shipment_id="N", status=None),
    ]))
    rows = expand.expand_milestones(stg).orderBy("shipment_id", "event_sequence").collect()
    delayed = [r.event_ts for r in rows if r.shipment_id == "D"]
    assert delayed == [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    delivered = [r.event_ts for r in rows if r.shipment_id == "V"]
    assert len(delivered) == 6
    assert delivered[1] - delivered[0] == dt.timedelta(hours=4, minutes=48)
    assert [r.event_status for r in rows if r.shipment_id == "N"][-1] == "out_for_delivery"


def test_otif_counts_missing_actual_dates_in_the_denominator(spark):
    fact = star.fact_shipments(staged(spark, [
        good_row(shipment_id="A", actual_delivery_date="2024-01-04"),
        good_row(shipment_id="B", actual_delivery_date="2024-01-05"),
        good_row(shipment_id="C", actual_delivery_date=None),
    ]))
    assert metrics.otif_pct(fact).first().otif_pct == 33.3


def test_otif_is_null_when_nothing_is_delivered(spark):
    fact = star.fact_shipments(staged(spark, [good_row(status="in_transit")]))
    assert metrics.otif_pct(fact).first().otif_pct is None


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (-9, 4), (0, 3), (3, 0)], "n long, d long")
    from freightflow.functions.numeric import ratio_half_up

    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [6.3, 12.5, -225.0, 0.0, None]
    one = df.select(ratio_half_up(F.col("n"), F.col("d"), multiplier=1, scale=2)).collect()
    assert [r[0] for r in one][:3] == [0.06, 0.13, -2.25]


def test_hour_boundaries_crossed(spark):
    ev = events(spark, [("A", "created", "2024-01-01T10:59:00", 0),
                        ("A", "picked", "2024-01-01 11:01:00Z", 1),
                        ("B", "created", "2024-01-01T10:00:00", 0),
                        ("B", "created", "2024-01-01T10:00:00", 0),
                        ("B", "picked", None, 1)])
    got = {r.transition: r.avg_hours for r in metrics.status_transition_avg_hours(ev).collect()}
    assert got == {"created -> picked": 1.0, "created -> created": 0.0}


def test_carrier_metrics_leave_out_null_carriers_but_overall_keeps_them(spark):
    stg = staged(spark, [good_row(shipment_id="A", carrier_name=None, status="delayed"),
                         good_row(shipment_id="B", carrier_name="X", cost="NaN"),
                         good_row(shipment_id="C", carrier_name="Y", cost="1.005"),
                         good_row(shipment_id="D", carrier_name="Y", cost="2.00")])
    carriers = star.dim_carrier(stg)
    fact = star.fact_shipments(stg)
    card = {r.carrier_name: r for r in metrics.carrier_scorecard(fact, carriers).collect()}
    assert set(card) == {"X", "Y"}
    assert card["X"].avg_cost != card["X"].avg_cost  # NaN cost makes the mean NaN
    assert card["Y"].avg_cost == 1.5
    assert metrics.delay_rate_pct(fact).first().delay_rate_pct == 25.0


def test_stockout_uses_the_latest_date_only(spark):
    inv = inventory(spark, [("2024-01-01", "P", "W", 0, 1.0), ("2024-01-02", "P", "W", 0, 1.0),
                            ("2024-01-02", "Q", "W", 5, 1.0), ("2024-01-02", "R", "W", None, 1.0)])
    fact = star.fact_inventory_snapshot(inv, spark.createDataFrame([], "warehouse_key string, warehouse_id string"))
    assert metrics.stockout_rate_pct(fact).first().stockout_rate_pct == 33.3


def test_snapshot_grid_is_the_full_product(spark):
    parts = spark.createDataFrame([("P1",), ("P2",), ("P2",)], "part_name string")
    whs = spark.createDataFrame([("W1",), ("W2",), (None,)], "warehouse_id string")
    grid = expand.snapshot_grid(parts, whs, end_date="2024-01-10", days=3)
    assert grid.count() == 2 * 2 * 3
    assert grid.distinct().count() == 12
    assert grid.agg(F.min("snapshot_date")).first()[0] == dt.date(2024, 1, 8)
