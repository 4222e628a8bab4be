"""Streams with a state per shipment: cut into pieces, stopped and resumed, they end
with the rows of the batch statement. Silences and conflicts are also raised and
settled on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duck_rows, duckdb_views, multiset
from conftest import good_row, make_shipments
from freightflow.plans.queries_sql import STREAMING_DELIVERY_CONFLICTS_SQL, STREAMING_SILENT_SHIPMENTS_SQL
from freightflow.sources.tables import read_table
from freightflow.streaming.common import landed_stream
from freightflow.streaming.conflicts import DeliveryConflicts, conflicts, record_side, scan_side, streaming_delivery_conflicts
from freightflow.streaming.silence import SilenceAlerts, streaming_silent_shipments

SCAN = "shipment_id string, event_status string, event_ts string, event_sequence int, received_at timestamp_ntz"


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


def scan(shipment, status, sequence, day, hour=0):
    at = dt.datetime(2024, 1, day, hour)
    return (shipment, status, at.isoformat(), sequence, at)


def land(df, root, table):
    df.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def test_silences_are_the_same_in_pieces(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    scans = read_table(spark, source, "shipment_events")
    cuts = [r[0] for r in scans.select("received_at").orderBy("received_at").collect()]
    # The second cut parts scans that arrived at the same time as others from later ones.
    bounds = [dt.datetime(2000, 1, 1), cuts[len(cuts) // 3], cuts[len(cuts) // 2], dt.datetime(2100, 1, 1)]
    root, work = str(tmp_path / "landed"), str(tmp_path / "work")
    for a, b in zip(bounds, bounds[1:]):
        land(scans.where((F.col("received_at") > F.lit(a)) & (F.col("received_at") <= F.lit(b))), root, "shipment_events")
        got = streaming_silent_shipments(spark, root, work, 1)
    assert rows(got) == multiset(duck_rows(duckdb_views(source), STREAMING_SILENT_SHIPMENTS_SQL))


def test_alert_while_the_silence_lasts(spark, tmp_path):
    root, alerts = str(tmp_path / "landed"), SilenceAlerts(spark, str(tmp_path / "work"))
    pieces = [
        [scan("a", "picked", 1, 1), scan("b", "delivered", 5, 1), scan("c", "picked", 1, 6)],
        [scan("c", "packed", 2, 6, 1)],
        [scan("a", "shipped", 3, 8), scan("a", "packed", 2, 9)],
        [scan("c", "shipped", 3, 20)],
    ]
    found = []
    for piece in pieces:
        land(spark.createDataFrame(piece, SCAN), root, "shipment_events")
        got = alerts.run(landed_stream(spark, root, "shipment_events", 1)).collect()
        found.append(sorted((r.shipment_id, r.silent_since.day, r.last_status, r.resumed_at and r.resumed_at.day) for r in got))
    # Exactly five days are no silence yet; the hour after them is.
    assert found == [[], [("a", 1, "picked", None)], [("a", 1, "picked", 8)], [("a", 1, "picked", 8), ("a", 9, "shipped", None), ("c", 6, "packed", 20)]]


def test_late_scan_counts_in_its_place(spark, tmp_path):
    root, alerts = str(tmp_path / "landed"), SilenceAlerts(spark, str(tmp_path / "work"))
    for piece in ([scan("a", "picked", 1, 1), scan("a", "shipped", 3, 9)], [scan("a", "packed", 2, 5)]):
        land(spark.createDataFrame(piece, SCAN), root, "shipment_events")
        got = alerts.run(landed_stream(spark, root, "shipment_events", 1)).collect()
        assert len(got) == (len(piece) == 2)


@pytest.mark.parametrize("records_first", [True, False])
def test_conflicts_are_the_same_in_any_order(spark, data_dir, tmp_path, records_first):
    source = f"{data_dir}/sf0.001"
    tables = {t: (read_table(spark, source, t), by) for t, by in (("shipments_raw", "loaded_at"), ("shipment_events", "received_at"))}
    root, work = str(tmp_path / "landed"), str(tmp_path / "work")
    early, late = sorted(tables, reverse=records_first)
    for table, (df, by) in tables.items():
        land(df.where(F.col(by) < ("2025-06-01" if table == early else "2024-02-01")), root, table)
    streaming_delivery_conflicts(spark, root, work, 1)
    for table, (df, by) in tables.items():
        land(df.where(F.col(by) >= ("2025-06-01" if table == early else "2024-02-01")), root, table)
    got = streaming_delivery_conflicts(spark, root, work, 1)
    assert rows(got) == multiset(duck_rows(duckdb_views(source), STREAMING_DELIVERY_CONFLICTS_SQL))


def test_settled_conflict_is_gone(spark, tmp_path):
    root, conflicts = str(tmp_path / "landed"), DeliveryConflicts(spark, str(tmp_path / "work"))
    record = lambda day, **over: good_row(loaded_at=dt.datetime(2024, 1, day), **over)
    land(make_shipments(spark, [record(2, status="in_transit", actual_delivery_date=None), record(2, shipment_id="S2"), record(2, shipment_id=" ")]), root, "shipments_raw")
    land(spark.createDataFrame([scan("S1", "delivered", 5, 3), scan("S2", "delivered", 5, 4), scan("S3", "delivered", 5, 4)], SCAN), root, "shipment_events")

    def run():
        streams = [landed_stream(spark, root, t) for t in ("shipments_raw", "shipment_events")]
        return sorted((r.shipment_id, r.conflict) for r in conflicts.run(*streams).collect())

    assert run() == [("S1", "not recorded"), ("S2", "dates differ")]
    land(make_shipments(spark, [record(5), record(5, shipment_id="S2", status="lost")]), root, "shipments_raw")
    assert run() == [("S2", "dates differ")]
    # A second row of the day takes the correction back.
    land(make_shipments(spark, [record(5)]), root, "shipments_raw")
    assert run() == [("S1", "not recorded"), ("S2", "dates differ")]


def test_replayed_batch_changes_nothing_and_only_changes_are_written(spark, tmp_path):
    conflicts = DeliveryConflicts(spark, str(tmp_path))
    records = record_side(make_shipments(spark, [good_row(), good_row(shipment_id="S2")]))
    scans = scan_side(spark.createDataFrame([scan("S1", "shipped", 4, 3), scan("S2", "shipped", 4, 3)], SCAN))
    later = scan_side(spark.createDataFrame([scan("S1", "packed", 3, 4), scan("S2", "delivered", 5, 3)], SCAN))
    batches = [records.unionByName(scans, allowMissingColumns=True), records.limit(0).unionByName(later, allowMissingColumns=True)]
    for batch_id in (0, 0, 1, 1):
        conflicts.handle_batch(batches[batch_id], batch_id)
    written = spark.read.parquet(f"{tmp_path}/conflicts").select("batch", "shipment_id", "conflict").collect()
    assert sorted(map(tuple, written), key=str) == [(0, "S1", "not scanned"), (0, "S2", "not scanned"), (1, "S2", None)]
    assert [r.shipment_id for r in conflicts.table().collect()] == ["S1"]


def test_only_shipments_with_a_record_and_a_scan_are_merged(spark):
    records = record_side(make_shipments(spark, [good_row(), good_row(shipment_id="S2"), good_row(shipment_id="S2")]))
    scans = scan_side(spark.createDataFrame([scan("S2", "shipped", 4, 3), scan("S3", "shipped", 4, 3)], SCAN))
    arrived = records.unionByName(scans, allowMissingColumns=True).withColumn("rows", F.lit(1))
    assert [(r.shipment_id, r.conflict) for r in conflicts(arrived).collect()] == [("S2", None)]
