"""Streams stopped part way and resumed from their checkpoint end with the
same result as the batch jobs over the whole table."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import multiset
from freightflow.operators.drift import consecutive_pairs, drift_findings, profile_batch
from freightflow.plans.ingest import ingest_by_load_day
from freightflow.sources.tables import read_table
from freightflow.streaming.common import landed_stream
from freightflow.streaming.drift import StreamingDriftMonitor
from freightflow.streaming.ingest import StreamingIngest
from freightflow.streaming.scans import (
    LatestStatusTable,
    best_scan_per_shipment,
    hourly_scan_counts,
    streaming_hourly_scan_counts,
    typed_scans,
)


def land_in_parts(spark, source_root, table, dest_root, order_col, parts=3):
    """Copy a table into a folder as ``parts`` files in ``order_col`` order;
    returns a function that lands the next file."""
    df = read_table(spark, source_root, table)
    cut = df.select(F.ntile(parts).over(Window.orderBy(order_col)).alias("_part"), "*")
    staged = f"{dest_root}/_all_{table}"
    cut.write.mode("overwrite").partitionBy("_part").parquet(staged)
    target = f"{dest_root}/{table}.parquet"
    state = {"next": 1}

    def land_next():
        part = spark.read.parquet(staged).where(F.col("_part") == state["next"]).drop("_part")
        part.coalesce(1).write.mode("append").parquet(target)
        state["next"] += 1

    return land_next


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


def test_ingest_resumes_without_loss_or_repeats(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    root = str(tmp_path / "landed")
    land = land_in_parts(spark, src, "shipments_raw", root, "loaded_at")
    work = str(tmp_path / "work")
    land()
    StreamingIngest(spark, work).run(landed_stream(spark, root, "shipments_raw", 1))
    land()
    land()
    resumed = StreamingIngest(spark, work)
    got = resumed.run(landed_stream(spark, root, "shipments_raw", 1))
    # A replayed batch replaces what it landed.
    before = rows(got)
    landed = spark.read.parquet(resumed.landing).where("batch = 1").drop("load_date", "batch")
    resumed.handle_batch(spark.createDataFrame(landed.collect(), landed.schema), 1)
    assert rows(spark.read.parquet(resumed.gate).select(*got.columns)) == before
    batch_dir = tmp_path / "batch"
    expected = ingest_by_load_day(read_table(spark, src, "shipments_raw"), str(batch_dir / "s"),
                                  str(batch_dir / "q"), str(batch_dir / "g"))
    assert rows(got) == rows(expected)
    staged = spark.read.parquet(f"{work}/staged/shipments").drop("load_date")
    assert rows(staged) == rows(spark.read.parquet(str(batch_dir / "s")).drop("load_date"))


def test_scan_streams_resume_and_match_batch(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    root = str(tmp_path / "landed")
    land = land_in_parts(spark, src, "shipment_events", root, "received_at")
    land()
    hourly_work, latest_work = str(tmp_path / "hourly"), str(tmp_path / "latest")
    streaming_hourly_scan_counts(spark, root, hourly_work, 1)
    LatestStatusTable(spark, latest_work).run(landed_stream(spark, root, "shipment_events", 1))
    land()
    LatestStatusTable(spark, latest_work, compact_every=2).run(landed_stream(spark, root, "shipment_events", 1))
    assert spark.read.parquet(f"{latest_work}/base").select("upto").distinct().collect() == [(1,)]
    land()
    hourly = streaming_hourly_scan_counts(spark, root, hourly_work, 1)
    latest = LatestStatusTable(spark, latest_work).run(landed_stream(spark, root, "shipment_events", 1))
    scans = read_table(spark, src, "shipment_events")
    assert rows(hourly) == rows(hourly_scan_counts(scans).select("hour_start", "event_status", "scans"))
    assert rows(latest) == rows(best_scan_per_shipment(typed_scans(scans)))


def test_drift_stream_matches_daily_batch_findings(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    root = str(tmp_path / "landed")
    land = land_in_parts(spark, src, "shipments_raw", root, "loaded_at")
    work = str(tmp_path / "drift")
    land()
    stream = landed_stream(spark, root, "shipments_raw", 1)
    StreamingDriftMonitor(spark, work, stream.columns).run(stream)
    land()
    land()
    got = StreamingDriftMonitor(spark, work, stream.columns).run(landed_stream(spark, root, "shipments_raw", 1))
    landed = read_table(spark, src, "shipments_raw").withColumn("load_date", F.to_date("loaded_at"))
    expected = drift_findings(
        consecutive_pairs(profile_batch(landed, group_by=["load_date"]), "load_date"), ids=["load_date"]
    )
    assert rows(got) == rows(expected)
