"""Streams over tracking scans: hourly counts and the current status table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.functions.parse import parse_local_timestamp
from freightflow.sources.io import overwrite_parquet, read_or_none
from freightflow.streaming.common import landed_stream, run_available

_EPOCH_NTZ = "1970-01-01 00:00:00"


def typed_scans(scans: DataFrame) -> DataFrame:
    """Scans with event_ts parsed as wall-clock time; received_at kept."""
    return scans.select(
        "shipment_id",
        "event_status",
        parse_local_timestamp(F.col("event_ts").cast("string")).alias("event_ts"),
        F.col("event_sequence").cast("int").alias("event_sequence"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def hour_start(ts) -> F.Column:
    """The wall-clock hour of a timestamp, built without any time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_scan_counts(scans: DataFrame) -> DataFrame:
    """(hour_start, event_status, scans) over scans with a known time."""
    typed = typed_scans(scans).where(F.col("event_ts").isNotNull())
    return typed.groupBy(hour_start(F.col("event_ts")).alias("hour_start"), "event_status").agg(
        F.count(F.lit(1)).alias("scans")
    )


def streaming_hourly_scan_counts(spark: SparkSession, root: str, work: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming count per event hour and status. No watermark: a scan counts
    however late it arrives. The running counts live in the state store
    (one entry per hour and status, bounded by the calendar) and the complete
    result replaces the sink after every micro-batch."""
    work = work.rstrip("/")
    sink = f"{work}/hourly_scan_counts"
    counts = hourly_scan_counts(landed_stream(spark, root, "shipment_events", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        overwrite_parquet(batch, sink)

    run_available(counts, handle, f"{work}/_checkpoint", "hourly_scan_counts", output_mode="complete")
    return spark.read.parquet(sink)


def _rank_key() -> F.Column:
    # Smaller is better: greatest sequence, then later event time (NULL
    # earliest), then earlier arrival, then smaller status text.
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.struct(
        (-F.col("event_sequence")).alias("seq"),
        F.col("event_ts").isNull().alias("ts_missing"),
        (-F.timestamp_diff("MICROSECOND", epoch, F.col("event_ts"))).alias("ts"),
        F.timestamp_diff("MICROSECOND", epoch, F.col("received_at")).alias("arrived"),
        F.col("event_status").alias("status"),
    )


def best_scan_per_shipment(scans: DataFrame) -> DataFrame:
    """One row per shipment: its best-ranked scan. A grouped ``min`` over a
    ranking struct, so it aggregates map-side and can merge partial results
    computed at different times in any order."""
    cols = ["shipment_id", "event_status", "event_ts", "event_sequence", "received_at"]
    best = scans.groupBy("shipment_id").agg(
        F.min(F.struct(_rank_key().alias("k"), *[F.col(c) for c in cols[1:]])).alias("b")
    )
    return best.select("shipment_id", *[F.col(f"b.{c}").alias(c) for c in cols[1:]])


class LatestStatusTable:
    """Current status per shipment, upserted by shipment_id.

    Each micro-batch reduces its scans to the best scan per shipment and
    stores them under ``updates/batch=<id>`` (replaced on replay). The table
    is the best row per shipment over the updates (merge on read), so a late
    scan only wins when it ranks higher, whatever the arrival order, and a
    replayed batch cannot add a duplicate.

    Every ``compact_every`` batches ``compact`` writes the current table as a base
    covering every batch up to the newest one (``base/upto=<id>``); readers then take the newest base
    plus only the later batches, which partition pruning skips to. Nothing is
    deleted, and taking the best row is idempotent, so a base that overlaps
    later updates is still correct."""

    def __init__(self, spark: SparkSession, work: str, compact_every: int = 50):
        self.spark = spark
        self.compact_every = compact_every
        self.work = work.rstrip("/")
        self.updates = f"{self.work}/updates"

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_parquet(best_scan_per_shipment(batch), f"{self.updates}/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def current(self) -> DataFrame:
        cols = ["shipment_id", "event_status", "event_ts", "event_sequence", "received_at"]
        updates = read_or_none(self.spark, self.updates)
        base = read_or_none(self.spark, f"{self.work}/base")
        if base is not None:
            upto = base.agg(F.max("upto")).first()[0]
            base = base.where(F.col("upto") == upto).select(*cols)
            if updates is not None:
                updates = updates.where(F.col("batch") > upto)
        parts = [d.select(*cols) for d in (base, updates) if d is not None]
        if not parts:
            schema = ("shipment_id string, event_status string, event_ts timestamp_ntz, "
                      "event_sequence int, received_at timestamp_ntz")
            return self.spark.createDataFrame([], schema)
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return best_scan_per_shipment(merged)

    def compact(self) -> None:
        """Fold every stored batch into a new base."""
        updates = read_or_none(self.spark, self.updates)
        if updates is None:
            return
        upto = updates.agg(F.max("batch")).first()[0]
        overwrite_parquet(self.current(), f"{self.work}/base/upto={upto}")

    def run(self, stream: DataFrame) -> DataFrame:
        run_available(typed_scans(stream), self.handle_batch, f"{self.work}/_checkpoint",
                      "latest_shipment_status")
        return self.current()


def streaming_latest_shipment_status(spark: SparkSession, root: str, work: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    stream = landed_stream(spark, root, "shipment_events", max_files_per_trigger)
    return LatestStatusTable(spark, work).run(stream)
