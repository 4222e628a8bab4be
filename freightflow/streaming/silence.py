"""Alerts for shipments that have gone silent, from the stream of tracking scans.

Time is cut into spans as long as the allowed silence, so there is never a silence between
two scans of one span. Per shipment and span only the first and last arrival and the
best-ranked scan are kept. They can be merged in any order, so the alerts don't depend on
how the stream is cut into micro-batches. The latest arrival seen is the stream's clock: an
alert is raised while the silence lasts, and the shipment's next scan adds its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightflow.sources.io import overwrite_parquet, read_or_none
from freightflow.streaming.common import landed_stream, run_available
from freightflow.streaming.scans import typed_scans

DELIVERED = "delivered"
DEFAULT_LIMIT_HOURS = 120
_EPOCH = "1970-01-01 00:00:00"


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))


def _wall(micros: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit(_EPOCH).cast("timestamp_ntz")).alias(micros)


def ranked_scans(scans: DataFrame) -> DataFrame:
    """(shipment_id, received, scan): the arrival in microseconds and the scan as a struct,
    smaller for the better one: greatest sequence, latest event time (none comes last),
    earliest arrival, smallest status."""
    scan = F.struct(
        (-F.coalesce("event_sequence", F.lit(1 << 31))).cast("bigint").alias("sequence"),
        F.col("event_ts").isNull().alias("untimed"),
        (-F.coalesce(_micros("event_ts"), F.lit(0))).alias("age"),
        _micros("received_at").alias("received"),
        "event_status",
        "event_ts",
    )
    return typed_scans(scans).select("shipment_id", _micros("received_at").alias("received"), scan.alias("scan"))


def _merged(spans: DataFrame) -> DataFrame:
    return spans.groupBy("shipment_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("scan").alias("scan"))


def heard(scans: DataFrame, limit: int) -> DataFrame:
    """Per shipment and span of ``limit`` microseconds: the first and last arrival and the
    best-ranked scan."""
    span = F.floor(F.col("received") / F.lit(max(limit, 1)))
    return _merged(ranked_scans(scans).select("shipment_id", span.alias("span"), F.col("received").alias("first"), F.col("received").alias("last"), "scan"))


def silences(spans: DataFrame, limit: int) -> DataFrame:
    """(shipment_id, silent_since, last_status, resumed_at) for every silence longer than
    ``limit``, unless the best-ranked scan received by then says delivered."""
    clock = spans.agg(F.max("last")).scalar()
    along = Window.partitionBy("shipment_id").orderBy("span")
    best = F.min("scan").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = _merged(spans).select(
        "shipment_id", F.col("last").alias("silent_since"), best["event_status"].alias("last_status"), F.lead("first").over(along).alias("resumed_at")
    )
    silent = F.coalesce("resumed_at", clock) - F.col("silent_since") > limit
    return known.where(silent & ~F.col("last_status").eqNullSafe(DELIVERED)).select("shipment_id", _wall("silent_since"), "last_status", _wall("resumed_at"))


class SilenceAlerts:
    """The alerts kept under ``work``. Each micro-batch writes what it heard and the alerts
    that it raises or ends to folders of its own, which a replay replaces."""

    def __init__(self, spark: SparkSession, work: str, limit_hours: int = DEFAULT_LIMIT_HOURS):
        self.spark, self.work, self.limit = spark, work.rstrip("/"), limit_hours * 3_600_000_000

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_parquet(heard(batch, self.limit), f"{self.work}/heard/batch={batch_id}")
        alerts, told = self.table(), read_or_none(self.spark, f"{self.work}/alerts")
        if told is not None:
            told = told.where(F.col("batch") < batch_id).select(F.struct(*alerts.columns).alias("told"))
            alerts = alerts.join(told, F.struct(*alerts.columns).eqNullSafe(F.col("told")), "left_anti")
        overwrite_parquet(alerts, f"{self.work}/alerts/batch={batch_id}")

    def table(self) -> DataFrame:
        """One row per alert, with the time of the next scan once there is one."""
        return silences(self.spark.read.parquet(f"{self.work}/heard"), self.limit)

    def run(self, scans: DataFrame) -> DataFrame:
        """Follow all scans that have arrived; called again, it goes on after them."""
        run_available(scans, self.handle_batch, f"{self.work}/_checkpoint", "silent_shipments")
        return self.table()


def streaming_silent_shipments(spark: SparkSession, root: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return SilenceAlerts(spark, work).run(landed_stream(spark, root, "shipment_events", max_files_per_trigger))
