"""Shipments whose record and scans disagree about the delivery, while both arrive.

What arrives is stored as it is and merged when it is read: per shipment and load day the
rows are counted and one record is taken; per shipment, the best-ranked scan. So either side
may come first, however far apart. Each micro-batch adds its own, and looks again at the
shipments in it only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators.validate import annotate_reasons, coerce_shipment_types, shipment_rules
from freightflow.sources.io import overwrite_parquet, read_or_none
from freightflow.sources.runs import with_load_date
from freightflow.streaming.common import landed_stream, run_available
from freightflow.streaming.silence import DELIVERED, ranked_scans

_FIELDS = ["carrier_name", "record_status", "scan_status", "actual_delivery_date", "scan_ts", "conflict"]


def conflict(record: Column, scan: Column) -> Column:
    """How a shipment's record and last scan disagree about the delivery, if they do."""
    recorded, scanned = record["status"].eqNullSafe(DELIVERED), scan["event_status"].eqNullSafe(DELIVERED)
    same_day = record["actual_delivery_date"].eqNullSafe(F.to_date(scan["event_ts"]))
    return F.when(recorded & ~scanned, "not scanned").when(scanned & ~recorded, "not recorded").when(recorded & ~same_day, "dates differ")


def record_side(landed: DataFrame) -> DataFrame:
    """Landed rows as (shipment_id, load_date, record, scan); the record is null if the row
    breaks a rule. Whether its id repeats within the day shows when the rows are merged."""
    checked = annotate_reasons(coerce_shipment_types(with_load_date(landed)), shipment_rules(F.lit(False)))
    record = F.struct("carrier_name", "status", F.col("typed_actual_delivery_date").alias("actual_delivery_date"))
    return checked.where(F.trim("shipment_id") != "").select("shipment_id", "load_date", F.when(F.col("reason") == "", record).alias("record"))


def scan_side(scans: DataFrame) -> DataFrame:
    """Scans as (shipment_id, scan)."""
    return ranked_scans(scans).select("shipment_id", "scan")


def conflicts(arrived: DataFrame) -> DataFrame:
    """One row per shipment that has both a scan and a landed row; all columns but its id are
    null where nothing disagrees. The record of the latest day counts on which the id has a
    single row and that is valid."""
    # Most shipments may have no scan. They drop out in the join, before anything is merged.
    scans = arrived.where("scan is not null").groupBy("shipment_id").agg(F.min("scan").alias("scan"))
    landed = arrived.where("load_date is not null").select("shipment_id", "load_date", "rows", "record")
    days = landed.join(scans, "shipment_id").groupBy("shipment_id", "load_date").agg(
        F.sum("rows").alias("rows"), F.max("record").alias("record"), F.first("scan").alias("scan"))
    version = F.when((F.col("rows") == 1) & F.col("record").isNotNull(), F.struct("load_date", "record"))
    met = days.groupBy("shipment_id").agg(F.max(version)["record"].alias("record"), F.first("scan").alias("scan"))
    record, scan = F.col("record"), F.col("scan")
    found = F.when(record.isNotNull(), conflict(record, scan))
    values = [record["carrier_name"], record["status"], scan["event_status"], record["actual_delivery_date"], scan["event_ts"], F.col("found")]
    return met.withColumn("found", found).select("shipment_id", *[F.when(F.col("found").isNotNull(), v).alias(f) for v, f in zip(values, _FIELDS)])


class DeliveryConflicts:
    """The open conflicts kept under ``work``. Each micro-batch writes what arrived and the
    shipments whose conflict began, changed or was settled to folders of its own, which a
    replay replaces; the newest row of a shipment holds."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work.rstrip("/")

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        new = f"{self.work}/arrived/batch={batch_id}"
        overwrite_parquet(batch.withColumn("rows", F.lit(1).cast("bigint")), new)
        arrived, told = self.spark.read.parquet(f"{self.work}/arrived"), read_or_none(self.spark, f"{self.work}/conflicts")
        if told is None:
            changed = conflicts(arrived).where("conflict is not null")
        else:
            touched = self.spark.read.parquet(new).select("shipment_id")
            now = conflicts(arrived.join(touched, "shipment_id", "left_semi"))
            before = self._newest(told.where(F.col("batch") < batch_id)).select("shipment_id", F.struct(*_FIELDS).alias("before"))
            was = F.struct(*[F.col("before")[f].alias(f) for f in _FIELDS])
            changed = now.join(before, "shipment_id", "left").where(~F.struct(*_FIELDS).eqNullSafe(was)).drop("before")
        overwrite_parquet(changed, f"{self.work}/conflicts/batch={batch_id}")

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("shipment_id").agg(F.max_by(F.struct(*_FIELDS), "batch").alias("row")).select("shipment_id", "row.*")

    def table(self) -> DataFrame:
        return self._newest(self.spark.read.parquet(f"{self.work}/conflicts")).where("conflict is not null")

    def run(self, landed: DataFrame, scans: DataFrame) -> DataFrame:
        """Follow all records and scans that have arrived; called again, it goes on."""
        both = record_side(landed).unionByName(scan_side(scans), allowMissingColumns=True)
        run_available(both, self.handle_batch, f"{self.work}/_checkpoint", "delivery_conflicts")
        return self.table()


def streaming_delivery_conflicts(spark: SparkSession, root: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    streams = [landed_stream(spark, root, name, max_files_per_trigger) for name in ("shipments_raw", "shipment_events")]
    return DeliveryConflicts(spark, work).run(*streams)
