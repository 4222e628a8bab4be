"""One table of current shipments, merged from the landed days.

An id that lands on several days is one shipment with several versions; the latest
valid one counts. A shipment's row follows from its first and last version alone, so
days can be merged in any order, and a run reads old versions only of shipments that
began or ended on a day that is merged again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators.validate import annotate_shipments, valid_shipments
from freightflow.sources.runs import DayRuns, with_load_date
from freightflow.sources.tables import SHIPMENT_COLUMNS

FIRST, LAST = "first_load_date", "last_load_date"
_COLUMNS = [*SHIPMENT_COLUMNS, FIRST, LAST]


def valid_versions(landed: DataFrame) -> DataFrame:
    """The valid rows of every load day, each day validated on its own."""
    valid = valid_shipments(annotate_shipments(with_load_date(landed), batch_keys=["load_date"]))
    return valid.select(*SHIPMENT_COLUMNS, "load_date")


def merge_versions(states: DataFrame) -> DataFrame:
    """One row per shipment: the columns of its latest version, and the first and last
    day it was valid on. The input has these columns, too, so merged rows and single
    versions can be merged again in any order; each task combines its own rows first."""
    last = F.max_by(F.struct(*SHIPMENT_COLUMNS[1:]), LAST).alias("last")
    merged = states.groupBy("shipment_id").agg(last, F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST))
    return merged.select("shipment_id", "last.*", FIRST, LAST)


def _as_states(versions: DataFrame) -> DataFrame:
    return versions.select(*SHIPMENT_COLUMNS, F.col("load_date").alias(FIRST), F.col("load_date").alias(LAST))


class CurrentShipments:
    """The current shipments kept under ``work``.

    A run stores the valid rows of its days and the new rows of the shipments they
    touch; a shipment that lost its last valid version gets an empty row. Readers take
    the newest row per shipment. Every ``full_every`` runs the whole table is written, so
    readers never need more runs than that; folders of earlier ones can then be removed,
    except those of ``versions``.
    """

    def __init__(self, spark: SparkSession, work: str, full_every: int = 30):
        self.runs = DayRuns(spark, work)
        self.full_every = full_every

    def table(self) -> DataFrame | None:
        """The current shipments; None before the first merge."""
        log = self.runs.log()
        if log is None:
            return None
        newest, full = log.agg(F.max("run"), F.max(F.when(F.col("full"), F.col("run")))).first()
        changes = self.runs.spark.read.parquet(f"{self.runs.path}/shipments").where(F.col("run").between(full, newest))
        if newest > full:
            row = F.max_by(F.struct(*_COLUMNS[1:]), "run").alias("row")
            changes = changes.groupBy("shipment_id").agg(row).select("shipment_id", "row.*")
        return changes.where(F.col(LAST).isNotNull()).select(*_COLUMNS)

    def merge(self, landed: DataFrame) -> DataFrame:
        """Merge the days of ``landed`` that are new or have gained rows; returns the
        table. ``landed`` may hold all days or some, but a day's rows all together."""
        days = self.runs.changed_days(with_load_date(landed))
        before = self.table()
        if not days and before is not None:
            return before
        rows = landed.where(F.to_date("loaded_at").isin(list(days)))
        versions = self.runs.write("versions", valid_versions(rows))
        full = before is None or (self.runs.last_run() + 1) % self.full_every == 0
        self.runs.write("shipments", self._changed(before, versions, days, full))
        self.runs.finish(days, full)
        return self.table()

    def _changed(self, before: DataFrame | None, versions: DataFrame, days: dict, full: bool) -> DataFrame:
        new = _as_states(versions)
        if before is None:
            return merge_versions(new)
        again = [day for day, (_, seen) in days.items() if seen]
        open_ = F.col(FIRST).isin(again) | F.col(LAST).isin(again)
        known = before.where(~open_)
        states = new.union(known if full else known.join(new.select("shipment_id"), "shipment_id", "left_semi"))
        if not again:
            return merge_versions(states)
        reopened = before.where(open_).select("shipment_id")
        others = self.runs.by_day("versions").where(~F.col("load_date").isin(list(days)))
        merged = merge_versions(states.union(_as_states(others.join(reopened, "shipment_id", "left_semi"))))
        return merged.join(reopened.withColumn("reopened", F.lit(True)), "shipment_id", "full").select(*_COLUMNS)


def overdue(current: DataFrame, scans: DataFrame, as_of) -> DataFrame:
    """Current shipments that aren't delivered and were promised before ``as_of``, with
    the status and time of their last scan (``scans``: one row per shipment)."""
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    late = current.where(~F.col("status").eqNullSafe("delivered") & (F.col("promised_delivery_date") < day))
    last = scans.select("shipment_id", F.col("event_status").alias("last_scan_status"), F.col("event_ts").alias("last_scan_ts"))
    return late.join(last, "shipment_id", "left").select(
        "shipment_id", "carrier_name", "warehouse_id", "status", "promised_delivery_date",
        F.date_diff(day, "promised_delivery_date").alias("days_overdue"), "last_scan_status", "last_scan_ts",
    )
