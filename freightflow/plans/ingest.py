"""Shipment ingest: validate, stage, quarantine, gate."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.operators.validate import (
    annotate_shipments,
    gate_counts,
    quarantined_shipments,
    valid_shipments,
)
from freightflow.sources.io import clear_partitions, overwrite_parquet, replace_partitions, write_quarantine

log = logging.getLogger(__name__)

GATE_COLUMNS = ("total_rows", "valid_rows", "rejected_rows", "reject_ratio", "passed")


class QuarantineGateFailed(RuntimeError):
    """Raised when the share of rejected rows exceeds the threshold."""


def ingest_batch(landed: DataFrame, staged_path: str, quarantine_path: str, run_date: str,
                 threshold: float = 0.10, raise_on_failure: bool = True) -> DataFrame:
    """Validate ``landed`` as one batch, stage the valid rows (replacing the
    staged dataset), quarantine the rejects under ``run_date`` (replacing that
    date), then apply the gate. Both outputs are written before the gate
    decides; when the reject share exceeds ``threshold`` the job raises."""
    annotated = annotate_shipments(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_parquet(valid_shipments(annotated), staged_path)
        write_quarantine(quarantined_shipments(annotated), quarantine_path, run_date)
        gate = gate_counts(annotated, threshold).select(*GATE_COLUMNS)
        row = gate.first()
    finally:
        annotated.unpersist()
    gate = landed.sparkSession.createDataFrame([tuple(row)], gate.schema)
    log.info("ingest %s: total=%s valid=%s rejected=%s", run_date, row.total_rows,
             row.valid_rows, row.rejected_rows)
    if raise_on_failure and not row.passed:
        raise QuarantineGateFailed(
            f"rejected share {row.reject_ratio} exceeds {threshold:.0%} "
            f"({row.rejected_rows}/{row.total_rows} rows quarantined)"
        )
    return gate


def ingest_by_load_day(landed: DataFrame, staged_path: str, quarantine_path: str,
                       gate_path: str, threshold: float = 0.10,
                       replace_gate_days: bool = False) -> DataFrame:
    """Validate each load day (calendar day of loaded_at) as its own batch.

    Repeated ids count within their day. Staged rows go to
    ``staged_path/load_date=<day>``, rejects to ``quarantine_path/run_date=<day>``
    and the day's gate row to ``gate_path``; each replaces only its own day, so
    rerunning or resuming a day gives the same contents as one clean run. All
    days are processed in one distributed pass (the day is part of every key),
    and a failed day is marked ``passed = false`` for the caller to act on.
    The gate table holds one row per day; it is rewritten as a whole, or with
    ``replace_gate_days`` only for the days of this run (used when days
    arrive over time).
    """
    with_day = landed.withColumn("load_date", F.to_date("loaded_at"))
    annotated = annotate_shipments(with_day, batch_keys=["load_date"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        replace_partitions(valid_shipments(annotated), staged_path, ["load_date"])
        rejects = quarantined_shipments(annotated).withColumnRenamed("load_date", "run_date")
        replace_partitions(rejects, quarantine_path, ["run_date"])
        gates = gate_counts(annotated, threshold, group_by=["load_date"])
        if replace_gate_days:
            replace_partitions(gates, gate_path, ["load_date"])
        else:
            overwrite_parquet(gates.coalesce(1), gate_path)
        spark = landed.sparkSession
        clear_partitions(spark, staged_path, "load_date", gates.where("valid_rows = 0").select("load_date"))
        clear_partitions(spark, quarantine_path, "run_date", gates.where("rejected_rows = 0").select("load_date"))
    finally:
        annotated.unpersist()
    result = landed.sparkSession.read.parquet(gate_path).select("load_date", *GATE_COLUMNS)
    return result.orderBy("load_date")
