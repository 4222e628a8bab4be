"""Status history, raw table load and the star schema build."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from freightflow.operators import star
from freightflow.operators.checks import check_suite, raise_on_failures
from freightflow.operators.expand import expand_milestones
from freightflow.operators.validate import SHIPMENT_SCHEMA
from freightflow.plans.models import models_from_staging, valid_from_landed
from freightflow.sources import tables
from freightflow.sources.io import full_refresh_load, overwrite_parquet

log = logging.getLogger(__name__)

EVENT_SCHEMA = (
    ("shipment_id", "string"),
    ("event_status", "string"),
    ("event_ts", "timestamp_ntz"),
    ("event_sequence", "int"),
)
SNAPSHOT_SCHEMA = (
    ("snapshot_date", "date"),
    ("part_name", "string"),
    ("warehouse_id", "string"),
    ("warehouse_inventory", "int"),
    ("inventory_cost_per_unit", "double"),
)
DIMENSIONS = ("dim_carrier", "dim_warehouse", "dim_part", "dim_date")
FACTS = ("fact_shipments", "fact_inventory_snapshot", "fact_shipment_status_history")
STAGING = ("stg_shipments", "stg_inventory_snapshots", "stg_status_history")
# Each staging model has exactly as many rows as the fact built from it.
FACT_OF_STAGING = {
    "stg_shipments": "fact_shipments",
    "stg_inventory_snapshots": "fact_inventory_snapshot",
    "stg_status_history": "fact_shipment_status_history",
}


def build_status_history(valid: DataFrame, target: str) -> int:
    """Expand valid shipments into milestones and replace the status history
    table at ``target``; returns the number of events written."""
    overwrite_parquet(expand_milestones(valid), target)
    written = valid.sparkSession.read.parquet(target).count()
    log.info("status history: %d events written to %s", written, target)
    return written


def load_raw_tables(spark: SparkSession, root: str, target_root: str, valid: DataFrame | None = None) -> DataFrame:
    """Full-refresh load of the three typed raw tables under ``target_root``:
    shipments (valid typed rows), shipment_status_history (tracking scans) and
    inventory_snapshots. Columns match by name ignoring case and are cast to
    the target types. Returns (table_name, row_count) as now stored.

    ``valid`` are the valid rows of the landed shipments where they are stored
    already; without them the landed shipments are validated here."""
    if valid is None:
        valid = valid_from_landed(tables.landed_shipments(spark, root))
    sources = {
        "shipments": (valid, SHIPMENT_SCHEMA),
        "shipment_status_history": (tables.tracking_scans(spark, root), EVENT_SCHEMA),
        "inventory_snapshots": (tables.stock_snapshots(spark, root), SNAPSHOT_SCHEMA),
    }
    counts = [
        (name, full_refresh_load(df, f"{target_root}/{name}", schema))
        for name, (df, schema) in sources.items()
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def materialize_marts(models: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Expose the staging models as temporary views and write dimensions and
    facts as tables under ``target``, replacing earlier content. Returns the
    written marts."""
    for name in STAGING:
        models[name].createOrReplaceTempView(name)
    for name in DIMENSIONS + FACTS:
        overwrite_parquet(models[name], f"{target}/{name}")
    spark = next(iter(models.values())).sparkSession
    return {name: spark.read.parquet(f"{target}/{name}") for name in DIMENSIONS + FACTS}


def build_star_schema(spark: SparkSession, raw_root: str, target: str,
                      stop_on_failure: bool = False) -> tuple[DataFrame, DataFrame]:
    """Build the marts from the typed raw tables under ``raw_root``.

    Staging models become temporary views; dimensions and facts are written
    as tables under ``target``, replacing earlier content. The check suite then
    runs over the written marts and is stored next to them. Returns
    (row counts per model, check suite); with ``stop_on_failure`` a failed
    check raises after everything is written.
    """
    raw_shipments = spark.read.parquet(f"{raw_root}/shipments")
    stg = star.stg_shipments(raw_shipments).persist(StorageLevel.MEMORY_AND_DISK)
    stg_inv = spark.read.parquet(f"{raw_root}/inventory_snapshots")
    stg_events = spark.read.parquet(f"{raw_root}/shipment_status_history")
    try:
        marts = materialize_marts(models_from_staging(spark, stg, stg_inv, stg_events), target)
    finally:
        stg.unpersist()
    checked = {**{n: spark.table(n) for n in STAGING}, **marts}
    suite_path = f"{target}/_check_suite"
    overwrite_parquet(check_suite(checked), suite_path)
    suite = spark.read.parquet(suite_path)
    counts = [(n, marts[FACT_OF_STAGING[n]].count()) for n in STAGING]
    counts += [(n, marts[n].count()) for n in DIMENSIONS + FACTS]
    row_counts = spark.createDataFrame(counts, "model string, row_count bigint")
    if stop_on_failure:
        raise_on_failures(suite)
    return row_counts, suite
