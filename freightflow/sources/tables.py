"""Readers of the landed tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Readers
return lazy DataFrames; column selection and filters placed on them reach the
Parquet scan, so a job reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHIPMENTS = "shipments_raw"
SCANS = "shipment_events"
SNAPSHOTS = "inventory_snapshots"
PART_CATALOG = "part_catalog"
PROFILE_HISTORY = "quality_history"
REPORT_LOG = "report_log"

# The eleven shipment columns every landed batch must carry, in schema order.
SHIPMENT_COLUMNS = (
    "shipment_id",
    "part_name",
    "carrier_name",
    "quantity",
    "cost",
    "shipment_date",
    "status",
    "warehouse_id",
    "order_date",
    "promised_delivery_date",
    "actual_delivery_date",
)
LOAD_STAMP = "loaded_at"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def landed_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment records as landed: every value still raw text, plus loaded_at."""
    return read_table(spark, root, SHIPMENTS)


def tracking_scans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCANS)


def stock_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOTS)


def part_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PART_CATALOG)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROFILE_HISTORY)


def report_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORT_LOG)
