"""Staging models, dimensions and facts of the shipment star schema.

Staging models are lazy projections. Dimensions are the distinct natural keys
with an MD5 surrogate key; ``distinct`` is a partial aggregation, so each task
first removes its own repeats and only distinct names cross the network.

Fact tables need a surrogate key for every natural key. Where the dimension is
built from the very rows the fact reads (carrier, warehouse and part for the
shipment fact; part for the snapshot fact, whose part dimension includes all
snapshot names), the lookup always finds the row whose key is the MD5 of the
name, and a NULL name finds nothing; so the key is computed in place instead
of shuffling the largest table three times. The warehouse key of the snapshot
fact is a real lookup, because that dimension comes from shipments only; it is
a left join that AQE turns into a broadcast once the dimension's size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.functions.keys import surrogate_key
from freightflow.functions.parse import parse_date, parse_local_timestamp

STAGES = ("created", "picked", "packed", "shipped", "out_for_delivery", "delivered")


def stg_shipments(valid: DataFrame) -> DataFrame:
    """Valid shipments with ``is_on_time`` (delivered rows only: actual on or
    before promised; NULL without an actual date) and ``lead_time_days``
    (actual minus order date, any status, may be negative)."""
    delivered = F.col("status") == "delivered"
    return valid.select(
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
        F.when(delivered, F.col("actual_delivery_date") <= F.col("promised_delivery_date")).alias(
            "is_on_time"
        ),
        F.datediff("actual_delivery_date", "order_date").alias("lead_time_days"),
    )


def stg_inventory_snapshots(snapshots: DataFrame) -> DataFrame:
    """The five snapshot columns; the date parsed from YYYY-MM-DD text."""
    return snapshots.select(
        parse_date(F.col("snapshot_date").cast("string")).alias("snapshot_date"),
        "part_name",
        "warehouse_id",
        F.col("warehouse_inventory").cast("int").alias("warehouse_inventory"),
        F.col("inventory_cost_per_unit").cast("double").alias("inventory_cost_per_unit"),
    )


def stg_status_history(scans: DataFrame) -> DataFrame:
    """Tracking scans with the event time parsed as wall-clock time."""
    return scans.select(
        "shipment_id",
        "event_status",
        parse_local_timestamp(F.col("event_ts").cast("string")).alias("event_ts"),
        F.col("event_sequence").cast("int").alias("event_sequence"),
    )


def build_dimension(names: DataFrame, natural: str, key: str) -> DataFrame:
    """One row per distinct value of ``natural`` (NULL once, if present) with
    ``key`` = MD5 of the value."""
    return names.select(natural).distinct().select(surrogate_key(natural).alias(key), natural)


def dim_carrier(stg: DataFrame) -> DataFrame:
    return build_dimension(stg, "carrier_name", "carrier_key")


def dim_warehouse(stg: DataFrame) -> DataFrame:
    """Warehouses of the staged shipments only."""
    return build_dimension(stg, "warehouse_id", "warehouse_key")


def dim_part(stg: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Conformed part dimension: the set union of shipment and snapshot names."""
    names = stg.select("part_name").unionByName(stg_inventory.select("part_name"))
    return build_dimension(names, "part_name", "part_key")


def dim_date(spark: SparkSession, start: str = "2023-01-01", days: int = 1826) -> DataFrame:
    """Calendar spine of ``days`` days from ``start``."""
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(day.alias("date_day"))
        .select(
            F.col("date_day").alias("date_key"),
            "date_day",
            F.year("date_day").alias("year"),
            F.month("date_day").alias("month"),
            F.dayofmonth("date_day").alias("day"),
            F.dayname("date_day").alias("day_of_week"),
            F.quarter("date_day").alias("quarter"),
        )
    )


def fact_shipments(stg: DataFrame) -> DataFrame:
    """Staged shipments with carrier, warehouse and part surrogate keys and the
    four dates as date keys; one row per staged row. Of a staging with fewer
    columns, the fact has those that it can give."""
    keys = {"carrier_name": "carrier_key", "warehouse_id": "warehouse_key", "part_name": "part_key"}
    dates = ("order_date", "shipment_date", "promised_delivery_date", "actual_delivery_date")
    columns = {
        "shipment_id": F.col("shipment_id"),
        **{name: surrogate_key(name).alias(key) for name, key in keys.items()},
        **{name: F.col(name).alias(f"{name}_key") for name in dates},
        **{name: F.col(name) for name in ("status", "quantity", "cost", "lead_time_days", "is_on_time")},
    }
    return stg.select(*[column for name, column in columns.items() if name in stg.columns])


def fact_inventory_snapshot(stg_inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Staged snapshots with part and warehouse keys; warehouses that never
    ship (and NULL ids) get a NULL warehouse key."""
    joined = stg_inventory.join(warehouses, "warehouse_id", "left")
    return joined.select(
        "snapshot_date",
        surrogate_key("part_name").alias("part_key"),
        "warehouse_key",
        "warehouse_inventory",
        "inventory_cost_per_unit",
    )


def fact_shipment_status_history(stg_events: DataFrame) -> DataFrame:
    """Event fact: the staged scans unchanged."""
    return stg_events.select("shipment_id", "event_status", "event_ts", "event_sequence")
