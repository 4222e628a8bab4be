"""Stock history matched with orders: stock-outs, stock at order time, turnover.

Snapshots and orders are first combined per part, warehouse and day (or month). What
then has to lie in one task is one part's days in one warehouse: bounded by the
calendar, however many orders a part gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ("part_name", "warehouse_id")


def _known_stock(snapshots: DataFrame) -> DataFrame:
    """Dated snapshots with a stock value; repeated rows count once."""
    known = snapshots.where("snapshot_date is not null and warehouse_inventory is not null")
    return known.groupBy(*PLACE, F.col("snapshot_date").alias("day")).agg(F.max("warehouse_inventory").alias("stock"))


def stockout_impact(snapshots: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per stock-out with the orders placed from its first to its last day.

    A stock-out is a run of successive snapshots of a part in a warehouse with a stock
    of exactly 0; days without a known stock don't end it. Orders are summed along each
    part's days, so the orders of a stock-out are the difference of two sums.
    """
    ordered = shipments.groupBy(*PLACE, F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("quantity")
    )
    days = (
        _known_stock(snapshots).unionByName(ordered, allowMissingColumns=True)
        .groupBy(*PLACE, "day")
        .agg(F.max("stock").alias("stock"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    )
    along = Window.partitionBy(*PLACE).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    empty, stocked = F.col("stock") == 0, F.col("stock") != 0
    # The snapshot that ends a run still has the run's number.
    runs = days.select(
        *PLACE, "day", "stock", "orders", "quantity",
        F.coalesce(F.count_if(stocked).over(before), F.lit(0)).alias("run"),
        F.sum("orders").over(along).alias("all_orders"),
        F.sum("quantity").over(along).alias("all_quantity"),
    ).where("stock is not null")

    def during(total: str, own: str) -> Column:
        last = F.max(F.when(empty, F.col(total)))
        return (last - F.min(F.when(empty, F.col(total) - F.col(own)))).cast("bigint").alias("orders" if own == "orders" else "ordered_quantity")

    found = runs.groupBy(*PLACE, "run").agg(
        F.min(F.when(empty, F.col("day"))).alias("first_day"),
        F.max(F.when(empty, F.col("day"))).alias("last_day"),
        F.max(F.when(stocked, F.col("day"))).alias("restocked_on"),
        during("all_orders", "orders"),
        during("all_quantity", "quantity"),
    )
    return found.where("first_day is not null").drop("run")


def stock_at_order(snapshots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every shipment with the stock last known on its order date.

    The latest snapshot is looked up once per part, warehouse and order date, walking
    along the days of both; the shipments then join it on equal keys.
    """
    asked = shipments.select(*PLACE, F.col("order_date").alias("day")).dropna().distinct()
    known = _known_stock(snapshots).withColumn("seen", F.struct(F.col("day").alias("snapshot_date"), F.col("stock").alias("stock_units")))
    days = known.drop("stock").unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # On the same day the snapshot comes first, as it counts for that day's orders.
    along = Window.partitionBy(*PLACE).orderBy("day", F.col("asked").asc_nulls_first())
    latest = days.withColumn("seen", F.last("seen", ignorenulls=True).over(along)).where("asked")
    latest = latest.select(*PLACE, F.col("day").alias("order_date"), "seen.*")
    joined = shipments.join(latest, [*PLACE, "order_date"], "left")
    return joined.select(
        "shipment_id", *PLACE, "order_date", "quantity", "snapshot_date", "stock_units", (F.col("stock_units") >= F.col("quantity")).alias("could_fill")
    )


def monthly_stock_turnover(snapshots: DataFrame, shipments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean stock, its value and the units shipped from it, per month and part family.

    The means are taken per part, warehouse and month, then summed. A snapshot without
    a unit cost is valued at the catalog's.
    """
    parts = catalog.groupBy("part_name").agg(F.min_by(F.struct("part_family", "unit_cost"), "part_id").alias("part"))
    month = lambda day: F.trunc(day, "month").alias("month_start")
    dated = snapshots.where("snapshot_date is not null and warehouse_inventory is not null").distinct()
    value = F.col("warehouse_inventory") * F.coalesce("inventory_cost_per_unit", "part.unit_cost")
    held = (
        dated.join(parts, "part_name", "left")
        .groupBy(*PLACE, month("snapshot_date"), "part.part_family")
        .agg(F.avg("warehouse_inventory").alias("units"), F.avg(value).alias("value"))
    )
    shipped = shipments.groupBy(*PLACE, month("shipment_date")).agg(F.sum("quantity").alias("shipped"))
    totals = held.join(shipped, [*PLACE, "month_start"], "left").groupBy("month_start", "part_family").agg(
        F.sum("units").alias("avg_stock_units"), F.sum("value").alias("avg_stock_value"), F.coalesce(F.sum("shipped"), F.lit(0)).cast("bigint").alias("shipped_units")
    )
    return totals.withColumn("turnover", F.when(F.col("avg_stock_units") > 0, F.col("shipped_units") / F.col("avg_stock_units")))
