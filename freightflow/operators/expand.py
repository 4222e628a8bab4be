"""Row expansion: shipment milestones and the dense snapshot key grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.operators.star import STAGES

# Milestones per status: delivered shipments pass every stage, delayed ones
# the first four, every other status (NULL included) the first five.
DELIVERED_STAGES = 6
DELAYED_STAGES = 4
OTHER_STAGES = 5


def _milestone_plan(shipments: DataFrame) -> DataFrame:
    """Per shipment: start (order-date midnight), span in seconds to the end
    date's midnight, and its stage list (4, 5 or 6 stages by status)."""
    status = F.col("status")
    n = (
        F.when(status == "delivered", F.lit(DELIVERED_STAGES))
        .when(status == "delayed", F.lit(DELAYED_STAGES))
        .otherwise(F.lit(OTHER_STAGES))
    )
    end = F.when(
        status == "delivered",
        F.coalesce(F.col("actual_delivery_date"), F.col("promised_delivery_date")),
    ).otherwise(F.col("promised_delivery_date"))
    end = F.when(
        end.isNull() | (end <= F.col("order_date")), F.date_add(F.col("order_date"), 1)
    ).otherwise(end)
    stages = F.array(*[F.lit(s) for s in STAGES])
    return shipments.select(
        "shipment_id",
        F.col("order_date").cast("timestamp_ntz").alias("_start"),
        (F.datediff(end, F.col("order_date")).cast("long") * 86400).alias("_span"),
        F.slice(stages, 1, n).alias("_stages"),
    )


def _milestone_time(i) -> F.Column:
    offset = (F.col("_span") * i / (F.size("_stages") - 1)).cast("long")
    return F.timestamp_add("SECOND", offset, F.col("_start"))


def expand_milestones(shipments: DataFrame) -> DataFrame:
    """One row per shipment and planned milestone, evenly spaced in time.

    A delivered shipment ends at its actual delivery date (promised when
    absent); any other ends at the promised date; an end that is NULL or not
    after the order date becomes order date + 1 day. Milestone i of n lies at
    order-date midnight + i/(n-1) of the span to end-date midnight, which is a
    whole number of seconds since 86,400 divides by 3, 4 and 5. The expansion
    is a ``posexplode`` of a per-row array: narrow, no shuffle.
    """
    exploded = _milestone_plan(shipments).select(
        "shipment_id", "_start", "_span", "_stages",
        F.posexplode("_stages").alias("event_sequence", "event_status"),
    )
    return exploded.select(
        "shipment_id",
        "event_status",
        _milestone_time(F.col("event_sequence")).alias("event_ts"),
        F.col("event_sequence").cast("int").alias("event_sequence"),
    )


def milestone_pairs(shipments: DataFrame) -> DataFrame:
    """Consecutive milestone pairs of each shipment, generated from the
    shipment row itself: (transition 'a -> b', start time, next time).

    Every pair of a shipment's milestones is known from its own row, so no
    window over the expanded events (and no shuffle by shipment) is needed."""
    plan = _milestone_plan(shipments)
    pairs = plan.select(
        "_start", "_span", "_stages",
        F.posexplode(F.slice("_stages", 1, F.size("_stages") - 1)).alias("_i", "_from"),
    )
    return pairs.select(
        F.concat_ws(" -> ", F.col("_from"), F.element_at("_stages", F.col("_i") + 2)).alias(
            "transition"
        ),
        _milestone_time(F.col("_i")).alias("event_ts"),
        _milestone_time(F.col("_i") + 1).alias("next_ts"),
    )


def snapshot_grid(parts: DataFrame, warehouses: DataFrame, end_date: str = "2025-12-31",
                  days: int = 730, broadcast_limit: int = 100_000) -> DataFrame:
    """Every (day, part, warehouse) a complete snapshot history must hold, for
    the ``days`` days ending at ``end_date`` inclusive.

    The output is the product of its three inputs by definition, so its cost is
    its own size. Part x warehouse pairs are built first: the distinct warehouse
    list is counted and broadcast only when it holds at most
    ``broadcast_limit`` rows, otherwise both sides are shuffled. Each pair is
    then exploded into its days with ``sequence``, a narrow per-row generator.
    """
    end = F.lit(end_date).cast("date")
    part_names = parts.select("part_name").where(F.col("part_name").isNotNull()).distinct()
    sites = warehouses.select("warehouse_id").where(F.col("warehouse_id").isNotNull()).distinct()
    if sites.count() <= broadcast_limit:
        sites = F.broadcast(sites)
    pairs = part_names.crossJoin(sites)
    return pairs.select(
        F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("snapshot_date"),
        "part_name",
        "warehouse_id",
    )


def snapshot_coverage(stg_inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per warehouse and day between the first and last snapshot date: how
    many catalog parts a complete history holds (parts_expected), how many
    have a snapshot (parts_present) and how many are missing.

    Days without any snapshot are included: each warehouse row is exploded
    into the day range (two scalar subqueries), so the dense day x warehouse
    frame is generated per row instead of joined, and the part dimension of
    the grid is never materialised."""
    dated = stg_inventory.where(F.col("snapshot_date").isNotNull() & F.col("warehouse_id").isNotNull())
    names = catalog.select("part_name").where(F.col("part_name").isNotNull()).distinct()
    expected = names.agg(F.count(F.lit(1))).scalar()
    first_day = dated.agg(F.min("snapshot_date")).scalar()
    last_day = dated.agg(F.max("snapshot_date")).scalar()
    days = (
        dated.select("warehouse_id").distinct()
        .select("warehouse_id", F.explode(F.sequence(first_day, last_day)).alias("snapshot_date"))
    )
    present = (
        dated.join(names, "part_name", "left_semi")
        .groupBy("snapshot_date", "warehouse_id")
        .agg(F.count_distinct("part_name").alias("parts_present"))
    )
    return (
        days.join(present, ["snapshot_date", "warehouse_id"], "left")
        .select(
            "snapshot_date",
            "warehouse_id",
            expected.alias("parts_expected"),
            F.coalesce(F.col("parts_present"), F.lit(0)).cast("bigint").alias("parts_present"),
        )
        .withColumn("parts_missing", F.col("parts_expected") - F.col("parts_present"))
        .orderBy("snapshot_date", "warehouse_id")
    )
