"""Distinct shipments of any period from stored daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.sources.runs import DayRuns, with_load_date

#: Registers of a sketch as a power of two. The standard error of a merged estimate is
#: 1.04 / sqrt(2**14), 0.8 %, so that 5 % lies six of them away.
SKETCH_BITS = 14


def day_summaries(dated: DataFrame) -> DataFrame:
    """(load_date, group_type, group_value, row_count, ids): per load day the rows and a
    mergeable sketch of the ids in total, per carrier and per warehouse."""
    groups = F.array(
        F.struct(F.lit("total").alias("group_type"), F.lit(None).cast("string").alias("group_value")),
        F.struct(F.lit("carrier").alias("group_type"), F.col("carrier_name").alias("group_value")),
        F.struct(F.lit("warehouse").alias("group_type"), F.col("warehouse_id").alias("group_value")),
    )
    named = F.filter(groups, lambda g: (g["group_type"] == "total") | g["group_value"].isNotNull())
    rows = dated.select("load_date", "shipment_id", F.explode(named).alias("g"))
    return rows.groupBy("load_date", "g.group_type", "g.group_value").agg(
        F.count(F.lit(1)).alias("row_count"), F.hll_sketch_agg("shipment_id", F.lit(SKETCH_BITS)).alias("ids")
    )


class ShipmentSummaries:
    """Daily summaries of landed shipments kept under ``work``."""

    def __init__(self, spark: SparkSession, work: str):
        self.runs = DayRuns(spark, work)

    def update(self, landed: DataFrame) -> None:
        """Summarise the days of ``landed`` that are new or have gained rows."""
        dated = with_load_date(landed)
        days = self.runs.changed_days(dated)
        if days:
            self.runs.write("summaries", day_summaries(dated.where(F.col("load_date").isin(list(days)))))
            self.runs.finish(days)

    def distinct_shipments(self, first_day: dt.date | str | None = None, last_day: dt.date | str | None = None) -> DataFrame:
        """Rows and estimated distinct ids per group from ``first_day`` to ``last_day``,
        both included and by default all days. Landed rows aren't read."""
        days = self.runs.by_day("summaries")
        if first_day is not None:
            days = days.where(F.col("load_date") >= F.lit(first_day).cast("date"))
        if last_day is not None:
            days = days.where(F.col("load_date") <= F.lit(last_day).cast("date"))
        merged = days.groupBy("group_type", "group_value").agg(F.sum("row_count").alias("row_count"), F.hll_union_agg("ids").alias("ids"))
        # A period without rows still has a total.
        total = days.sparkSession.createDataFrame([("total",)], "group_type string").join(merged.where("group_type = 'total'"), "group_type", "left")
        both = merged.where("group_type != 'total'").unionByName(total)
        return both.select(
            "group_type", "group_value",
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            F.coalesce(F.hll_sketch_estimate("ids"), F.lit(0)).alias("approx_distinct_ids"),
        )
