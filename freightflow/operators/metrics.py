"""Delivery, carrier, stock and forecast metrics.

Overall figures are one global aggregate each (partial aggregation per task,
one tiny final merge). Per-carrier figures aggregate the fact by its carrier
surrogate key first and only then attach the carrier name, so the fact is
never shuffled: only one partial row per task and key crosses the network,
however skewed the carriers are.

Percentages are built from integer counts and rounded half away from zero to
one decimal exactly; the mean cost goes through decimals and is rounded half
up to two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightflow.functions.keys import hour_boundaries_crossed
from freightflow.functions.numeric import mean_half_up, money_mean_half_up, ratio_half_up


def _delivered():
    return F.col("status") == "delivered"


def _otif(delivered_on_time, delivered):
    return ratio_half_up(delivered_on_time, delivered)


def otif_pct(fact: DataFrame) -> DataFrame:
    """100 x delivered-and-on-time rows / delivered rows; NULL when nothing is
    delivered. A delivered row without an actual date counts below only."""
    return fact.agg(
        _otif(
            F.count_if(_delivered() & F.col("is_on_time")), F.count_if(_delivered())
        ).alias("otif_pct")
    )


def avg_lead_time_days(fact: DataFrame) -> DataFrame:
    """Mean of the non-NULL lead times, any status, negatives included."""
    return fact.agg(mean_half_up(F.col("lead_time_days")).alias("avg_lead_time_days"))


def delay_rate_pct(fact: DataFrame) -> DataFrame:
    """100 x rows with status exactly 'delayed' / all rows; NULL when empty."""
    return fact.agg(
        ratio_half_up(F.count_if(F.col("status") == "delayed"), F.count(F.lit(1))).alias(
            "delay_rate_pct"
        )
    )


def stockout_rate_pct(inventory_fact: DataFrame) -> DataFrame:
    """Share of rows on the globally latest snapshot date with exactly 0 units.

    The latest date is a scalar subquery, evaluated once; the filter on it is a
    plain predicate on the date column, so a date-partitioned table is pruned
    to one partition."""
    latest = inventory_fact.agg(F.max("snapshot_date")).scalar()
    on_latest = inventory_fact.where(F.col("snapshot_date") == latest)
    return on_latest.agg(
        ratio_half_up(
            F.count_if(F.col("warehouse_inventory") == 0), F.count(F.lit(1))
        ).alias("stockout_rate_pct")
    )


def headline_metrics(fact: DataFrame, inventory_fact: DataFrame) -> DataFrame:
    """One row: otif_pct, avg_lead_time_days, delay_rate_pct over the shipment
    fact (rows with NULL keys included) and stockout_rate_pct over the snapshot
    fact. One aggregate per fact; the stock figure joins as a scalar subquery."""
    shipments = fact.agg(
        _otif(F.count_if(_delivered() & F.col("is_on_time")), F.count_if(_delivered())).alias(
            "otif_pct"
        ),
        mean_half_up(F.col("lead_time_days")).alias("avg_lead_time_days"),
        ratio_half_up(F.count_if(F.col("status") == "delayed"), F.count(F.lit(1))).alias(
            "delay_rate_pct"
        ),
    )
    stock = stockout_rate_pct(inventory_fact).scalar()
    return shipments.select("*", stock.alias("stockout_rate_pct"))


def _per_carrier(fact: DataFrame, carriers: DataFrame | None, measures: dict) -> DataFrame:
    """Aggregate ``measures`` per carrier key, then attach the carrier name.
    Rows whose key finds no carrier (NULL keys) are left out. Without a carrier
    table ``fact`` is the staged shipments, which have the names themselves."""
    if carriers is None:
        return fact.where(F.col("carrier_name").isNotNull()).groupBy("carrier_name").agg(
            *[m.alias(name) for name, m in measures.items()]
        )
    per_key = fact.where(F.col("carrier_key").isNotNull()).groupBy("carrier_key").agg(
        *[m.alias(name) for name, m in measures.items()]
    )
    return per_key.join(carriers.select("carrier_key", "carrier_name"), "carrier_key")


def _carrier_measures():
    return {
        "_on_time": F.count_if(_delivered() & F.col("is_on_time")),
        "_delivered": F.count_if(_delivered()),
        "_delayed": F.count_if(F.col("status") == "delayed"),
        "_rows": F.count(F.lit(1)),
        "avg_cost": money_mean_half_up(F.col("cost")),
    }


def carrier_performance(fact: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Per carrier: OTIF and mean cost over all statuses, worst OTIF first
    (NULL last), then carrier name."""
    per = _per_carrier(fact, carriers, _carrier_measures())
    return per.select(
        "carrier_name",
        _otif(F.col("_on_time"), F.col("_delivered")).alias("otif_pct"),
        "avg_cost",
    ).orderBy(F.asc_nulls_last("otif_pct"), F.asc("carrier_name"))


def delay_rate_by_carrier(fact: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Per carrier: share of its rows with status 'delayed', highest first."""
    per = _per_carrier(fact, carriers, _carrier_measures())
    return per.select(
        "carrier_name", ratio_half_up(F.col("_delayed"), F.col("_rows")).alias("delay_rate_pct")
    ).orderBy(F.desc_nulls_last("delay_rate_pct"), F.asc("carrier_name"))


def carrier_scorecard(fact: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """OTIF, mean cost and delay rate per carrier from a single aggregate."""
    per = _per_carrier(fact, carriers, _carrier_measures())
    return per.select(
        "carrier_name",
        _otif(F.col("_on_time"), F.col("_delivered")).alias("otif_pct"),
        "avg_cost",
        ratio_half_up(F.col("_delayed"), F.col("_rows")).alias("delay_rate_pct"),
    ).orderBy(F.asc_nulls_last("otif_pct"), F.asc("carrier_name"))


def approx_lead_time_percentiles(fact: DataFrame, carriers: DataFrame | None = None,
                                 accuracy: int = 10000) -> DataFrame:
    """Per carrier: the exact count of known lead times and approximate p50 and
    p90, each a value that occurs among them, within 1/accuracy of its rank.
    Quantile sketches merge map-side, so a dominant carrier costs nothing."""
    lead = F.col("lead_time_days")
    measures = {
        "shipments": F.count(lead),
        "_q": F.percentile_approx(lead, [0.5, 0.9], accuracy),
    }
    per = _per_carrier(fact.where(lead.isNotNull()), carriers, measures)
    return per.select(
        "carrier_name",
        "shipments",
        F.col("_q")[0].cast("int").alias("p50_lead_time_days"),
        F.col("_q")[1].cast("int").alias("p90_lead_time_days"),
    )


def approx_daily_distinct_shipments(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per load day (calendar day of loaded_at): exact row count and a
    HyperLogLog++ estimate of distinct non-NULL shipment ids (relative
    standard deviation ``rsd``); sketches merge map-side."""
    return (
        landed.groupBy(F.to_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("shipment_id", rsd).alias("approx_distinct_ids"),
        )
        .orderBy("load_date")
    )


def transition_avg_hours(events: DataFrame) -> DataFrame:
    """Average hours between consecutive events of a shipment, per label
    'a -> b'.

    Events are ordered by sequence, then time (NULL first), then status. Hours
    count clock-hour boundaries crossed. Pairs whose next time is NULL are
    dropped; a pair whose own time is NULL keeps its label but not its hours.

    Exact copies of an event are combined first (k copies form k-1 pairs
    'x -> x' of 0 hours, then one pair to the next distinct event), so a
    shipment with many re-sent scans collapses to its distinct scans before
    the per-shipment window, and the window sees few rows per shipment.
    """
    keys = ["shipment_id", "event_sequence", "event_ts", "event_status"]
    distinct = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy("shipment_id").orderBy(
        F.asc_nulls_first("event_sequence"), F.asc_nulls_first("event_ts"),
        F.asc_nulls_first("event_status"),
    )
    ordered = distinct.select(
        "event_status",
        "event_ts",
        "_copies",
        F.lead("event_ts").over(w).alias("_next_ts"),
        F.lead("event_status").over(w).alias("_next_status"),
        F.lead(F.lit(1)).over(w).alias("_has_next"),
    )
    to_next = ordered.where(F.col("_has_next").isNotNull() & F.col("_next_ts").isNotNull()).select(
        F.concat_ws(" -> ", "event_status", "_next_status").alias("transition"),
        F.when(F.col("event_ts").isNotNull(), hour_boundaries_crossed("event_ts", "_next_ts"))
        .cast("long")
        .alias("_hours"),
        F.col("event_ts").isNotNull().cast("long").alias("_known"),
    )
    repeats = ordered.where((F.col("_copies") > 1) & F.col("event_ts").isNotNull()).select(
        F.concat_ws(" -> ", "event_status", "event_status").alias("transition"),
        F.lit(0).cast("long").alias("_hours"),
        (F.col("_copies") - 1).cast("long").alias("_known"),
    )
    pairs = to_next.unionByName(repeats)
    return (
        pairs.groupBy("transition")
        .agg(ratio_half_up(F.sum("_hours"), F.sum("_known"), multiplier=1).alias("avg_hours"))
        .orderBy("transition")
    )


def milestone_transition_avg_hours(pairs: DataFrame) -> DataFrame:
    """Mean hours per label over (transition, event_ts, next_ts) pairs whose
    times are always known; aggregated map-side by label."""
    return (
        pairs.groupBy("transition")
        .agg(
            ratio_half_up(
                F.sum(hour_boundaries_crossed("event_ts", "next_ts").cast("long")),
                F.count(F.lit(1)),
                multiplier=1,
            ).alias("avg_hours")
        )
        .orderBy("transition")
    )


def status_transition_avg_hours(status_fact: DataFrame) -> DataFrame:
    """Average hours between consecutive tracking scans, per status pair."""
    return transition_avg_hours(status_fact)


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Unrounded sum of predictions per part, largest first, then by name."""
    return (
        forecast.groupBy("part_name")
        .agg(F.sum("predicted_quantity").alias("next_7_day_total"))
        .orderBy(F.desc("next_7_day_total"), F.asc("part_name"))
    )


def top_forecast_parts(forecast: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of ``forecast_totals``; a top-k, not a full sort."""
    return forecast_totals(forecast).limit(k)


def carrier_weekly_trend(stg: DataFrame) -> DataFrame:
    """Per carrier and week (its Monday) of the shipment date: number of shipments,
    on-time share, delay rate and mean lead time. Rows without a carrier are left out."""
    week = F.date_trunc("week", "shipment_date").cast("date").alias("week_start")
    return stg.where(F.col("carrier_name").isNotNull()).groupBy("carrier_name", week).agg(
        F.count(F.lit(1)).alias("shipments"),
        _otif(F.count_if(_delivered() & F.col("is_on_time")), F.count_if(_delivered())).alias("otif_pct"),
        ratio_half_up(F.count_if(F.col("status") == "delayed"), F.count(F.lit(1))).alias("delay_rate_pct"),
        mean_half_up(F.col("lead_time_days")).alias("avg_lead_time_days"),
    )


def scan_arrival_delay(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per event hour and status: how many scans there are and how many seconds
    after the event they arrived (median, 95 and 99 %, longest), with the carrier of
    the slowest one. Scans without an event time are left out.

    ``scans`` has typed ``event_ts``; ``shipments`` gives one carrier per shipment.
    Only the slowest scans of each group are looked up there."""
    keys = ["hour_start", "event_status"]
    arrived = F.col("received_at").cast("timestamp_ntz")
    delays = scans.where(F.col("event_ts").isNotNull()).select(
        F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour_start"),
        "event_status",
        "shipment_id",
        (F.timestamp_diff("MICROSECOND", F.col("event_ts"), arrived) / 1e6).alias("delay"),
    )
    found = delays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scans"),
        *[F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY delay)").alias(f"p{p}_delay_s") for p in (50, 95, 99)],
        F.max("delay").alias("max_delay_s"),
    )
    slowest = (
        delays.join(found.select(*keys, F.col("max_delay_s").alias("delay")), [*keys, "delay"])
        .join(shipments.select("shipment_id", "carrier_name"), "shipment_id", "left")
        .groupBy(*keys)
        .agg(F.min("carrier_name").alias("slowest_carrier"))
    )
    return found.join(slowest, keys)
