"""Drift monitoring of landed batches against the stored profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators.drift import (
    drift_findings,
    pair_profiles,
    previous_profile,
    profile_batch,
)
from freightflow.operators.perturb import SCENARIOS
from freightflow.functions.times import wall_time
from freightflow.session import new_workspace
from freightflow.sources.io import append_parquet, overwrite_parquet

DEFAULT_FEED = "shipments/region-0001"


def stamped_profile(profile: DataFrame, run_id: int, feed: str, run_ts) -> DataFrame:
    """A profile row in the history layout."""
    return profile.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(feed).alias("feed"),
        wall_time(run_ts).alias("run_ts"),
        "row_count",
        "null_rates",
        "distinct_statuses",
        "columns",
    )


def append_profile(batch: DataFrame, history_path: str, run_id: int, feed: str, run_ts) -> DataFrame:
    """Profile ``batch`` and append it, stamped, to the history at
    ``history_path`` (created when absent, never rewritten). Returns the
    history after the append."""
    append_parquet(stamped_profile(profile_batch(batch), run_id, feed, run_ts), history_path)
    return batch.sparkSession.read.parquet(history_path)


def latest_load_day(landed: DataFrame, newest=None) -> DataFrame:
    """The rows loaded on the latest load day (calendar day of loaded_at), or on
    the day of ``newest`` where the caller knows the latest stamp already.

    The day's start is a scalar subquery evaluated once; the filter is a
    half-open range on loaded_at itself (not a function of it), so it is a
    plain comparison that Parquet row-group statistics can skip on."""
    if newest is None:
        start = landed.agg(F.max(F.to_date("loaded_at")).cast("timestamp_ntz")).scalar()
    else:
        start = F.to_date(wall_time(newest)).cast("timestamp_ntz")
    stamp = F.col("loaded_at")
    return landed.where((stamp >= start) & (stamp < start + F.expr("INTERVAL 1 DAY")))


def drift_monitor_run(spark: SparkSession, batch: DataFrame, history_path: str, findings_path: str,
                      feed: str, run_id: int, run_ts) -> DataFrame:
    """Compare ``batch`` with the newest stored profile of ``feed`` before
    ``run_ts``, store the findings, then append the batch's profile to the
    history. The findings are written before the append, so they always
    describe the previous profile, never the one just stored. Never fails the
    batch: a missing monitored column is a finding, not an error. The batch is
    read once: its one-row profile is stored first, and both steps start from it."""
    history = spark.read.parquet(history_path).where(F.col("feed") == feed)
    previous = previous_profile(history, before=run_ts)
    profile_path = f"{new_workspace(spark, 'batch-profile')}/profile"
    overwrite_parquet(profile_batch(batch), profile_path)
    current = spark.read.parquet(profile_path)
    findings = drift_findings(pair_profiles(current, previous), ids=[])
    overwrite_parquet(findings, findings_path)
    append_parquet(stamped_profile(current, run_id, feed, run_ts), history_path)
    return spark.read.parquet(findings_path)


def findings_by_load_day(landed: DataFrame) -> DataFrame:
    """Profile every load day in one grouped aggregate and compare each day
    with the previous load day present."""
    from freightflow.operators.drift import consecutive_pairs

    with_day = landed.withColumn("load_date", F.to_date("loaded_at"))
    profiles = profile_batch(with_day, group_by=["load_date"])
    return drift_findings(consecutive_pairs(profiles, "load_date"), ids=["load_date"])


def perturbation_findings(landed: DataFrame) -> DataFrame:
    """Each perturbation scenario (default parameters) against the untouched
    table: (scenario, check_name, column_name, value, previous_value,
    current_value). The untouched table is profiled once for all scenarios."""
    untouched = profile_batch(landed)
    frames = []
    for name, perturb in SCENARIOS.items():
        current = profile_batch(perturb(landed))
        found = drift_findings(pair_profiles(current, untouched), ids=[])
        frames.append(found.select(F.lit(name).alias("scenario"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
