"""Drift monitoring of daily batches as they complete in the stream.

Profiles are mergeable: a row count, per-column NULL counts and a set of
statuses. Each micro-batch stores partial profiles per load day; a complete
day's profile is the merge of its partials, appended (per day, replaced on
rerun) to the profile history. Findings compare each stored day with the
previous stored day, exactly as the batch job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators.drift import (
    CATEGORY_COLUMN,
    MONITORED_NULLABLE,
    consecutive_pairs,
    drift_findings,
)
from freightflow.sources.io import overwrite_parquet, read_or_none, replace_partitions
from freightflow.sources.tables import LOAD_STAMP
from freightflow.streaming.common import landed_stream, run_available
from freightflow.streaming.days import pending_days


class StreamingDriftMonitor:
    def __init__(self, spark: SparkSession, work: str, columns):
        self.spark = spark
        self.work = work.rstrip("/")
        self.partials = f"{self.work}/partials"
        self.history = f"{self.work}/profile_history"
        lower = {c.lower(): c for c in columns}
        self.monitored = [m for m in MONITORED_NULLABLE if m in lower]
        self.category = lower.get(CATEGORY_COLUMN)
        self.column_names = sorted(c.lower() for c in columns if c != LOAD_STAMP)

    def partial_profiles(self, batch: DataFrame) -> DataFrame:
        statuses = (
            F.collect_set(self.category) if self.category else F.array().cast("array<string>")
        )
        return batch.groupBy(F.to_date(LOAD_STAMP).alias("load_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(m).isNull()).alias(f"nulls_{m}") for m in self.monitored],
            statuses.alias("statuses"),
        )

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_parquet(self.partial_profiles(batch), f"{self.partials}/batch={batch_id}")
        self.finalize(include_last=False)

    def finalize(self, include_last: bool) -> None:
        partials = read_or_none(self.spark, self.partials)
        if partials is None:
            return
        counts = partials.groupBy("load_date").agg(F.sum("rows").alias("rows"))
        history = read_or_none(self.spark, self.history)
        done = None if history is None else history.select("load_date", F.col("row_count").alias("rows"))
        days = pending_days(counts, done, include_last)
        if days.isEmpty():
            return
        chosen = partials.join(F.broadcast(days), "load_date", "left_semi")
        merged = chosen.groupBy("load_date").agg(
            F.sum("rows").alias("row_count"),
            *[F.sum(f"nulls_{m}").alias(f"nulls_{m}") for m in self.monitored],
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("statuses")))).alias(
                "distinct_statuses"
            ),
        )
        rates = F.map_from_arrays(
            F.array(*[F.lit(m) for m in self.monitored]).cast("array<string>"),
            F.array(
                *[
                    F.coalesce(
                        F.try_divide(F.col(f"nulls_{m}").cast("double"), F.col("row_count").cast("double")),
                        F.lit(0.0),
                    )
                    for m in self.monitored
                ]
            ).cast("array<double>"),
        )
        profiles = merged.select(
            "load_date",
            F.col("row_count").cast("bigint").alias("row_count"),
            rates.alias("null_rates"),
            "distinct_statuses",
            F.array(*[F.lit(c) for c in self.column_names]).cast("array<string>").alias("columns"),
        )
        replace_partitions(profiles, self.history, ["load_date"])

    def findings(self) -> DataFrame:
        history = self.spark.read.parquet(self.history)
        return drift_findings(consecutive_pairs(history, "load_date"), ids=["load_date"])

    def run(self, stream: DataFrame) -> DataFrame:
        run_available(stream, self.handle_batch, f"{self.work}/_checkpoint", "drift_monitor")
        self.finalize(include_last=True)
        return self.findings()


def streaming_drift_monitor(spark: SparkSession, root: str, work: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    stream = landed_stream(spark, root, "shipments_raw", max_files_per_trigger)
    return StreamingDriftMonitor(spark, work, stream.columns).run(stream)
