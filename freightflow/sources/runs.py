"""Results per load day, kept between the runs of a job.

A job that works through landed days writes the output of each run into a folder of
its own and logs the days last. So a run that died left no trace that readers see:
the next one takes its number and replaces its folders. When a day is worked through
again, its newest run counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.sources.io import overwrite_parquet, read_or_none
from freightflow.sources.tables import LOAD_STAMP


def with_load_date(landed: DataFrame) -> DataFrame:
    """Landed rows with the calendar day on which they arrived."""
    return landed.withColumn("load_date", F.to_date(LOAD_STAMP))


class DayRuns:
    """The log of load days under ``path`` and the outputs written beside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> DataFrame | None:
        """(load_date, rows, full, run) of all finished runs; None before the first."""
        return read_or_none(self.spark, f"{self.path}/days")

    def last_run(self) -> int:
        log = self.log()
        return (log.agg(F.max("run")).first()[0] if log is not None else None) or 0

    def latest(self) -> DataFrame | None:
        """(load_date, run, rows): the run that counts for each day."""
        log = self.log()
        if log is None:
            return None
        return log.groupBy("load_date").agg(F.max("run").alias("run"), F.max_by("rows", "run").alias("rows"))

    def changed_days(self, dated: DataFrame) -> dict[dt.date, tuple[int, bool]]:
        """Days of ``dated`` (rows with a load_date) that are new or have another number
        of rows than when they were last worked through: {day: (rows, seen before)}.

        Landed rows never change, so the number of rows tells whether a day has
        gained some, and only the load stamp is read. The days are bounded by the
        calendar. Rows without a load stamp belong to no day.
        """
        counts = dated.where("load_date is not null").groupBy("load_date").agg(F.count(F.lit(1)).alias("now"))
        latest = self.latest()
        if latest is None:
            return {r.load_date: (r.now, False) for r in counts.collect()}
        both = counts.join(F.broadcast(latest), "load_date", "left")
        return {r.load_date: (r.now, r.run is not None) for r in both.where("rows is null or rows != now").collect()}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one output of the run that is under way; returns it read back."""
        target = f"{self.path}/{name}/run={self.last_run() + 1}"
        overwrite_parquet(df, target)
        return self.spark.read.schema(df.schema).parquet(target)

    def finish(self, days: dict[dt.date, tuple[int, bool]], full: bool = False) -> None:
        """Log the days of the run, which makes its outputs count. ``full`` marks a run
        whose outputs replace those of all runs before."""
        rows = [(day, count, full) for day, (count, _) in days.items()]
        log = self.spark.createDataFrame(rows, "load_date date, rows bigint, full boolean")
        overwrite_parquet(log.coalesce(1), f"{self.path}/days/run={self.last_run() + 1}")

    def by_day(self, name: str) -> DataFrame:
        """The rows of an output with a load_date, each day from the run that counts."""
        rows = self.spark.read.parquet(f"{self.path}/{name}")
        return rows.join(F.broadcast(self.latest().select("load_date", "run")), ["load_date", "run"]).drop("run")
