"""The narrative report log: append, latest per type, history of one type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightflow.functions.times import wall_time


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def stamp_reports(reports: DataFrame, run_ts) -> DataFrame:
    """(run_ts, report_type, content) rows stamped with ``run_ts``."""
    return reports.select(
        wall_time(run_ts).alias("run_ts"), "report_type", "content"
    )


def append_reports(reports: DataFrame, target: str, run_ts) -> DataFrame:
    """Append the stamped reports to the log at ``target`` (created when
    absent; earlier rows are never rewritten) and return the log."""
    stamp_reports(reports, run_ts).write.mode("append").parquet(target)
    return reports.sparkSession.read.parquet(target)


def _newest_first_key():
    # Orders newest run_ts first, then content ascending with NULL last;
    # run_ts enters as negated microseconds since the epoch (no time zone).
    return F.struct(
        (-F.timestamp_diff("MICROSECOND", _epoch(), F.col("run_ts"))).alias("k"),
        F.col("content").isNull().alias("n"),
        F.col("content").alias("c"),
    )


def latest_reports(log: DataFrame) -> DataFrame:
    """Per report type, the newest row; among equal run_ts the smallest content
    in code-point order, NULL last. A grouped ``min`` over an ordering struct:
    partial aggregation, so a type with millions of rows is reduced map-side."""
    best = log.groupBy("report_type").agg(
        F.min(F.struct(_newest_first_key().alias("o"), "run_ts", "content")).alias("_b")
    )
    return best.select("report_type", "_b.run_ts", "_b.content").orderBy("report_type")


def report_history(log: DataFrame, report_type: str = "quality_review", limit: int = 10) -> DataFrame:
    """The newest ``limit`` rows of one type, newest first (ties: content
    ascending, NULL last), numbered from 1. A top-k: each task keeps its own
    ``limit`` best rows, so the numbering window sees at most ``limit`` rows."""
    order = [F.desc("run_ts"), F.asc_nulls_last("content")]
    top = log.where(F.col("report_type") == report_type).orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("history_rank"), "run_ts", "report_type", "content"
    )
