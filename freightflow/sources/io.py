"""Parquet sinks.

Every sink writes whole datasets or whole partitions in overwrite mode, or
appends to an append-only log, so a rerun of the same step replaces its own
output instead of adding to it, and a step that died half way is repaired by
running it again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from freightflow.operators.validate import conform_by_name


def overwrite_parquet(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the dataset at ``path`` (created when absent)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df``; others stay as they are.
    Rerunning a day therefore rewrites that day and nothing else.

    A ``rebalance`` on the partition columns lets AQE give each partition
    value one writer (few files per day) while splitting a skewed value over
    several writers, so one huge day is not written by a single task."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The dataset at ``path``; None when there is none or it has no files yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def clear_partitions(spark: SparkSession, path: str, column: str, days: DataFrame) -> None:
    """Empty the partitions of ``path`` whose value of ``column`` is in ``days`` (one
    column). Replacing partitions can't do that, since it only touches those that
    have new rows. The days are bounded by the calendar."""
    stored = read_or_none(spark, path)
    if stored is None:
        return
    named = days.toDF(column)
    empty = stored.drop(column).limit(0)
    for row in stored.select(column).distinct().join(named, column, "left_semi").collect():
        overwrite_parquet(empty, f"{path.rstrip('/')}/{column}={row[0]}")


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to an append-only log (created when absent)."""
    df.write.mode("append").parquet(path)


def write_quarantine(rejects: DataFrame, path: str, run_date: str) -> str:
    """Store one run date's rejects under ``run_date=<date>``, replacing any
    earlier rejects of the same date, even when there are none now."""
    target = f"{path.rstrip('/')}/run_date={run_date}"
    overwrite_parquet(rejects, target)
    return target


def full_refresh_load(df: DataFrame, path: str, schema) -> int:
    """Conform ``df`` to ``schema`` by column name (ignoring case), replace the
    table at ``path`` with it, and return the rows now in the table. Running it
    again, or after the table was damaged, restores the same content."""
    overwrite_parquet(conform_by_name(df, schema), path)
    return df.sparkSession.read.parquet(path).count()
