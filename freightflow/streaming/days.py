"""Load-day bookkeeping for streams: which days have rows that aren't processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pending_days(arrived: DataFrame, processed: DataFrame | None, include_last: bool) -> DataFrame:
    """Days whose number of arrived rows differs from the number processed.

    Both frames have the columns load_date and rows, one row per day; ``processed``
    is None before the first run. A day is left for later while it is the latest
    one, unless ``include_last`` (the stream has ended). When more rows of a
    processed day arrive, it becomes pending again."""
    days = arrived
    if not include_last:
        latest = arrived.agg(F.max("load_date")).scalar()
        days = days.where(F.col("load_date") < latest)
    if processed is not None:
        done = processed.select("load_date", F.col("rows").alias("done"))
        days = days.join(done, "load_date", "left").where(~F.col("rows").eqNullSafe(F.col("done")))
    return days.select("load_date")
