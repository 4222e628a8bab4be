"""Wall-clock times as literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.datetime | str | Column | None) -> Column:
    """``value`` as a timestamp without zone. A datetime goes in as text: as a
    literal of its own it would be shifted by the zone of the client machine."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return (value if isinstance(value, Column) else F.lit(value)).cast("timestamp_ntz")
