"""Surrogate keys, seeded key sampling and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def surrogate_key(natural) -> Column:
    """Lower-case hex MD5 of the natural key's UTF-8 bytes; NULL stays NULL."""
    return F.md5(F.col(natural) if isinstance(natural, str) else natural)


def sample_point(key, seed: int = 42) -> Column:
    """A stable point in [0, 1) for a key: the first 8 hex digits of
    md5('<seed>:<key>') read as an unsigned integer over 2^32. Every copy of a
    key gets the same point, and any engine with MD5 reproduces it."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def hour_boundaries_crossed(start, end) -> Column:
    """Whole clock hours between two wall-clock times after truncating both to
    the hour (10:59 -> 11:01 is 1). Computed from calendar days and hours, so no
    time zone is involved."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s)) * 24 + F.hour(e) - F.hour(s)
