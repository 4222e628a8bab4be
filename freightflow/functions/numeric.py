"""Exact rounding of published figures.

Ratios and means are built from integer counts and rounded half away from zero
with integer arithmetic, so 100 * 7501 / 20028 rounds the same way on every
engine and for every partitioning. Money means go through decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONEY = "decimal(38,10)"


def ratio_half_up(num: Column, den: Column, multiplier: int = 100, scale: int = 1) -> Column:
    """``multiplier * num / den`` rounded half away from zero to ``scale``
    decimals, as a double; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are integer aggregates. With f = 10**scale the result is
    sign(num) * floor((2*m*f*|num| + den) / (2*den)) / f, evaluated on longs; the
    floor is exact because the dividend is made a multiple of the divisor.
    """
    f = 10**scale
    n = F.abs(num).cast("long") * F.lit(2 * multiplier * f) + den.cast("long")
    d = den.cast("long") * F.lit(2)
    whole = ((n - F.pmod(n, d)) / d).cast("long")
    return F.when(den > 0, (F.signum(num) * whole / F.lit(float(f))).cast("double"))


def mean_half_up(values: Column, scale: int = 1) -> Column:
    """Aggregate: mean of an integer column rounded half away from zero;
    NULL when no value is present."""
    return ratio_half_up(F.sum(values), F.count(values), multiplier=1, scale=scale)


def money_mean_half_up(values: Column, scale: int = 2) -> Column:
    """Aggregate: mean of a double money column, summed as decimals and rounded
    half up to ``scale`` decimals. A NaN makes the mean NaN, an infinity makes
    it that infinity (both signs together make NaN), as float arithmetic would."""
    inf = float("inf")
    finite = F.when(~F.isnan(values) & (F.abs(values) != F.lit(inf)), values)
    money = finite.try_cast(_MONEY)
    # A value too large for exact money arithmetic makes the mean a plain one.
    exact = F.when(F.count(money) == F.count(finite), F.round(F.try_avg(money), scale).cast("double"))
    exact = F.coalesce(exact, F.round(F.avg(finite), scale))
    has_nan = F.max(F.isnan(values))
    has_pos = F.max(values == F.lit(inf))
    has_neg = F.max(values == F.lit(-inf))
    return (
        F.when(has_nan | (has_pos & has_neg), F.lit(float("nan")))
        .when(has_pos, F.lit(inf))
        .when(has_neg, F.lit(-inf))
        .otherwise(exact)
    )
