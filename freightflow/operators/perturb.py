"""Seeded perturbations of a landed table, used to prove that each drift
monitor fires. Each is a pure transformation: apply it to a copy of a real
table, profile the result and compare.

Sampling is by key, not by row: a row's point is ``sample_point(seed, id)``,
so every copy of an id shares its fate and any engine with MD5 reproduces the
sample. Rows with a NULL id are never sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.functions.keys import sample_point


def drop_rows(df: DataFrame, fraction: float = 0.8, seed: int = 42,
              key: str = "shipment_id") -> DataFrame:
    """Remove the rows whose key point is below ``fraction`` (about that share)."""
    k = F.col(key)
    return df.where(k.isNull() | (sample_point(k, seed) >= F.lit(fraction)))


def null_out(df: DataFrame, column: str = "carrier_name", fraction: float = 0.15,
             seed: int = 42, key: str = "shipment_id") -> DataFrame:
    """Set ``column`` to NULL on rows whose key point is below ``fraction``."""
    k = F.col(key)
    hit = k.isNotNull() & (sample_point(k, seed) < F.lit(fraction))
    return df.withColumn(column, F.when(hit, F.lit(None)).otherwise(F.col(column)))


def relabel_rows(df: DataFrame, column: str = "status", value: str = "returned",
                 count: int = 100, key: str = "shipment_id") -> DataFrame:
    """Give ``value`` in ``column`` to every row of the ``count`` smallest
    distinct non-NULL keys (code-point order). The chosen keys are a top-k
    (each task keeps only its k smallest), so the broadcast holds at most
    ``count`` rows."""
    chosen = (
        df.select(key).where(F.col(key).isNotNull()).distinct()
        .orderBy(key).limit(count)
        .select(key, F.lit(True).alias("_ff_chosen"))
    )
    cols = df.columns
    tagged = df.join(F.broadcast(chosen), key, "left")
    return tagged.select(
        *[
            F.when(F.col("_ff_chosen"), F.lit(value)).otherwise(F.col(c)).alias(c)
            if c == column else F.col(c)
            for c in cols
        ]
    )


def drop_column(df: DataFrame, column: str = "carrier_name") -> DataFrame:
    """A destructive schema change: the column is gone."""
    return df.drop(column)


def add_column(df: DataFrame, column: str = "tracking_pin", dtype: str = "string") -> DataFrame:
    """An additive schema change: a new column, NULL in every row."""
    return df.withColumn(column, F.lit(None).cast(dtype))


# Scenario name -> perturbation with its default parameters.
SCENARIOS = {
    "row_drop": drop_rows,
    "null_spike": null_out,
    "new_status": relabel_rows,
    "drop_column": drop_column,
    "add_column": add_column,
}
