"""Per-key row counts attached to every row, safe against hot keys.

A plain ``groupBy(key).count()`` joined back to the rows sends every row of a
key to one task. When one key holds a large share of the table (a blank id, a
placeholder such as 'n/a', or one massively re-sent record) that task becomes
the whole job. Here the counts are still computed with map-side partial
aggregation, and then:

* the ``max_hot_keys`` keys with the largest counts are taken as a top-k
  (each task keeps its own k best, so nothing unbounded is gathered). Any key
  holding at least 1/max_hot_keys of all rows is necessarily among them, and
  the broadcast holds at most ``max_hot_keys`` rows however large the table;
* rows of those keys (and rows with a NULL key, which match nothing) get
  their count from that broadcast and a spreading salt, so they are
  scattered over all shuffle partitions instead of one;
* every other row joins the remaining counts on the key and its hash as salt by
  a normal shuffle join (or a broadcast, when AQE finds the counts small). A
  constant salt would not do: the optimizer takes constants out of join keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_key_count(df: DataFrame, keys, out: str, max_hot_keys: int = 1000,
                   repeated_only: bool = False) -> DataFrame:
    """``df`` plus column ``out``: the number of rows of ``df`` sharing the row's
    key values; NULL for rows where any key column is NULL.

    With ``repeated_only`` only keys carried by two or more rows get their
    count (others get NULL). Repeated keys are usually a small share of all
    keys, so the lookup side shrinks accordingly and AQE can broadcast it
    instead of shuffling the rows."""
    keys = list(keys)
    cols = df.columns
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])

    counts = (
        df.where(~has_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(out))
    )
    if repeated_only:
        counts = counts.where(F.col(out) > 1)
    hot = (
        counts.orderBy(F.desc(out), *keys)
        .limit(max_hot_keys)
        .select(*keys, F.col(out).alias("_ff_hot_rows"))
    )
    cold = counts.join(F.broadcast(hot.select(*keys)), keys, "left_anti").withColumn(
        "_ff_salt", F.xxhash64(*keys)
    )
    tagged = df.join(F.broadcast(hot), keys, "left")
    scatter = F.col("_ff_hot_rows").isNotNull() | has_null
    tagged = tagged.withColumn(
        "_ff_salt",
        F.when(scatter, F.monotonically_increasing_id()).otherwise(
            F.xxhash64(*keys)
        ),
    )
    joined = tagged.join(cold, keys + ["_ff_salt"], "left")
    return joined.select(*cols, F.coalesce(F.col("_ff_hot_rows"), F.col(out)).alias(out))
