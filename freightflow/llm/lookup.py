"""Look up values by keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys whose value is broadcast, those with the most rows. Every key that holds more
#: than one row in this many is among them.
HOT_KEYS = 1000


def look_up(rows: DataFrame, values: DataFrame, keys: list[str], value: str, spread_by: list[str]) -> DataFrame:
    """``rows`` with the ``value`` that ``values`` has for their keys, null if none.

    ``values`` has one row per key and in ``n`` the number of rows with it. The rows
    of the largest keys are spread over all tasks by the columns ``spread_by``, so no
    task gets all the rows of one key. Rows with a null key find nothing.
    """
    hot = values.orderBy(F.desc("n"), *keys).limit(HOT_KEYS).select(*keys, F.col(value).alias("of_hot"), F.lit(True).alias("is_hot"))
    salt = F.when(F.col("is_hot"), F.xxhash64(*spread_by)).otherwise(F.xxhash64(*keys))
    marked = rows.join(F.broadcast(hot), keys, "left").withColumn("salt", salt)
    salted = values.select(*keys, value, F.xxhash64(*keys).alias("salt"))
    return marked.join(salted, [*keys, "salt"], "left").select(*rows.columns, F.coalesce("of_hot", value).alias(value))
