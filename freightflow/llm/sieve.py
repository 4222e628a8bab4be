"""A filter of fixed size that keeps rows which may have a partner in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 23


def may_join(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may occur in ``members``, so that wide rows without a
    partner need not be shuffled for an inner join.

    The members' hashes set bits in a map of 2**23 bits, which is broadcast: a
    megabyte of bits in at most 131,072 rows, whatever the tables' size. The more
    members there are, the more rows pass, but never fewer than those that join.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(_BITS))
    words = (
        members.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("_map"))
    )
    joined = rows.join(F.broadcast(words), F.shiftright(bit, 6) == F.col("_word"))
    return joined.where(F.getbit("_map", bit.bitwiseAND(F.lit(63)).cast("int")) == 1).drop("_word", "_map")
