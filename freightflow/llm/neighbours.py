"""Put each document beside the one that follows it in the order of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are no larger than the value, by halving."""
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    known = F.lit(cuts)
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= value, at + step).otherwise(at)
    ).cast("long")


def with_next(df: DataFrame, doc_id: str = "doc_id", columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """``df`` plus a struct ``next`` with the given columns of the row that has the
    next larger integer id; the last row is followed by the first.

    The ids are cut into ranges of about equally many rows, a few per shuffle
    partition, and each range is sorted by itself. The first row of each range is also sent to the range
    before it, so every row crosses the network once and no task sees more than
    its range. Rows with a null id have no place in the order, so their ``next`` is
    null; among equal ids the order is open.
    """
    rows, unplaced = df.where(F.col(doc_id).isNotNull()), df.where(F.col(doc_id).isNull())
    ranges = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # As many ids as there are ranges reach the driver, whatever the number of rows.
    cuts = rows.agg(F.percentile_approx(doc_id, [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0]
    if cuts is None:
        kinds = ", ".join(f"`{c}`: {t}" for c, t in df.dtypes if c in columns)
        return df.withColumn("next", F.lit(None).cast(f"struct<{kinds}>"))
    place = _range_of(F.col(doc_id), sorted(set(cuts)))

    firsts = rows.select(doc_id, place.alias("range")).groupBy("range").agg(F.min(doc_id).alias("first"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    # At most one row per range, and their number is set by the shuffle partitions.
    heads = firsts.select(F.struct("first", before.alias("to")).alias("_head"))

    both = F.array(
        F.struct(place.alias("range"), F.lit(False).alias("copy")),
        F.struct(F.col("_head.to").alias("range"), F.lit(True).alias("copy")),
    )
    sent = rows.join(F.broadcast(heads), F.col(doc_id) == F.col("_head.first"), "left").withColumn(
        "_head", F.explode(F.filter(both, lambda x: x["range"].isNotNull()))
    )
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("_head.range").orderBy("_head.copy", doc_id))
    placed = sent.withColumn("next", following).where(~F.col("_head.copy")).drop("_head")
    return placed.unionByName(unplaced.withColumn("next", F.lit(None).cast(placed.schema["next"].dataType)))
