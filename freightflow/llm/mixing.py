"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times in the mix:
the source's target divided by its size. Documents are lined up within their
source and their expected copies are summed along the line; starting from one
offset, a document enters the mix once for each whole number that the sum
crosses while it passes. So its copies differ from the expectation by less than
one, and so do those of any stretch of the line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightflow.llm.columns import filled, word_count
from freightflow.llm.storage import stored

_ROW_BITS = 33  # monotonically_increasing_id() counts the rows of a partition in these


def _targets(sources: DataFrame, max_copies: float) -> DataFrame:
    """Share the total size out by weight; what a source can't take is shared again.

    Each turn fixes the sources that reach their limit at the current rate per
    weight. Only two sums per turn reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    rate, capped = 0.0, -1
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while total:
        full = limit <= F.col("weight") * F.lit(rate)
        row = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.sum(full.cast("long"))
        ).first()
        if row[2] == capped or not row[1]:
            break
        capped, rate = row[2], (total - row[0]) / row[1]
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(rate)))


def mix_sources(
    df: DataFrame,
    source: str = "source",
    size: Column | None = None,
    doc_id: str = "doc_id",
    weights: Sequence[int] = (1, 2, 3),
    max_copies: int = 3,
    offsets: int = 64,
) -> DataFrame:
    """``df`` plus a struct column ``mix``: ``size`` (by default the words of the
    column ``text``), ``source_size``, ``target`` (of its source) and ``copies``,
    how often the mix takes the row.

    The sources, in code point order with null last, weigh ``weights`` in turn
    and share the size of the whole table. No source gets more than
    ``max_copies`` times its size; the excess goes to the others by weight.
    Rows are lined up by size, and of ``offsets`` evenly spread starts, moved by
    a value drawn from the source's name, the one that comes nearest to the
    target is used. Reruns on the same rows agree.

    Null and empty texts have size 0 and may be taken like others. Repeated rows
    are taken independently. An existing ``mix`` column is replaced.

    Rows are sorted by range over the cluster, so a source that holds most rows
    is spread over many tasks. All columns of ``df`` travel through the sort: where
    texts aren't needed afterwards, give ``size`` and leave them out.
    """
    by = [F.col(source).asc_nulls_last(), F.col("mix"), F.col(doc_id)]
    lined = stored(
        df.withColumn("mix", word_count(filled("text")) if size is None else size)
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .withColumn("_at", F.monotonically_increasing_id()),
        "mix",
    )
    part = F.shiftright("_at", _ROW_BITS)
    parts = lined.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    # One row per written partition, so small enough to broadcast at any size.
    parts = parts.select(F.struct("part", before.alias("before")).alias("_part"))
    placed = lined.join(F.broadcast(parts), part == F.col("_part.part")).withColumn(
        "_at", F.col("_part.before") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )

    sources = placed.groupBy(F.col(source).alias("name")).agg(F.sum("mix").alias("source_size"), F.min("_at").alias("first"))
    turn = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[F.pmod(turn, F.lit(len(weights))).cast("int")]
    sources = _targets(stored(sources.withColumn("weight", weight), "sources"), max_copies)
    sources = sources.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    sources = sources.withColumn("shift", F.pmod(F.xxhash64(F.lit("offset"), "name"), F.lit(1 << 20)) / float(1 << 20))

    def copies(offset: Column) -> Column:
        at = F.col("_at") - F.col("_source.first")
        return F.floor((at + 1) * F.col("_source.rate") + offset) - F.floor(at * F.col("_source.rate") + offset)

    def with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(table.select(F.struct("*").alias("_source")), F.col(source).eqNullSafe(F.col("_source.name")))

    tried = [F.pmod(F.col("_source.shift") + k / offsets, F.lit(1.0)) for k in range(offsets)]
    misses = (
        with_source(placed.select(source, "mix", "_at"), sources)
        .groupBy(F.col("_source.name").alias("of"))
        .agg(F.max("_source.target").alias("aim"), *(F.sum(copies(o) * F.col("mix")).alias(f"t{k}") for k, o in enumerate(tried)))
        .select("of", F.array_min(F.array(*(F.struct(F.abs(F.col(f"t{k}") - F.col("aim")), F.lit(k / offsets).alias("start")) for k in range(offsets)))).alias("best"))
    )
    chosen = sources.join(misses, F.col("name").eqNullSafe(F.col("of"))).withColumn(
        "offset", F.pmod(F.col("shift") + F.col("best.start"), F.lit(1.0))
    )
    return (
        with_source(placed, stored(chosen.select("name", "source_size", "first", "target", "rate", "offset"), "offsets"))
        .withColumn(
            "mix",
            F.struct(
                F.col("mix").alias("size"), "_source.source_size", "_source.target", copies(F.col("_source.offset")).alias("copies")
            ),
        )
        .drop("_source", "_part", "_at")
    )
