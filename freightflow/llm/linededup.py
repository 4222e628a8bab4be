"""Drop lines that many documents share, keeping one copy of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightflow.llm.columns import filled, fold_case, strip
from freightflow.llm.storage import stored


def _lines(text: str) -> Column:
    return F.split(filled(text), "\n", -1)


def _key(line: Column, min_chars: int) -> Column:
    """Digest of the normalised line; null for lines too short to count."""
    body = strip(line)
    return F.when(F.char_length(body) >= min_chars, F.md5(fold_case(body)))


def drop_shared_lines(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 40,
    min_documents: int = 5,
) -> DataFrame:
    r"""``df`` with the shared lines taken out of ``text``, plus a struct column
    ``lines`` with ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to
    the case of A to Z. A line of at least ``min_chars`` characters found in at
    least ``min_documents`` documents stays only in the one with the largest id. The
    other lines are joined by ``\n`` in their old order.

    Null and empty texts are one empty line. A null id counts as smaller than
    every other. Rows that share an id, or have none, count as one document; those
    with the largest id all keep the line. Other columns pass through, except that
    an existing ``lines`` is replaced.

    Each row sends a digest of each of its long lines once; these are counted
    with partial aggregation, so a line in every row costs no more than others.
    """
    found = df.select(
        F.col(doc_id).alias("id"),
        F.explode(F.array_distinct(F.filter(F.transform(_lines(text), lambda x: _key(x, min_chars)), lambda k: k.isNotNull()))).alias("key"),
    )
    shared = (
        found.distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("key", "keeper")
    )
    # With its size known, a small table is broadcast; beside a large one, the rows of a
    # very common line are split over several tasks.
    shared = stored(shared, "shared_lines")
    dropped = (
        found.join(shared, "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id")
        .agg(F.collect_set("key").alias("keys"))
        .select(F.struct("id", "keys").alias("_dropped"))
    )
    body = F.when(F.col("_dropped").isNull(), _lines(text)).otherwise(
        F.filter(_lines(text), lambda x: ~F.coalesce(F.array_contains(F.col("_dropped.keys"), _key(x, min_chars)), F.lit(False)))
    )
    return (
        df.join(dropped, F.col(doc_id).eqNullSafe(F.col("_dropped.id")), "left")
        .withColumn("lines", F.struct(F.size(_lines(text)).cast("long").alias("n_lines"), body.alias("left")))
        .withColumn(text, F.array_join("lines.left", "\n"))
        .withColumn("lines", F.struct("lines.n_lines", (F.col("lines.n_lines") - F.size("lines.left")).alias("n_dropped")))
        .drop("_dropped")
    )
