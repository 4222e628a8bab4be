"""Connected components of a large graph, by DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.lookup import look_up
from freightflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """One row ``node, component`` per node of ``edges`` (columns ``a`` and ``b``)
    that isn't itself the smallest of its component.

    Each turn first hangs the larger neighbours of every node below its smallest
    neighbour, then the smaller ones; the graph turns into stars around the
    smallest nodes in a number of turns that grows with the logarithm of its
    size. Neighbours are only ever aggregated, never gathered, so a node may have
    any number of them.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a <> b").select(high, low).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n")).withColumn("least", F.least("a", "least"))
        hung = look_up(both.where("b > a"), least, ["a"], "least", spread_by=["b"]).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
        rest = look_up(hung, least, ["a"], "least", spread_by=["b"]).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(least.select("a", F.col("least").alias("b")).union(rest).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
