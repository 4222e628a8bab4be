"""Links between the members of groups of any size.

A group of bounded size is compared in one unit of work. A larger one is cut into
blocks. First each block meets the group's lead, its smallest member: whoever is
linked with the lead, directly or through others of the block, is settled, as it
belongs to the lead's component whatever else is found. Then only pairs of blocks
with unsettled members are compared, among themselves and with the settled ones.
So a large group of similar texts costs about as much as its size, and no link
between two components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightflow.llm.storage import stored
from freightflow.llm.units import block_of, block_pairs, units

#: ``linked(i, others)`` tells which of the others are linked with member i.
Linked = Callable[[int, np.ndarray], np.ndarray]


def tree(roots: list[int], others: np.ndarray, linked: Linked) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links from the roots to all that they reach, and the others that they don't. A
    member found once isn't compared with the members that find others later."""
    found, reached = [], list(roots)
    while reached and len(others):
        i = reached.pop()
        hit = linked(i, others)
        new = others[hit].tolist()
        found += [(i, j) for j in new]
        reached += new
        others = others[~hit]
    return found, others


def forest(size: int, linked: Linked) -> list[tuple[int, int]]:
    """Links that hold each connected group of ``size`` members together."""
    found, left = [], np.arange(size)
    while len(left):
        links, left = tree([int(left[0])], left[1:], linked)
        found += links
    return found


def _compare(prepare: Callable[..., tuple[np.ndarray, Linked]], from_lead: bool):
    def batch(keys: list, heads: list, tails: list, kinds: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip((keys, heads, tails), kinds)], names=["key", "a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, heads, tails, kinds = [], [], [], []
        for key, _, _, ids, is_lead, *columns in units(batches, 3):
            if len(ids) < 2:
                continue
            rows, linked = prepare(*columns)
            if from_lead:
                lead = is_lead.to_numpy(zero_copy_only=False)[rows]
                links, _ = tree(np.flatnonzero(lead).tolist(), np.flatnonzero(~lead), linked)
            else:
                links = forest(len(rows), linked)
            if links:
                names, kinds = ids.take(pa.array(rows)).to_pylist(), [key.type, ids.type, ids.type]
                keys += [key[0].as_py()] * len(links)
                heads += [names[a] for a, _ in links]
                tails += [names[b] for _, b in links]
            if len(keys) > 5000:
                yield batch(keys, heads, tails, kinds)
                keys, heads, tails = [], [], []
        if keys:
            yield batch(keys, heads, tails, kinds)

    return compare


def links_within(
    members: DataFrame, block: int, fetch: Callable[[DataFrame], DataFrame], columns: list[str], prepare: Callable[..., tuple[np.ndarray, Linked]]
) -> DataFrame:
    """Links ``a, b`` that hold the linked members of each group together.

    ``members`` has the columns ``key`` (the group), ``id`` and ``size``; a unit of
    work takes members of about ``block`` in size, twice as much for two blocks.
    ``fetch`` adds ``columns``, with what is compared, to members that meet others.
    From these columns ``prepare`` makes the rows to compare and their ``Linked``.
    """
    kinds = dict(members.dtypes)
    schema = f"key {kinds['key']}, a {kinds['id']}, b {kinds['id']}"
    sizes = members.groupBy("key").agg(F.sum("size").alias("weight"), F.min("id").alias("lead"), F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes.where("n > 1").drop("n"), "group-sizes")

    def compared(placed: DataFrame, from_lead: bool = False) -> DataFrame:
        rows = fetch(placed).select("key", "unit.i", "unit.j", "id", (F.col("id") == F.col("lead")).alias("is_lead"), *columns)
        return rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_compare(prepare, from_lead), schema)

    def unit(i: Column, j: Column) -> Column:
        return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))

    placed = members.join(sizes, "key")
    links = compared(placed.where(F.col("weight") <= block).withColumn("unit", unit(F.lit(0), F.lit(0)))).select("a", "b")
    if sizes.where(F.col("weight") > block).isEmpty():
        return links

    large = placed.where(F.col("weight") > block)
    blocks = F.ceil(F.col("weight") / block).cast("int")
    met = F.when(F.col("id") == F.col("lead"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(block_of("id", blocks)))
    near = stored(compared(large.withColumn("i", F.explode(met)).withColumn("unit", unit(F.col("i"), F.lit(0))).drop("i"), from_lead=True), "settled")

    settled = near.select("key", F.col("b").alias("id"), F.lit(True).alias("reached")).distinct()
    marked = large.join(settled, ["key", "id"], "left").withColumn("settled", F.col("reached").isNotNull() | (F.col("id") == F.col("lead"))).drop("reached")
    loose = marked.where("not settled").groupBy("key").agg(F.sum("size").alias("loose"))
    open_blocks = F.ceil(F.col("loose") / block).cast("int")
    settled_blocks = F.greatest(F.ceil((F.col("weight") - F.col("loose")) / block), F.lit(1)).cast("int")
    # Blocks of settled members have negative numbers.
    with_open = F.transform(F.sequence(F.lit(0), open_blocks - 1), lambda k: unit(-1 - block_of("id", settled_blocks), k))
    with_all = F.concat(
        block_pairs(F.col("loose"), block, "id"),
        F.transform(F.sequence(F.lit(0), settled_blocks - 1), lambda k: unit(-1 - k, block_of("id", open_blocks))),
    )
    rest = marked.join(loose, "key").withColumn("unit", F.explode(F.when(F.col("settled"), with_open).otherwise(with_all)))
    return links.union(near.select("a", "b")).union(compared(rest).select("a", "b"))
