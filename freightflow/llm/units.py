"""Units of work of bounded size for comparing the rows of large groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def block_of(item: str, blocks: Column) -> Column:
    """The block of an item, from 0 to ``blocks`` - 1."""
    return F.pmod(F.xxhash64(F.lit("block"), item), blocks).cast("int")


def block_pairs(size: Column, block: int, item: str) -> Column:
    """The units that an item takes part in, as structs ``i <= j``: with one block
    there is one unit, with n blocks each item is in the n that hold its block."""
    blocks = F.greatest(F.ceil(size / block), F.lit(1)).cast("int")
    own = block_of(item, blocks)
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))


def units(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[pa.Array]]:
    """The rows of each run of equal values in the first ``width`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [np.asarray(batch.column(k)) for k in range(width)]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(k[a] for k in keys)
            if held and key != last:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0].columns
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0].columns


def packs(batches: Iterator[pa.RecordBatch], width: int, least: int) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """Whole runs of equal values in the first ``width`` columns, together at least
    ``least`` rows while there are that many, with the number of each row's run."""
    held: list[pa.RecordBatch] = []

    def pack(rows: pa.RecordBatch, cuts: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
        return np.searchsorted(cuts, np.arange(rows.num_rows), side="right"), rows.columns

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        keys = [np.asarray(rows.column(k)) for k in range(width)]
        return rows, np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        rows, cuts = joined()
        begin = 0
        for cut in cuts.tolist():
            if cut - begin >= least:
                yield pack(rows.slice(begin, cut - begin), cuts[cuts > begin] - begin)
                begin = cut
        held = [rows.slice(begin)]
    if held:
        yield pack(*joined())
