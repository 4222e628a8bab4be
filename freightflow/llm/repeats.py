"""Remove long strings that stand in more than one place, in any documents.

Every window of ``length`` bytes has an anchor (see ``anchors``), and equal
windows have equal ones. The bytes around an anchor that its windows cover are
its context. Contexts of one anchor are brought together, equal ones as two copies
however many there are. A suffix array over them, in symbols of 32 bytes aligned
at the anchor, puts equal strings next to each other: neighbours with a long enough
common prefix mark where a repeat may lie, and comparing the windows there gives the
exact bytes. What is found in a context holds wherever the context stands.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.anchors import anchors, stretches
from freightflow.llm.lookup import look_up
from freightflow.llm.ranges import without_ranges
from freightflow.llm.sieve import may_join
from freightflow.llm.storage import stored
from freightflow.llm.suffixes import suffix_array
from freightflow.llm.textarrays import Texts, mix, range_hash, slices
from freightflow.llm.units import block_pairs, packs

LENGTH = 400
_SYMBOL = 32
CONTEXT_BLOCK = 1000
PACK = 1000  # contexts in one suffix array, if their groups are smaller


def _anchored(length: int):
    names = ["id", "h", "first", "last", "place", "gram", "context"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in (x for whole in slices(batch.column(2)) for x in stretches(whole, length)):
                found = anchors(part, length)
                rows = pa.array(found.owner + part.first)
                start = part.bounds[found.owner] - begin
                numbers = [found.first - start, found.last - start, found.at - start]
                hashes = [found.gram.view(np.int64), found.context.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(x) for x in numbers + hashes)], names=names
                )

    return find


def repeated_windows(texts: Texts, places: np.ndarray, counts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of the first ``counts`` windows of each context occur in another context
    of its group at the same distance from the anchor, for all contexts in a row.
    ``places`` are the anchors' places."""
    bounds, sizes = texts.bounds, np.diff(texts.bounds)
    prefix = texts.prefix_hash()
    many = (sizes - places % _SYMBOL) // _SYMBOL
    ends = np.cumsum(many)
    at = np.repeat(bounds[:-1] + places % _SYMBOL - _SYMBOL * (ends - many), many) + _SYMBOL * np.arange(ends[-1])
    # Between two contexts stands a symbol that is smaller than all others.
    codes = np.unique(range_hash(prefix, at, at + _SYMBOL), return_inverse=True)[1] + 1
    symbols, at = np.insert(codes, ends[:-1], 0), np.insert(at, ends[:-1], -1)

    shared = (length - _SYMBOL + 1) // _SYMBOL * _SYMBOL
    order = at[np.array(suffix_array(symbols.tolist()))]
    order = order[order >= 0]
    order = order[order + shared <= bounds[texts.owner(order) + 1]]
    strings = range_hash(prefix, order, order + shared)
    same = strings[1:] == strings[:-1]
    shared_at = np.zeros(len(texts.data) + _SYMBOL, dtype=bool)
    shared_at[order[1:][same]] = True
    shared_at[order[:-1][same]] = True

    owner = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, ahead = bounds[owner] + inside, places[owner] - inside
    likely = np.flatnonzero(shared_at[starts + ahead % _SYMBOL])
    starts, spot = starts[likely], (groups[owner[likely]] << 32) + ahead[likely]
    keys = range_hash(prefix, starts, starts + length) + mix(spot.astype(np.uint64))
    rank = np.argsort(keys, kind="stable")
    same = keys[rank[1:]] == keys[rank[:-1]]
    found = np.zeros(len(owner), dtype=bool)
    found[likely[rank[1:][same]]] = True
    found[likely[rank[:-1][same]]] = True
    return found


def _runs(hit: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first and last place of each run of hits; none crosses two owners."""
    begins = np.cumsum(counts) - counts
    edge = np.zeros(len(hit) + 1, dtype=bool)
    edge[begins], edge[-1] = True, True
    first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
    last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
    owner = np.searchsorted(begins, first, side="right") - 1
    return owner, first - begins[owner], last - begins[owner]


def _repeated(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, (gram, _, _, context, place, count, several, text) in packs(batches, 3, PACK):
            copies = np.flatnonzero(several.to_numpy(zero_copy_only=False))
            rows = np.concatenate([np.arange(len(text)), copies])
            (texts,) = slices(text.take(pa.array(rows)), sys.maxsize)
            place, count = np.asarray(place)[rows], np.asarray(count)[rows]
            hit = repeated_windows(texts, place, count, groups[rows], length)
            count = count[: len(text)]
            owner, first, last = _runs(hit[: count.sum()], count)
            at = pa.array(owner)
            yield pa.RecordBatch.from_arrays([gram.take(at), context.take(at), pa.array(first), pa.array(last)], names=["gram", "context", "low", "high"])

    return find


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same or another row.

    One row per row of ``df``: the id column, ``kept`` (the other bytes, in order;
    a cut may fall inside a character), ``n_bytes`` of the UTF-8 text, ``n_removed``
    and ``n_spans``, the number of runs removed. All copies go, the first one too.

    Null texts count as empty, and texts shorter than ``length`` stay whole.
    Repeated rows are copies of each other. Ids may be null or repeat. Other
    columns are left out. A string in any number of rows is only counted, and
    contexts are compared in blocks of bounded size.
    """
    kind = df.schema[doc_id].dataType.simpleString()
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.select(F.col(doc_id).alias("id"), F.xxhash64(body).alias("h"), body.alias("text"))
    found = stored(
        rows.where(F.octet_length("text") >= length).mapInArrow(
            _anchored(length), f"id {kind}, h long, first long, last long, place long, gram long, context long"
        ),
        "anchors",
    )
    one = F.min(F.struct("id", "h", "first", "last", "place")).alias("one")
    contexts = found.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("n"), one)
    grams = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("total")).where("total > 1")
    crowded = stored(contexts.join(grams, "gram").select("gram", "context", "contexts", "n", "one.*"), "contexts")

    met = crowded.withColumn("unit", F.explode(block_pairs(F.col("contexts"), CONTEXT_BLOCK, "context")))
    once = rows.where(F.octet_length("text") >= length).withColumnsRenamed({"id": "id_", "h": "h_"})
    cut = F.substring(F.col("text").cast("binary"), F.col("first").cast("int") + 1, (F.col("last") - F.col("first") + length).cast("int"))
    place, count = F.col("place") - F.col("first"), F.col("last") - F.col("first") + 1
    # A context meets its own copy in the one unit that holds its block alone.
    several = (F.col("n") > 1) & (F.col("unit.i") == F.col("unit.j"))
    texts = (
        met.join(once, F.col("id").eqNullSafe(F.col("id_")) & (F.col("h") == F.col("h_")))
        .select("gram", "unit.i", "unit.j", "context", place.alias("place"), count.alias("count"), several.alias("several"), cut.alias("text"))
        .repartition("gram", "i", "j")
        .sortWithinPartitions("gram", "i", "j")
    )
    repeated = texts.mapInArrow(_repeated(length), "gram long, context long, low long, high long")
    ranges = repeated.groupBy("gram", "context").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    ranges = stored(ranges.join(crowded.select("gram", "context", "n"), ["gram", "context"]), "ranges")

    spans = (
        look_up(may_join(found, ranges, "context"), ranges, ["gram", "context"], "ranges", spread_by=["id", "h", "first"])
        .select("id", "h", "first", F.explode("ranges").alias("range"))
        .groupBy("id", "h")
        .agg(F.collect_list(F.col("first") + F.col("range.low")).alias("firsts"), F.collect_list(F.col("first") + F.col("range.high") + length).alias("ends"))
        .withColumnsRenamed({"id": "id_", "h": "h_"})
    )

    return rows.join(spans, F.col("id").eqNullSafe(F.col("id_")) & (F.col("h") == F.col("h_")), "left").select(
        F.col("id").alias(doc_id), F.octet_length("text").cast("long").alias("n_bytes"), without_ranges("text", "firsts", "ends", F.lit(1)).alias("cut")
    ).select(doc_id, "n_bytes", "cut.*")
