"""Drop passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where it meets a
pattern. The hash depends on the last 32 bytes only, so the chunks of a passage
are the same wherever it stands, whatever was inserted before it. Chunks are
compared by digest; all but the first of equal ones are repeats, and runs of
repeats that are long enough are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.ranges import without_ranges
from freightflow.llm.sieve import may_join
from freightflow.llm.storage import stored
from freightflow.llm.textarrays import Texts, range_hash, slices

MIN_CHUNK, MEAN_BITS, MAX_CHUNK = 24, 4, 512
MIN_RUN = 60
_REACH = 32
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: every step shifts it by one bit and adds
    the byte's number. Doubling the span covered takes five passes in all."""
    out = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        out[span:] = out[span:] + (out[:-span] << np.uint32(span))
    return out


def chunk_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The end of every chunk, and the text that it lies in. Chunks end between
    characters."""
    data, ends, owners = texts.data, [], []
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter = np.concatenate([(data & 0xC0) != 0x80, [True]])
    cuts = np.flatnonzero((gear_hash(data) >> np.uint32(32 - MEAN_BITS) == 0) & letter[1:]) + 1
    spread = np.searchsorted(cuts, texts.bounds)
    for i in range(len(texts)):
        last, end = int(texts.bounds[i]), int(texts.bounds[i + 1])
        before = len(ends)
        # Hashes near the start of a text still depend on the one before it.
        ready = last + _REACH
        for cut in [*cuts[spread[i] : spread[i + 1]].tolist(), end]:
            if cut < ready and cut != end:
                continue
            while cut - last > MAX_CHUNK:
                last += MAX_CHUNK
                while not letter[last]:
                    last += 1
                ends.append(last)
            if cut - last >= MIN_CHUNK or cut == end > last:
                ends.append(cut)
                last = cut
        owners.append(len(ends) - before)
    return np.array(ends, np.int64), np.repeat(np.arange(len(texts)), owners)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(2)):
            ends, owner = chunk_ends(part)
            starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
            base = part.bounds[owner]
            rows = pa.array(owner + part.first)
            digest = range_hash(part.prefix_hash(), starts, ends).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(x) for x in (digest, starts - base, ends - base))],
                names=["id", "h", "digest", "start", "stop"],
            )


def drop_repeated_chunks(df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_run: int = MIN_RUN) -> DataFrame:
    """Cut out of each text the passages that stand in an earlier one, or earlier
    in itself, and leave the first copy.

    One row per row of ``df``: the id column, ``text`` (what is left), ``n_bytes``
    (before), ``n_removed``, ``n_spans`` and ``copied_from``, the sorted ids of the
    rows that keep the first copies. Runs of repeated chunks below ``min_run`` bytes
    stay, so common phrases are left alone; a repeated passage of 50 words is caught,
    but for some bytes at its ends.

    Rows are in the order of their ids, with null first. Null texts count as empty.
    Of repeated rows with the same id and text, all lose what earlier rows hold and
    none its own. Other columns are left out. Digests have 64 bits; a chance match
    of one chunk doesn't make a run.
    """
    kind = df.schema[doc_id].dataType.simpleString()
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.select(F.col(doc_id).alias("id"), F.xxhash64(body).alias("h"), body.alias("text"))
    found = stored(rows.mapInArrow(_chunks, f"id {kind}, h long, digest long, start long, stop long"), "chunks")
    firsts = found.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "h", "start")).alias("keeper")).where("n > 1")
    firsts = stored(firsts, "repeated")
    repeats = may_join(found, firsts, "digest").join(firsts, "digest").where(~F.struct("id", "h", "start").eqNullSafe(F.col("keeper")))
    spans = (
        repeats.groupBy("id", "h")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"), F.array_sort(F.collect_set("keeper.id")).alias("from"))
        .withColumnsRenamed({"id": "id_", "h": "h_"})
    )
    cut = rows.join(spans, F.col("id").eqNullSafe(F.col("id_")) & (F.col("h") == F.col("h_")), "left").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), without_ranges("text", "starts", "stops", F.lit(min_run)).alias("cut"), "from"
    )
    return cut.select(
        F.col("id").alias(doc_id), F.decode("cut.kept", "UTF-8").alias("text"), "n_bytes", "cut.n_removed", "cut.n_spans",
        F.when(F.col("cut.n_removed") > 0, F.col("from")).alias("copied_from"),
    )
