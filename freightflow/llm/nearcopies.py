"""Near copies by circulant MinHash, confirmed on the full shingle sets.

1. Every text gives a signature. A first permutation places its shingles on a
   circle of slots, a second one gives each slot a rank, and coordinate k is the
   smallest rank after shifting the second one by k slots. Bands of coordinates
   are hashed to buckets.
2. Texts with equal sets are one class from here on. Classes that share a bucket
   are compared by a short sketch of their signatures; those that may be similar
   enough form families.
3. Within a family the full sets are compared, and the links found give the
   groups of near copies.

Steps 2 and 3 work on blocks of bounded size (see ``groups``), so that a group of
copies costs about as much as its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.graph import components
from freightflow.llm.groups import Linked, links_within
from freightflow.llm.lookup import look_up
from freightflow.llm.sieve import may_join
from freightflow.llm.storage import stored
from freightflow.llm.textarrays import mix, range_hash, slices, windows, words

SHINGLE_WORDS = 5
COORDINATES, BAND_SIZE = 200, 5
#: How often a pair of texts that are just similar enough may share no band.
MISSED = 2e-5
SLOTS = 1 << 20
SKETCH = 128
BUCKET_BLOCK = 2000
FAMILY_BLOCK = 1_000_000  # shingles


def band_shape(percent: int) -> tuple[int, int]:
    """Number and size of the bands: the largest size up to ``BAND_SIZE`` that misses
    few enough pairs. Very small similarities take more coordinates."""
    alike = percent / 100
    for size in range(BAND_SIZE, 1, -1):
        if (1 - alike**size) ** (COORDINATES // size) <= MISSED:
            return COORDINATES // size, size
    return max(COORDINATES, math.ceil(math.log(MISSED) / math.log(1 - alike))), 1


def sketch_limit(percent: int) -> float:
    """Classes whose sketches agree less than this can't be similar enough: it lies
    five standard errors of the sketch below ``percent``, or below 75 if that is less."""
    alike = min(percent, 75) / 100
    return max(0.0, alike - 5.2 * math.sqrt(alike * (1 - alike) / SKETCH))


def _ranks(width: int) -> np.ndarray:
    """Row s holds the ranks of slot s under all shifts of the second permutation."""
    ranks = np.random.default_rng(11).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: width - 1]]), width)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in slices(column):
        found = words(part)
        prefix = part.prefix_hash(fold_case=True)
        hashes = range_hash(prefix, found.starts, found.ends)
        at, runs = windows(found, hashes, SHINGLE_WORDS)
        bounds = np.searchsorted(at, found.of)
        for i in range(len(part)):
            first, last = found.of[i], found.of[i + 1]
            if last - first >= SHINGLE_WORDS:
                yield np.unique(runs[bounds[i] : bounds[i + 1]])
            elif last > first:
                short = hashes[first:last] * np.arange(3, 3 + 2 * (last - first), 2, dtype=np.uint64)
                yield mix(np.array([short.sum() + np.uint64(last - first)]))
            else:
                yield np.zeros(0, dtype=np.uint64)


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name the set."""
    a = mix(shingles + np.uint64(0x632BE59BD9B4E019)).sum()
    b = mix(shingles ^ np.uint64(0x9E6C63D0876A9A99)).sum()
    return int(a.astype(np.int64)), int(b.astype(np.int64))


def _signatures(bands: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(bands * size)
        factors = np.random.default_rng(12).integers(1, 1 << 63, (bands, size), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, names, rows = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                names.append(digest(shingles))
                row = np.full(bands * size, SLOTS, dtype=np.uint32)
                slots = (shingles >> np.uint64(44)).astype(np.int64)
                for k in range(0, len(slots), 1024):
                    np.minimum(row, ranks[slots[k : k + 1024]].min(axis=0), out=row)
                rows.append(row)
            if not rows:
                continue
            matrix = np.array(rows)
            buckets = mix((matrix.reshape(-1, bands, size) * factors).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            sketches = np.ascontiguousarray(matrix[:, :SKETCH].astype(np.uint8))
            offsets = pa.array(np.arange(0, bands * (len(rows) + 1), bands, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([a for a, _ in names], pa.int64()),
                    pa.array([b for _, b in names], pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel().view(np.int64))),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                names=["id", "n_shingles", "d1", "d2", "bands", "sketch"],
            )

    return sign


def _similar_sketches(limit: float) -> Callable[[pa.Array], tuple[np.ndarray, Linked]]:
    """Links classes that may be similar enough."""
    least = SKETCH * (limit + (1 - limit) / 256)

    def prepare(sketches: pa.Array) -> tuple[np.ndarray, Linked]:
        table = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, SKETCH)
        return np.arange(len(table)), lambda i, others: (table[others] == table[i]).sum(axis=1) >= least

    return prepare


def _confirmed(percent: int) -> Callable[..., tuple[np.ndarray, Linked]]:
    """Links classes whose full sets are similar enough."""

    def prepare(d1: pa.Array, d2: pa.Array, texts: pa.Array) -> tuple[np.ndarray, Linked]:
        sets = list(shingle_sets(texts))
        # Of several rows with one id, the one that the class is named after counts.
        right = np.array([i for i, s in enumerate(sets) if digest(s) == (d1[i].as_py(), d2[i].as_py())], dtype=np.int64)
        sets = [sets[i] for i in right]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        ends = np.cumsum(sizes)
        values, codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
        marks = np.zeros(len(values), dtype=bool)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            marks[:] = False
            marks[codes[ends[i] - sizes[i] : ends[i]]] = True
            if 3 * len(others) > len(sizes):
                total = np.concatenate([[0], np.cumsum(marks[codes])])
                common = (total[ends] - total[ends - sizes])[others]
            else:
                common = np.array([np.count_nonzero(marks[codes[ends[j] - sizes[j] : ends[j]]]) for j in others])
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return right, linked

    return prepare


def near_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group the texts whose sets of five-word shingles have a Jaccard similarity
    of at least ``percent`` per cent, directly or through others.

    One row per row of ``df``: the id column, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept``, true for the row with that id.

    Words are compared without regard to the case of A to Z. A text of fewer than
    five words has one shingle, all its words. Null, empty and blank texts are
    linked with nothing. Rows that share an id belong to one group; rows with a
    null id are linked with nothing and kept. Other columns are ignored. A pair at
    exactly ``percent``, from 1 to 100, is missed once in 50,000 times at most; the
    smaller it is, the more pairs are compared.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    kind = df.schema[doc_id].dataType.simpleString()
    rows = df.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    signed = stored(
        rows.mapInArrow(_signatures(*band_shape(percent)), f"id {kind}, n_shingles long, d1 long, d2 long, bands array<long>, sketch binary"), "signatures"
    )
    filled = signed.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("d1", "d2").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    named = stored(filled.join(classes.drop("n"), ["d1", "d2", "id"]).dropDuplicates(["d1", "d2"]).drop("n_shingles"), "classes")

    banded = named.select(F.explode("bands").alias("key"), "id", F.lit(1).alias("size"))
    likely = links_within(banded, BUCKET_BLOCK, lambda met: met.join(named.select("id", "sketch"), "id"), ["sketch"], _similar_sketches(sketch_limit(percent)))
    families = components(likely)
    families = families.union(families.select("component", "component").distinct())

    members = named.select("id", "d1", "d2").join(families, F.col("id") == F.col("node")).join(filled.select("id", "d1", "d2", "n_shingles").distinct(), ["id", "d1", "d2"])
    members = stored(members.select(F.col("component").alias("key"), "id", F.col("n_shingles").alias("size"), "d1", "d2"), "families")
    links = links_within(members, FAMILY_BLOCK, lambda met: met.join(may_join(rows, members, "id"), "id"), ["d1", "d2", "text"], _confirmed(percent))
    groups = components(links)

    found = stored(classes.join(groups, F.col("id") == F.col("node"), "left").select("d1", "d2", "n", F.coalesce("component", "id").alias("component_id")), "groups")
    grouped = look_up(filled.select("id", "n_shingles", "d1", "d2"), found, ["d1", "d2"], "component_id", spread_by=["id"])
    alone = signed.where("n_shingles = 0 or id is null").withColumn("component_id", F.col("id"))
    columns = ["id", "n_shingles", "component_id"]
    return (
        grouped.select(columns).union(alone.select(columns))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .withColumnRenamed("id", doc_id)
    )
