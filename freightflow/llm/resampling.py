"""Draw the documents that look most like a target collection.

Every word run falls into one of many buckets. A bucket's gain is the logarithm of
how much more often the target uses it than the corpus does, and a document weighs
the sum of its gains. With Gumbel noise added to the weights, the highest scores are
a sample without replacement in proportion to the likelihood ratio.

The exact order comes from sorting by regular sampling: every partition is sorted
where it lies, rows at regular distances in these runs give the splitters, each range
between two splitters is brought together and sorted, and the counts of the ranges
before it turn a row's place in its range into its rank.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightflow.llm.storage import stored

#: Lower-cases A to Z and turns all other ASCII characters but digits and a to z into spaces.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_PIECE = 1 << 20
_ROW_BITS = 33  # monotonically_increasing_id() counts the rows of a partition in these
_SAMPLES_PER_RANGE = 32


class Buckets(dict):
    """Bucket of each feature; the buckets of at most ``limit`` features are kept."""

    def __init__(self, buckets: int, limit: int = 500_000):
        self.buckets, self.limit = buckets, limit

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(self) < self.limit:
            self[feature] = bucket
        return bucket

    def of(self, text: str | None, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """Number of words and buckets of all features, for pieces of a text."""
        body, start, before = (text or "").encode().translate(_FOLDED), 0, []
        while start < len(body):
            end = len(body) if len(body) - start <= _PIECE else body.find(b" ", start + _PIECE)
            end = len(body) if end < 0 else end
            words = body[start:end].split()
            row = before + words
            found = list(words)
            for n in range(2, longest + 1):
                found += [b" ".join(row[i : i + n]) for i in range(max(len(before) - n + 1, 0), len(row) - n + 1)]
            yield len(words), np.fromiter(map(self.__getitem__, found), np.int64, len(found))
            before, start = row[max(len(row) - longest + 1, 0) :], end


def bucket_counts(df: DataFrame, text: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                for _, found in table.of(row.as_py(), longest):
                    total += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(met, pa.int32()), "n": total[met]})

    counts = np.zeros(buckets, np.int64)
    texts = df.select(F.col(text).cast("string").alias("text"))
    for r in texts.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's likelihood ratio, rounded down;
    every bucket counts once more than it was seen."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def _ranges(runs: DataFrame, key: str, rows: int, ranges: int) -> tuple[str, str]:
    """The splitters that cut all rows into about equal ranges, as JSON and its type."""
    place = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    step = max(rows // (ranges * _SAMPLES_PER_RANGE), 1)
    # A run adds one row to each step's worth of them, so the driver gets as many
    # rows as there are samples and partitions.
    samples = sorted(tuple(r[0]) for r in runs.where(place % step == step // 2).select(key).collect())
    cuts = samples[:: max(len(samples) // ranges, 1)][1:]
    return json.dumps([dict(zip("abc", c)) for c in cuts]), f"array<{runs.schema[key].dataType.simpleString()}>"


def ranked(df: DataFrame, score: str, doc_id: str, rank: str = "rank") -> DataFrame:
    """``df`` plus the exact ``rank`` of every row: 1 for the highest score, ties in
    the order of the integer ids. Equal rows get ranks of their own, in any order."""
    by = [F.col(score).desc(), F.col(doc_id).asc_nulls_first()]
    runs = stored(df.sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()), "runs")
    # The place in the runs is part of the key, so that rows tied in all else can be parted.
    first = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    runs = runs.withColumn("_key", F.struct((-F.col(score)).alias("a"), first.alias("b"), F.col("_at").alias("c")))
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts, kind = _ranges(runs, "_key", runs.count(), ranges)
    known = F.from_json(F.lit(cuts), kind)
    steps = [1 << k for k in reversed(range(max(ranges, cuts.count("{")).bit_length()))]
    part = F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= F.col("_key"), at + step).otherwise(at)
    )
    dealt = runs.withColumn("_range", part)
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
    # One row per range, and their number is set by the shuffle partitions.
    before = counts.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key"))
    return dealt.withColumn(rank, place.cast("long")).join(F.broadcast(before), "_range").withColumn(rank, F.col(rank) + F.col("_before")).select(*df.columns, rank)


def importance_sample(
    df: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Rank the documents of ``df`` that a sample in the likeness of ``target`` takes.

    Both tables have a column ``text``. One row per row of ``df``: the id column,
    ``n_features`` (runs of 1 to ``longest`` words, repeats counted), ``weight``,
    ``score`` and ``rank``. Of the documents with at least ``least_words`` words,
    ``percent`` % are drawn, highest score first, ties to the smaller id; the others'
    ``rank`` is null.

    Null and empty texts have no features and weigh 0. Rows without an id share one
    noise value and come first among ties; repeated rows are drawn one by one. Without
    any target text all gains follow from the corpus alone. Ids are integers.
    Other columns are left out. The texts are read twice and never shuffled.
    """
    corpus = bucket_counts(df, text, buckets, longest)
    gain = gains(corpus, bucket_counts(target, text, buckets, longest))

    @F.arrow_udf(T.StructType().add("words", T.LongType()).add("features", T.LongType()).add("weight", T.LongType()))
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = Buckets(buckets)
        for column in columns:
            sums = np.zeros((len(column), 3), np.int64)
            for k, row in enumerate(column):
                for words, found in table.of(row.as_py(), longest):
                    sums[k] += words, len(found), gain[found].sum()
            yield pa.StructArray.from_arrays([pa.array(c) for c in sums.T.copy()], names=["words", "features", "weight"])

    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(lot, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.ln(-F.ln(uniform)))
    weighed = df.select(F.col(doc_id).alias("id"), weigh(F.col(text).cast("string")).alias("w"))
    scored = stored(
        weighed.select("id", F.col("w.words").alias("words"), F.col("w.features").alias("n_features"), F.col("w.weight").alias("weight"), (F.col("w.weight") + noise).alias("score")),
        "scores",
    )
    able = F.col("words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    placed = ranked(scored.where(able), "score", "id").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).select(F.col("id").alias(doc_id), "n_features", "weight", "score", "rank")
