"""Cluster vectors around centroids by an equal-average equal-variance search.

A vector's distance to a centroid can't be smaller than what their means and
deviations alone make it: with k components, sums S and deviations V (lengths of
the vectors after taking the mean off), ``(Sx - Sc)**2 / k + (Vx - Vc)**2`` is a
lower bound. Centroids are sorted by mean. From the vector's own mean the search
goes outward, ends where the means alone are too far apart, passes over centroids
that the deviations rule out, and computes the distance to the others in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.storage import stored


class Clustering(NamedTuple):
    """``vectors``: the id column, ``cluster`` and ``distance`` (squared) of every
    vector. ``clusters``: ``cluster``, ``centroid`` (its components) and ``inertia``
    (distance summed over its vectors) of every cluster that has a vector."""

    vectors: DataFrame
    clusters: DataFrame


def component_limit(width: int) -> int:
    """Largest component for which squares of sums fit in 64 bits."""
    return (1 << 30) // width


def whole_numbers(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold ``width`` finite components, and these times ``scale``,
    rounded down."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == width)
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    limit = component_limit(width)
    return rows[finite], np.clip(np.floor(values[finite] * scale), -limit, limit).astype(np.int64)


class CentroidSearch:
    """Finds the nearest of some centroids; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.order], sums[self.order]
        self.deviations = self._deviations(self.centroids, self.sums)

    @staticmethod
    def _deviations(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors - (sums / vectors.shape[1])[:, None]) ** 2).sum(axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, per vector."""
        n, width = vectors.shape
        sums = vectors.sum(axis=1)
        deviations = self._deviations(vectors, sums)
        best = np.full(n, np.iinfo(np.int64).max // width)
        number = np.full(n, len(self.order))
        start = np.searchsorted(self.sums, sums)
        for step, begin in ((1, start), (-1, start - 1)):
            open_, at = np.arange(n), begin
            while True:
                inside = (at >= 0) & (at < len(self.order))
                open_, at = open_[inside], at[inside]
                apart = (sums[open_] - self.sums[at]) ** 2
                near = apart <= best[open_] * width
                open_, at, apart = open_[near], at[near], apart[near]
                if not len(open_):
                    break
                least = apart / width + (deviations[open_] - self.deviations[at]) ** 2
                # The bound is a rounded number, so it only rules out what is clearly farther.
                tried = least * (1 - 1e-9) - 1e-3 <= best[open_]
                rows, to = open_[tried], at[tried]
                distance = ((vectors[rows] - self.centroids[to]) ** 2).sum(axis=1)
                better = (distance < best[rows]) | ((distance == best[rows]) & (self.order[to] < number[rows]))
                best[rows[better]], number[rows[better]] = distance[better], self.order[to[better]]
                at = at + step
        return number, best


def cluster_vectors(
    df: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    width: int = 64,
    scale: int = 256,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
) -> Clustering:
    """Group the vectors of ``df`` around at most ``clusters`` centroids.

    Components are multiplied by ``scale`` and rounded down, so all sums are exact
    and reruns agree whatever the partitions. The first centroids are the vectors
    whose ``sha256("<seed>:<id>")`` is smallest. Each of ``rounds`` rounds assigns all
    vectors and moves every centroid that has some to their rounded-down mean.

    Vectors that are null, of another width, or hold a null or a non-finite
    component are left out. Scaled components beyond ``component_limit(width)`` count
    as that limit. Rows without an id are clustered but never start a centroid;
    repeated rows count as often as they occur. With fewer vectors than clusters,
    every vector starts one; without any, both tables are empty. ``inertia`` is null
    where the sum exceeds 64 bits. Other columns are left out.

    ``df`` is read once per round. Only one sum per centroid reaches the driver.
    """
    rows = df.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    kind = df.schema[vec_id].dataType.simpleString()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_numbers(batch.column(1), width, scale)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), lists], names=["id", "vector"])

    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").mapInArrow(scaled, f"id {kind}, vector array<bigint>").orderBy(lot, "vector").limit(clusters)
    centroids = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, width)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, totals, counts = CentroidSearch(centroids), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            values = whole_numbers(batch.column(1), width, scale)[1]
            number = search.nearest(values)[0]
            order = np.argsort(number, kind="stable")
            met, begin = np.unique(number[order], return_index=True)
            if len(met):
                totals[met] += np.add.reduceat(values[order], begin, axis=0)
                counts += np.bincount(number, minlength=len(counts))
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(met, pa.int32()), "n": counts[met], "total": pa.array(totals[met].tolist(), pa.list_(pa.int64()))}
        )

    for _ in range(rounds if len(centroids) else 0):
        sums = rows.mapInArrow(summed, "cluster int, n bigint, total array<bigint>").groupBy("cluster")
        for r in sums.agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[k]).alias(f"c{k}") for k in range(width))).collect():
            centroids[r.cluster] = [total // r.n for total in r[2:]]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            kept, values = whole_numbers(batch.column(1), width, scale)
            number, distance = search.nearest(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), pa.array(number, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    near = rows if len(centroids) else rows.limit(0)
    vectors = stored(near.mapInArrow(assigned, f"id {kind}, cluster int, distance bigint"), "clusters")
    places = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")
    inertia = vectors.groupBy("cluster").agg(F.try_sum("distance").alias("inertia"))
    return Clustering(vectors.withColumnRenamed("id", vec_id), places.join(inertia, "cluster"))
