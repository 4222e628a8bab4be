"""Clustering against a plain version, on vectors made up for the tests."""

import os
import random
import sys

import numpy as np
import pytest

sys.path[:0] = [os.path.dirname(__file__)]
import brute
from freightflow.llm.centroids import CentroidSearch, cluster_vectors, component_limit

WIDTH = 8
SCHEMA = "vec_id long, embedding array<float>, cluster string, id string"


def make(spark, rows):
    return spark.createDataFrame([(i, v, "extra", None) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(5)
    rows = [(i, [round(draw.gauss(i % 5, 0.4), 2) for _ in range(WIDTH)]) for i in range(200)]
    rows += [(200 + i, rows[i][1]) for i in range(40)]  # copies, so distances tie
    odd = [None, [], [0.5] * (WIDTH - 1), [0.5] * (WIDTH + 1), [None] + [1.0] * (WIDTH - 1), [float("nan")] * WIDTH, [float("-inf")] + [0.0] * (WIDTH - 1)]
    return rows + [(300 + i, v) for i, v in enumerate(odd)] + [(400, [0.0] * WIDTH)]


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_same_clusters_as_brute_force(spark, vectors, clusters):
    as_floats = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in vectors]
    expected, centroids = brute.clusters(as_floats, WIDTH, clusters, 3)
    got = cluster_vectors(make(spark, vectors).repartition(5), width=WIDTH, clusters=clusters, rounds=3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.vectors.collect()} == expected
    for r in got.clusters.collect():
        assert r.centroid == centroids[r.cluster]
        assert r.inertia == sum(d for k, d in expected.values() if k == r.cluster)


def test_search_rules_nothing_nearer_out():
    draw = np.random.default_rng(1)
    for spread in (2, 50, component_limit(WIDTH)):
        centroids, vectors = (draw.integers(-spread, spread + 1, (n, WIDTH)) for n in (30, 500))
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = CentroidSearch(centroids).nearest(vectors)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_repeated_rows_missing_ids_and_huge_components(spark):
    rows = [(None, [1.0] * WIDTH), (1, [2.0] * WIDTH), (1, [2.0] * WIDTH), (2, [3e38] * WIDTH)]
    got = cluster_vectors(make(spark, rows), width=WIDTH, clusters=2).vectors.collect()
    assert len(got) == 4 and sum(r.vec_id is None for r in got) == 1


def test_no_vectors(spark):
    for rows in ([], [(1, None)]):
        got = cluster_vectors(make(spark, rows), width=WIDTH)
        assert got.vectors.count() == 0 and got.clusters.count() == 0
        assert got.vectors.columns == ["vec_id", "cluster", "distance"]
