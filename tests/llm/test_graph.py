"""Components of made-up graphs with hubs, chains and repeated edges."""

import os
import random
import sys

import pytest

sys.path[:0] = [os.path.dirname(__file__)]
import brute
from freightflow.llm import graph, lookup


@pytest.mark.parametrize("hubs", [2, 1000])
def test_components(spark, monkeypatch, hubs):
    monkeypatch.setattr(lookup, "HOT_KEYS", hubs)
    draw = random.Random(hubs)
    edges = [(0, i) for i in range(1, 300)] + [(900, i) for i in range(600, 899)] + [(i, i + 1) for i in range(1000, 1040)]
    edges += [(draw.randrange(2000, 2200), draw.randrange(2000, 2200)) for _ in range(110)] + edges[:50] + [(5, 5), (3000, 3000)]
    draw.shuffle(edges)
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for edge in edges for n in edge}
    assert got == {n: c for n, c in brute.components(nodes, [e for e in edges if e[0] != e[1]]).items() if n != c}
