"""Groups that take more than one block are compared as if they took one. The texts
are made up for the tests."""

import os
import random
import sys

import numpy as np
import pytest

sys.path[:0] = [os.path.dirname(__file__)]
import brute
from freightflow.llm import nearcopies
from freightflow.llm.groups import forest


def variants(draw):
    """Families of texts around common templates, at all similarities; and some others."""
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = []
    for _ in range(3):
        template = [word() for _ in range(120)]
        for _ in range(50):
            copy = list(template)
            for _ in range(draw.choice([0, 1, 2, 3, 4, 5, 6])):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [" ".join(word() for _ in range(50)) for _ in range(20)] + [None, ""]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("bucket, family", [(7, 900), (3, 2500), (2000, 200)])
def test_blocks_lose_no_link(spark, monkeypatch, bucket, family):
    monkeypatch.setattr(nearcopies, "BUCKET_BLOCK", bucket)
    monkeypatch.setattr(nearcopies, "FAMILY_BLOCK", family)
    rows = variants(random.Random(bucket))
    got = nearcopies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute.near_copies(rows)


def test_forest_holds_components_together():
    draw = random.Random(1)
    for _ in range(100):
        size = draw.randint(1, 30)
        pairs = {tuple(sorted(draw.choices(range(size), k=2))) for _ in range(draw.randint(0, 30))}
        linked = lambda i, others: np.array([tuple(sorted((i, int(j)))) in pairs for j in others], dtype=bool)
        found = forest(size, linked)
        assert brute.components(range(size), found) == brute.components(range(size), [p for p in pairs if p[0] != p[1]])
        assert len(found) == size - len(set(brute.components(range(size), pairs).values()))
