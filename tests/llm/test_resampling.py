"""Importance resampling against a plain version, on texts made up for the tests."""

import os
import random
import sys

import pytest

sys.path[:0] = [os.path.dirname(__file__)]
import brute
from freightflow.llm import resampling
from freightflow.llm.resampling import importance_sample, ranked

SCHEMA = "doc_id long, text string, rank string, score string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    words = ["Alpha", "beta2", "gämma", "x_y", "ÉTÉ", "don't", "DEL\x7f", "0", "{a}"]
    out = {i: " ".join(draw.choices(words, k=draw.randint(0, 60))) for i in range(300)}
    return out | {300: None, 301: "", 302: "?! \n", 303: "alpha " * 30, 304: "alpha " * 30}


TARGET = ["alpha Beta2 beta2", None, "new words here", ""]


def make(spark, rows):
    return spark.createDataFrame([(i, t, "extra", None) for i, t in rows], SCHEMA)


def found(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


@pytest.mark.parametrize("longest, piece", [(1, 1 << 20), (3, 1 << 20), (1, 16), (3, 16)])
def test_same_sample_as_brute_force(spark, texts, monkeypatch, longest, piece):
    monkeypatch.setattr(resampling, "_PIECE", piece)
    table = resampling.Buckets(10_000)
    for t in texts.values():
        whole = resampling.Buckets(10_000)
        monkeypatch.setattr(resampling, "_PIECE", 1 << 20)
        expected = sorted(b for _, x in whole.of(t, longest) for b in x)
        monkeypatch.setattr(resampling, "_PIECE", piece)
        assert sorted(b for _, x in table.of(t, longest) for b in x) == expected
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = importance_sample(make(spark, texts.items()).repartition(7), target, longest=longest, percent=40)
    assert found(got) == brute.resampled(texts.items(), TARGET, longest, 40, 20)


def test_ranks_are_exact_with_ties_and_repeats(spark):
    draw = random.Random(2)
    rows = [(draw.randint(0, 3), draw.choice([None, 5, 5, 5, 5, draw.randint(-9, 9)])) for _ in range(3000)]
    got = sorted(ranked(spark.createDataFrame(rows, "s long, i long").repartition(9), "s", "i").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 3001))
    order = lambda r: (-r[0], r[1] is not None, r[1] or 0)
    assert [tuple(r)[:2] for r in got] == sorted(rows, key=order)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    rows = [(None, "a " * 20)] * 3 + [(1, "b " * 25)] * 3
    got = importance_sample(make(spark, rows), target, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5, 6]
    assert importance_sample(make(spark, []), target).collect() == []
