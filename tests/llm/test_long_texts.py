"""Repeated strings in texts that are too long for one stretch, made up for the test."""

import random

import numpy as np

from freightflow.llm.anchors import stretches
from freightflow.llm.repeats import remove_repeats
from freightflow.llm.textarrays import Texts


def test_stretches_hold_every_window_once():
    data = np.zeros(1000, np.uint8)
    for window, size in ((7, 50), (100, 200), (400, 10), (1000, 10)):
        starts = [b + k for b, part in stretches(Texts(data, np.array([0, 1000]), 0), window, size) for k in range(len(part.data) - window + 1)]
        assert starts == list(range(1000 - window + 1))


def test_repeats_across_stretches(spark):
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh", k=3000))
    long = "".join(draw.choices("abcdefgh", k=(1 << 21) - 1500)) + "1" + passage + "2" + "".join(draw.choices("abcdefgh", k=5000))
    texts = {1: long, 2: f"3{passage}4"}
    got = remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept).decode(), r.n_spans) for r in got} == {i: (t.replace(passage, ""), 1) for i, t in texts.items()}
