"""A source too small for its share, on made-up documents of ten words each."""

from collections import Counter

import pytest

from freightflow.llm.mixing import mix_sources


def test_a_small_source_stops_at_three_times_its_size(spark):
    counts = {"a": 200, "b": 200, "c": 10}
    rows = [(k, s, "word " * 10) for k, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    targets = {r.source: r.mix.target for r in got}
    # The weights are 1, 2 and 3 of 4,100 words; what c can't take goes to a and b.
    assert targets == {"a": pytest.approx(3800 / 3), "b": pytest.approx(7600 / 3), "c": pytest.approx(300)}
    assert {r.mix.copies for r in got if r.source == "c"} == {3}
    taken = Counter()
    for r in got:
        taken[r.source] += r.mix.size * r.mix.copies
    assert all(abs(taken[s] - targets[s]) <= 10 for s in counts)
