"""Near copies at other limits than the usual one, on texts made up for the tests."""

import pytest

from freightflow.llm.nearcopies import near_copies


@pytest.mark.parametrize("percent", [20, 50, 60])
def test_pairs_just_similar_enough_are_found(spark, percent):
    # Two texts share their first words and each has as many own ones, so that
    # the shared five-word runs are just over the limit.
    rows = []
    for pair in range(40):
        own = 100
        common = -(-2 * own * percent // (100 - percent)) + 1
        for side in (0, 1):
            words = [f"c{pair}x{k}" for k in range(common + 4)] + [f"o{pair}x{side}x{k}" for k in range(own)]
            rows.append((2 * pair + side, " ".join(words)))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}
