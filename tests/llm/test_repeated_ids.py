"""Rows that share an id, on small rows made up for the tests."""

from freightflow.llm.linededup import drop_shared_lines
from freightflow.llm.nearcopies import near_copies


def test_rows_with_one_id_are_one_document(spark):
    line = "a line of more than forty characters, made up for the test"
    rows = [(1, line)] * 4 + [(2, line)] + [(None, line)] * 3
    few = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in few} == {line}
    more = drop_shared_lines(spark.createDataFrame([*rows, (3, line), (4, line)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in more if r.text} == {4}


def test_rows_without_an_id_are_near_copies_of_nothing(spark):
    text = "seven words that were made up here"
    rows = [(2, text), (1, text), (None, text), (None, text), (None, None), (3, ""), (4, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got))
    assert found == [(0, 0, 0, True), (0, 3, 0, True), (0, 3, 0, True), (1, 3, 1, True), (2, 3, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
