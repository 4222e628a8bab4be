"""Pages and documents on which a careless search takes quadratic time, and the same
results as plain regular expressions on tag soup. All input is made up for the tests."""

import random
import re
import time
from collections import Counter

import pytest

from freightflow.llm.dom import SILENT, kept_text, parse
from freightflow.llm.packing import fill_windows
from freightflow.llm.warc import _without_unseen, title_of, visible_text

SECONDS = 30  # a search that goes over the rest of the page at every tag takes an hour


@pytest.mark.parametrize("piece", ["<svg>", "<svg ", "<!--", "<x", "<title", "<title>", "</svg"])
def test_unclosed_tags_take_linear_time(piece):
    page = piece * (1_000_000 // len(piece)) + ">"
    start = time.perf_counter()
    visible_text(page), title_of(page)
    assert time.perf_counter() - start < SECONDS


@pytest.mark.parametrize("piece", ["<ul>", "<li><ul>", "<foo><ul>", "<table><tr><td>"])
def test_nested_tags_take_linear_time(piece):
    start = time.perf_counter()
    nodes = parse("<p><td>" + (piece + "x") * (1_000_000 // len(piece)))
    assert set(kept_text(nodes, [True] * len(nodes))) == {"x", " "}
    assert time.perf_counter() - start < SECONDS


def test_unseen_parts_and_titles_as_plain_expressions_find_them():
    names = "|".join(sorted(SILENT - {"head"}))
    unseen = re.compile(rf"<!--.*?-->|<({names})\b[^>]*>.*?</\1\s*>", re.I | re.S)
    title = re.compile(r"<title[^>]*>(.*?)</title>", re.I | re.S)
    bits = ["<svg>", "</svg >", '<SVG a="b">', "<!--", "-->", "<script", ">", "</script>", "a", "<p>", "<title>", "</TITLE>", "<title x>", "\n", "<"]
    draw = random.Random(1)
    for _ in range(5000):
        page = "".join(draw.choices(bits, k=draw.randint(1, 30)))
        assert _without_unseen(page) == unseen.sub(" ", page)
        found = title.search(page)
        assert title_of(page) == (" ".join(found[1].split()) if found else None)


def test_many_tiny_documents_fill_a_group():
    count = 64 * 4096
    start = time.perf_counter()
    windows = fill_windows([(i, 0, 1) for i in range(count)], 4096)
    assert time.perf_counter() - start < SECONDS
    assert Counter(len(w) for w in windows) == {4096: 64} and len({doc for w in windows for doc, _, _ in w}) == count
