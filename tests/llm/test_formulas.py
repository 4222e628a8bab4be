"""Formulas in pages made up for the tests."""

from freightflow.llm import dom, warc

FORMULA = "<math><semantics><mrow><mi>x</mi><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup></mrow><annotation>x=y^2</annotation></semantics></math>"


def test_formulas_are_text_of_their_paragraph():
    page = f"<article><p>So {FORMULA}, as <math><mtable><mtr><mtd>1</mtd><mtd>2</mtd></mtr></mtable></math> shows.</article>"
    nodes = dom.parse(page)
    assert [n.tag for n in nodes] == ["html", "article", "p"]
    assert dom.kept_text(nodes, [True] * 3) == "So x=y2 x=y^2, as 1 2 shows."
    assert warc.visible_text(page) == "So x=y2 x=y^2 , as 1 2 shows."
