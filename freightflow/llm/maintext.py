"""The main text of web pages, chosen element by element with boosted trees.

The trees score every element of a page from its text density, links, depth,
siblings and the words in its attributes. Scores are then decoded from the
leaves up: an element is worth its own log odds plus those of its children that
are worth keeping, and it is kept if that is positive and its parent is kept. So
no part of a dropped element is kept, and a wrapper survives with its article.

The training pages are composed from templates, with text taken from a bounded
sample of the given pages: what is an article, a menu or a comment is then known.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.dom import SILENT, Node, kept_text, parse
from freightflow.llm.trees import BoostedTrees, fit

#: Words in the class, id and role attributes of elements, by what they hold.
ROLES = {
    "content": "article content entry post story main text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar banner logo",
    "footer": "footer copyright colophon legal",
    "sidebar": "sidebar aside widget widgets related rail popular trending recommended complementary",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay privacy",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion",
    "form": "form login search signup subscribe newsletter",
    "comments": "comment comments reply replies respond discussion disqus feedback reviews",
    "share": "share sharing social",
}
TAGS = {
    "content": "article main", "menu": "nav menu", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form fieldset",
    "text": "p blockquote pre figure figcaption", "heading": "h1 h2 h3 h4 h5 h6", "list": "ul ol dl", "item": "li dt dd", "table": "table tbody thead tr td th",
    "box": "div section body html",
}
_ROLE_OF = {w: k for k, role in enumerate(ROLES) for w in ROLES[role].split()}
_TAG_OF = {t: k for k, kind in enumerate(TAGS) for t in TAGS[kind].split()}
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SAMPLE_PAGES = 100
SAMPLE_CHARS = 100_000
TRAINING_PAGES = 500


def features(nodes: list[Node]) -> np.ndarray:
    """One row per element, in page order."""
    n = len(nodes)
    chars, links, marks, below = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    depth, children, place = np.zeros(n), np.zeros(n), np.zeros(n)
    signs, above = np.zeros((n, len(ROLES) + len(TAGS))), np.zeros((n, len(ROLES) + len(TAGS)))
    own = np.zeros(n)
    for i, node in enumerate(nodes):
        text = "".join([p for p in node.parts if isinstance(p, str)])
        own[i] = chars[i] = 0 if node.tag in SILENT else len(text)
        links[i], marks[i] = min(node.links, chars[i]), text.count(",") + text.count(".")
        if node.tag in _TAG_OF:
            signs[i, len(ROLES) + _TAG_OF[node.tag]] = 1
        for token in _TOKENS.findall(node.attrs):
            if token.lower() in _ROLE_OF:
                signs[i, _ROLE_OF[token.lower()]] = 1
        if node.parent is not None:
            p = node.parent.index
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
            above[i] = np.maximum(above[p], signs[p])
    for i in range(n - 1, 0, -1):
        p = nodes[i].parent.index
        for total in (chars, links, marks, below):
            total[p] += total[i]
    parent = np.array([0 if x.parent is None else x.parent.index for x in nodes])
    size = np.maximum(chars, 1)
    numbers = [
        depth, np.log1p(chars), np.log1p(own), links / size, marks / size, np.log1p(chars / below), np.log1p(below), chars / size[parent],
        children, children[parent], place / np.maximum(children[parent], 1), np.log1p(chars[parent] / np.maximum(children[parent], 1)),
    ]
    return np.concatenate([np.stack(numbers, axis=1), signs, above], axis=1)


class _Composer:
    """Composes pages whose elements are known to belong to the article or not."""

    def __init__(self, long: list[str], short: list[str], seed: int):
        self.long, self.short, self.draw = long, short, random.Random(seed)

    def add(self, tag: str, attrs: str, main: bool, parent: Node | None = None, text: str = "", link: bool = False) -> Node:
        node = Node(tag, attrs, parent, len(self.nodes))
        if parent is not None:
            parent.parts.append(node)
        if text:
            node.parts.append(text)
            node.links = len(text) * link
        self.nodes.append(node)
        self.labels.append(main)
        return node

    def named(self, role: str) -> str:
        words = ROLES[role].split()
        return " ".join(self.draw.sample(words, self.draw.choice((1, 1, 2))))

    def other(self, role: str, parent: Node) -> None:
        """A block that isn't part of the article."""
        d = self.draw
        tag = TAGS.get(role, "div section").split()[0] if d.random() < 0.5 else d.choice(("div", "section", "ul"))
        named = d.random() < 0.85 or tag in ("div", "section", "ul")
        box = self.add(tag, self.named(role) if named else "", False, parent)
        if role in ("menu", "share") or d.random() < 0.3:
            items = self.add("ul", "", False, box) if d.random() < 0.6 else box
            for _ in range(d.randint(2, 9)):
                self.add(d.choice(("li", "li", "div")), "", False, items, d.choice(self.short), d.random() < 0.9)
        elif role == "comments":
            for _ in range(d.randint(1, 6)):
                one = self.add(d.choice(("div", "li", "article")), d.choice((self.named(role), "")), False, box)
                for _ in range(d.randint(1, 3)):
                    self.add("p", "", False, one, d.choice(self.long))
        elif d.random() < 0.5:
            box.parts.append(d.choice(self.short + self.long))
        else:
            for _ in range(d.randint(1, 4)):
                self.add(d.choice(("p", "p", "h3", "div", "li")), "", False, box, d.choice(self.short + self.long), d.random() < 0.3)

    def article(self, parent: Node) -> None:
        d = self.draw
        tag = d.choice(("article", "article", "main", "div", "div", "section"))
        box = self.add(tag, self.named("content") if tag in ("div", "section") or d.random() < 0.3 else "", True, parent)
        if d.random() < 0.2:
            box = self.add("div", d.choice(("", self.named("content"))), True, box)
        if d.random() < 0.8:
            self.add(d.choice(("h1", "h1", "h2")), "", True, box, d.choice(self.short + self.long)[:80])
        for _ in range(d.choice((0, 1, 1, 2, 3, 5, 9, 20))):
            kind = d.random()
            if kind < 0.74:
                self.add("p", "", True, box, d.choice(self.long if d.random() < 0.7 else self.short))
            elif kind < 0.8:
                self.add(d.choice(("h2", "h3", "blockquote", "pre")), "", True, box, d.choice(self.short + self.long))
            elif kind < 0.86:
                items = self.add(d.choice(("ul", "ol", "table")), "", True, box)
                for _ in range(d.randint(2, 6)):
                    self.add("tr" if items.tag == "table" else "li", "", True, items, d.choice(self.short + self.long))
            else:
                self.other(d.choice(("advert", "share", "sidebar", "form", "notice")), box)
        if d.random() < 0.3:
            box.parts.append(d.choice(self.long))
        if d.random() < 0.15:
            self.other("comments", box)

    def page(self) -> tuple[np.ndarray, np.ndarray]:
        self.nodes, self.labels = [], []
        d = self.draw
        body = self.add("body", "", True, self.add("html", "", True))
        for role in ("header", "menu", "notice", "advert"):
            if d.random() < 0.6:
                self.other(role, body)
        inner = self.add("div", d.choice(("", "page", "wrapper")), True, body) if d.random() < 0.5 else body
        if d.random() < 0.2:
            self.other("sidebar", inner)
        self.article(inner)
        for role in ("share", "comments", "sidebar", "form", "advert", "notice"):
            if d.random() < 0.3:
                self.other(role, d.choice((inner, body)))
        if d.random() < 0.8:
            self.other("footer", body)
        return features(self.nodes), np.array(self.labels, dtype=float)


def train(texts: list[str], pages: int = TRAINING_PAGES, seed: int = 3) -> BoostedTrees:
    """Fit the element model on ``pages`` composed pages that use the given texts."""
    draw = random.Random(seed)
    made = [" ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(draw.choice((2, 4, 15, 60)))) + "." for _ in range(40)]
    texts = sorted({t for t in texts if t.strip()}) + made
    long, short = [t for t in texts if len(t) >= 60], [t for t in texts if len(t) < 60]
    composer = _Composer(long, short, seed)
    rows, labels = zip(*(composer.page() for _ in range(pages)))
    return fit(np.concatenate(rows), np.concatenate(labels))


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Which elements to keep: never one whose parent is dropped."""
    worth = odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        if nodes[i].tag in SILENT:
            worth[i] = -np.inf
        elif nodes[i].tag == "body":
            worth[i] = np.inf
        elif worth[i] > 0:
            worth[nodes[i].parent.index] += worth[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent.index] and bool(worth[i] > 0)
    return kept


def main_text(df: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """``df`` plus ``text``, the main text of each page.

    It has the article with its headings, lists and tables, without menus, page
    headers and footers, sidebars, notices, adverts, forms, scripts and comments.
    Character references are decoded, white space is made single and blocks are
    joined by one space. Null, empty and broken pages are read as far as they go;
    without an article the text is empty. Repeated rows give equal texts, and an
    existing ``text`` is replaced.

    The model is fitted to texts from the first ``sample_chars`` characters of at most
    ``sample_pages`` pages, the first by a hash of their content, so reruns agree;
    every page is then read in full.
    """
    seen = df.where(F.length(html) > 0).select(F.col(html).alias("html")).orderBy(F.xxhash64("html")).limit(sample_pages)
    texts = [
        " ".join(p.split())[:600] for row in seen.toLocalIterator() for node in parse(row.html[:sample_chars]) if node.tag not in SILENT for p in node.parts if isinstance(p, str)
    ]
    model = train(texts)

    @F.arrow_udf("string")
    def extracted(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in column:
            out: list[str] = []
            for k in range(0, len(batch), 200):
                pages = [parse(page.as_py() or "") for page in batch[k : k + 200]]
                odds = model.log_odds(np.concatenate([features(nodes) for nodes in pages]))
                ends = np.cumsum([len(nodes) for nodes in pages])
                out += [kept_text(nodes, decode(nodes, odds[e - len(nodes) : e])) for nodes, e in zip(pages, ends)]
            yield pa.array(out, pa.string())

    return df.withColumn("text", extracted(F.col(html)))
