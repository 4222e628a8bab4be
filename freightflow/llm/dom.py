"""A small document tree of an HTML page, tolerant of unclosed tags."""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FORMULA = (
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms msqrt mstyle "
    "msub msubsup msup mtable mtext munder munderover none semantics"
)
INLINE = frozenset(
    f"a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr label {_FORMULA}".split()
)
#: Parts of formulas that a space sets apart from what stands before.
_APART = frozenset("mtr mlabeledtr mtd mspace annotation annotation-xml".split())
#: Their content is never text of the page.
SILENT = frozenset("script style noscript template title head svg iframe object select textarea button".split())
_IN_HEAD = frozenset("head title meta link base style script noscript template".split())
_CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_SAME_LEVEL = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}


class Node:
    """An element that isn't inline. ``parts`` holds its own text and its child
    elements in page order; inline elements are dissolved into the text."""

    __slots__ = ("tag", "attrs", "parent", "parts", "links", "index")

    def __init__(self, tag: str, attrs: str, parent: Node | None, index: int = 0):
        self.tag, self.attrs, self.parent, self.index = tag, attrs, parent, index
        self.parts: list[str | Node] = []
        self.links = 0  # characters of own text inside links


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Node("html", "", None)
        self.nodes = [self.at]
        self.in_link = 0
        # The open elements from the root on, and the places of each tag among them, so
        # that closing never has to climb the tree.
        self.open = [self.at]
        self.places: dict[str, list[int]] = defaultdict(list)

    def _close(self, tags: set[str] | frozenset[str], stop: set[str] | frozenset[str]) -> None:
        """Close the innermost open element with one of the tags, and all in it, unless
        it lies outside of one that stops the search."""
        inner = max((self.places[t][-1] for t in tags if self.places[t]), default=0)
        if inner > max((self.places[t][-1] for t in stop if self.places[t]), default=0):
            for node in reversed(self.open[inner:]):
                self.places[node.tag].pop()
            del self.open[inner:]
            self.at = self.open[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link += tag == "a"
            return
        if tag in VOID or tag in _APART:
            self.at.parts.append(" ")
            return
        if tag == "html":
            return
        if tag not in _IN_HEAD:
            self._close({"head"}, set())
        if tag in _CLOSES_PARAGRAPH:
            self._close({"p"}, {"table", "td", "li", "div", "article", "section"})
        if tag in _SAME_LEVEL:
            self._close(*_SAME_LEVEL[tag])
        node = Node(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")), self.at, len(self.nodes))
        self.nodes.append(node)
        self.at.parts.append(node)
        self.at = node
        self.places[tag].append(len(self.open))
        self.open.append(node)
        self.in_link = 0

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
        elif tag not in VOID and tag not in _APART:
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)
        if self.in_link:
            self.at.links += len(data)


def parse(html: str) -> list[Node]:
    """The elements of a page in page order, the root first."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.nodes


def kept_text(nodes: list[Node], kept: list[bool]) -> str:
    """The text of the kept elements in page order. White space inside a block is
    made single, and blocks are joined by one space."""
    blocks, held, stack = [], [], [nodes[0]]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            held.append(part)
            continue
        blocks.append("".join(held))
        held = []
        if part is not None and kept[part.index]:
            stack.append(None)
            stack.extend(reversed(part.parts))
    blocks.append("".join(held))
    return " ".join(" ".join(blocks).split())
