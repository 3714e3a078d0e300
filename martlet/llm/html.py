"""Main text of web pages by scoring the containers of their paragraphs.

Each paragraph gives points for its length and its commas to its parent and,
halved with every step, to the containers above. A container's points are
discounted by the share of its text that stands in links. The best container is
kept, and with it those of its siblings that score nearly as well or are plain
paragraphs of prose. An <article> or <main> element gets a head start, in
proportion to its share of the page's text.

Navigation, forms, adverts, notices and reader comments are left out before
scoring, by element or by the names in their class, id or role. Names such as
"sidebar" or "related" only score an element down, as they may stand on a container
of the whole page; inside the container that is kept, such elements are left out. A
name counts only as a whole: "share-buttons" does, but "share-price" doesn't.

Null and empty pages have an empty text. Unclosed elements end with their parent.
The time is in proportion to the length of the page, however deep its elements nest.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^<>]*>|<\?[^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: The words of a name like "share-buttons" or "shareButtons"; digits and single letters don't count.
PARTS = re.compile(r"[A-Z]{2,}(?![a-z])|[A-Z]?[a-z]+")

#: Their content isn't markup.
RAW = {x: re.compile(rf"</{x}\s*>", re.I) for x in "script style textarea title noscript template iframe svg xmp".split()}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: They end an open paragraph, heading or item of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
DROPPED = frozenset("nav footer aside form button select head menu dialog".split())

#: Names of what is never main text.
FOREIGN = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promoted cookie cookies consent notice notices popup modal "
    "newsletter subscribe comment comments disqus replies respond".split()
)
#: Names of what is rarely main text.
UNLIKELY = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pager pagination sidebar complementary contentinfo footer share sharing "
    "social related toolbar widget search".split()
)
#: Names of page headers; within an article they hold its headline.
HEADERS = frozenset("header masthead banner".split())
#: They may stand beside the names above without changing what these say.
NEUTRAL = frozenset(
    "area articles bar block bottom box button buttons container global group icons inner item items left link links list main "
    "outer page panel posts primary right secondary section signup site slot stories thread top unit wrap wrapper".split()
)

HEAD_START = {"article": 25.0, "main": 15.0}
#: What is left of the points of text in an unlikely element.
UNLIKELY_SHARE = 0.1
#: A sibling is kept from this share of the best score on.
SIBLING_SHARE = 0.2
STEPS_UP = 4


class Node:
    """An element. Its figures leave out the unlikely elements in it."""

    __slots__ = ("name", "parent", "block", "dropped", "unlikely", "doubt", "score", "chars", "link_chars", "first", "end")

    def __init__(self, name: str, parent: Node | None, dropped: bool = False, unlikely: bool = False) -> None:
        self.name, self.parent, self.dropped, self.unlikely = name, parent, dropped, unlikely
        #: The closest element that is a block, itself included.
        self.block = self if parent is None or name in BLOCKS else parent.block
        #: How many unlikely elements it stands in, itself included.
        self.doubt: int = unlikely + (parent.doubt if parent else 0)
        self.score, self.chars, self.link_chars = 0.0, 0, 0
        #: The range of its text blocks.
        self.first, self.end = 1 << 62, 0

    def above(self) -> Iterator[Node]:
        node = self.parent
        while node is not None:
            yield node
            node = node.parent

    def points(self) -> float:
        return self.score * self.prose_share()

    def prose_share(self) -> float:
        return 1 - self.link_chars / max(self.chars, 1)


def _named(attributes: str, words: frozenset[str]) -> bool:
    """Whether a class, id or role consists of one of the words and neutral ones."""
    for name in " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).split():
        parts = {x.lower() for x in PARTS.findall(name) if len(x) > 1}
        if parts & words and parts <= words | NEUTRAL:
            return True
    return False


def parse(page: str) -> tuple[list[Node], list[tuple[Node, str, int]]]:
    """The elements, parents first, and the text blocks in page order, each with its element and its characters in links."""
    node = Node("", None)
    nodes, found = [node], []
    inside: dict[str, list[Node]] = defaultdict(list)
    text: list[str] = []
    at, linked = 0, 0
    in_link = False
    unclosed = set()

    def end_block() -> None:
        nonlocal linked
        if text:
            block = " ".join("".join(text).split())
            if block:
                found.append((node.block, block, min(linked, len(block))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        if part and not node.dropped:
            part = html.unescape(part)
            text.append(part)
            linked += len(part) if in_link else 0

    def leave(last: Node) -> None:
        """Closes the open elements up to the given one."""
        nonlocal node
        while True:
            inside[node.name].pop()
            node, left = node.parent, node
            if left is last:
                return

    while (token := TOKEN.search(page, at)) is not None:
        add(page[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        name, attributes = token[2].lower(), token[3]
        if token[1]:
            if name in BLOCKS:
                end_block()
            if name == "a":
                in_link = False
            # The end of a phrase doesn't close the blocks in it.
            if inside[name] and (name in BLOCKS or inside[name][-1].block is node.block):
                leave(inside[name][-1])
        elif name == "br":
            add(" ")
        elif name in RAW:
            if name == "svg" and attributes.endswith("/"):
                continue
            close = None if name in unclosed else RAW[name].search(page, at)
            if close:
                at = close.end()
            elif name == "svg":
                unclosed.add(name)
            else:
                at = len(page)
        else:
            if name in BLOCKS:
                end_block()
                ended = CLOSES.get(name, set()) | {"p"}
                while node.block.name in ended:
                    leave(node.block)
            if name == "a":
                in_link = True
            if name not in VOID and not attributes.endswith("/"):
                in_article = bool(inside["article"] or inside["main"])
                dropped, unlikely = node.dropped or name in DROPPED or (name == "header" and not in_article), False
                if attributes and not dropped and name not in ("html", "body", "main"):
                    dropped = _named(attributes, FOREIGN)
                    unlikely = name != "article" and _named(attributes, UNLIKELY if in_article else UNLIKELY | HEADERS)
                node = Node(name, node, dropped, unlikely)
                nodes.append(node)
                inside[name].append(node)
    add(page[at:])
    end_block()
    return nodes, found


def _score(nodes: list[Node], found: list[tuple[Node, str, int]]) -> None:
    for i, (owner, block, linked) in enumerate(found):
        owner.chars += len(block)
        owner.link_chars += linked
        owner.first, owner.end = min(owner.first, i), i + 1
        points = (1 + block.count(",") + min(len(block) / 100, 3)) * UNLIKELY_SHARE**owner.doubt
        node = owner if owner.name in ("", "div", "section", "article", "main", "body", "td") else owner.parent
        for _ in range(STEPS_UP):
            if node is None or node.doubt < owner.doubt:
                break
            node.score += points
            points /= 2
            node = node.parent
    for node in reversed(nodes[1:]):
        above = node.parent
        above.first, above.end = min(above.first, node.first), max(above.end, node.end)
        if not node.unlikely:
            above.chars += node.chars
            above.link_chars += node.link_chars


def main_text(page: str) -> str:
    """The blocks of the main content, joined by line breaks."""
    nodes, found = parse(page)
    if not found:
        return ""
    _score(nodes, found)
    whole = sum(len(block) * UNLIKELY_SHARE**owner.doubt for owner, block, _ in found)

    def value(node: Node) -> float:
        share = node.chars * UNLIKELY_SHARE**node.doubt / whole
        return (node.score + HEAD_START.get(node.name, 0.0) * share) * node.prose_share()

    best = max((x for x in nodes if x.chars), key=value)
    if best.name not in HEAD_START:
        # A container that only wraps paragraphs of an article gives way to it.
        best = next((x for x in best.above() if x.name in HEAD_START and x.doubt == best.doubt), best)

    def belongs(node: Node) -> bool:
        """Whether a sibling of the best container is main text too."""
        alike = node.prose_share() > 0.5 and node.points() >= SIBLING_SHARE * best.points()
        if best.name in HEAD_START:
            headline = node.name in ("h1", "header") and best.parent.name == "main" and node.end <= best.first
            return headline or (node.name == best.name and alike)
        return alike or (node.name == "p" and node.chars > 80 and node.prose_share() > 0.75)

    kept = [best, *(x for x in nodes if x.parent is best.parent and x is not best and x.chars and not x.unlikely and belongs(x))]
    kept.sort(key=lambda x: x.first)
    return "\n".join(found[i][1] for x in kept for i in range(x.first, x.end) if found[i][0].doubt == x.doubt)


def extract(page: Column) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return texts(page)
