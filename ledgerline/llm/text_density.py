"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from html import unescape
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_udf

#: A comment, declaration or tag.  One that is never closed ends where the next begins.
TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^<>]*(?:>|(?=<)|$)|"
                 r"<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|(?=<)|$)", re.DOTALL)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article's text.
ASIDE = frozenset("nav header footer aside form script style noscript template iframe svg canvas button select textarea "
                  "menu dialog head title object audio video".split())
#: Start tags that end an open element of the same group.
CLOSES = {**dict.fromkeys("li dt dd tr td th option".split()), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
          "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "notice popup modal newsletter subscribe subscription sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "share sharing social related recommended footer masthead toolbar widget widgets pagination pager".split())
READERS = re.compile(r"(?:reader-?|user-?)?comments?(?:-?(?:list|area|body|section|thread|item|box|form))?$|disqus|"
                     r"respond$|replies$")


#: Elements nested deeper than this keep their text in the element around them, as in browsers.
MAX_DEPTH = 250


class Node:
    """An element with its text pieces and children in page order, and their summed counts."""

    __slots__ = ("tag", "names", "parent", "depth", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, names: list[str], parent: Node | None):
        self.tag, self.names, self.parent = tag, names, parent
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list[str | Node] = []


def parse(html: str) -> Node:
    """Element tree of a page, with the end tags that authors leave out."""
    root = node = Node("body", [], None)
    at, size = 0, len(html)
    while at < size:
        match = TAG.search(html, at)
        if not match:
            break
        if match.start() > at:
            node.parts.append(html[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            above = node
            while above.parent and above.tag != tag:
                above = above.parent
            if above.parent:
                node = above.parent
            continue
        if tag in ("html", "body"):
            continue
        if tag not in INLINE or tag in CLOSES:
            ends, stop = CLOSES.get(tag) or {"p"}, LISTS if tag in CLOSES else ()
            above = node
            while above.parent and above.tag not in ends and above.tag not in stop and (
                    tag in CLOSES or above.tag in INLINE):
                above = above.parent
            if above.parent and above.tag in ends:
                node = above.parent
        names = [n for m in HINT.finditer(match[3]) for n in (m[1] or m[2] or m[3] or "").lower().split()]
        child = Node(tag, names, node)
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
            at = end.start() if end else size
        if tag in RAW or tag not in VOID and not match[3].endswith("/") and child.depth < MAX_DEPTH:
            node = child
    node.parts.append(html[at:])
    return root


def _aside(node: Node) -> bool:
    """True for menus, forms, reader comments and other elements that are never part of an article."""
    return node.tag in ASIDE or any(READERS.match(name) for name in node.names)


def _named_furniture(node: Node) -> list[Node]:
    """The outermost blocks that a class, id or role calls an advert, notice, menu or the like."""
    found = []
    for part in node.parts:
        if isinstance(part, Node):
            named = part.tag not in ("article", "main") and any(
                not FURNITURE.isdisjoint(re.split(r"[-_]+", name)) for name in part.names)
            found += [part] if named else _named_furniture(part)
    return found


def _paragraphs(node: Node) -> int:
    """Paragraphs and headings with text below a node."""
    return sum((part.tag in ("p", "h1", "h2", "article", "main") and part.chars > 0) + _paragraphs(part)
               for part in node.parts if isinstance(part, Node))


def _drop_furniture(body: Node) -> None:
    """Empty the blocks that are furniture by name, and count again.

    A name alone does not decide: articles stand in blocks called "story related" or "notice-board" too.  A
    block with several paragraphs stays if it has more text than all blocks without such a name together.
    """
    _count(body)
    named = _named_furniture(body)
    outside = body.chars - sum(node.chars for node in named)
    for node in named:
        if node.chars <= outside or _paragraphs(node) < 2:
            node.parts = []
        else:
            _drop_furniture(node)
    if named:
        _count(body)


def _count(node: Node, in_link: bool = False) -> None:
    """Drop what is never text, then sum characters and tags, and those in links, from the leaves up."""
    in_link = in_link or node.tag == "a"
    node.parts = [p for p in node.parts if isinstance(p, str) or not _aside(p)]
    node.chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
    node.link_chars, node.tags, node.link_tags = node.chars * in_link, 0, 0
    for child in node.parts:
        if isinstance(child, Node):
            _count(child, in_link)
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + (child.tag == "a" or child.tag not in INLINE)
            node.link_tags += child.link_tags + (child.tag == "a")


def _weigh(node: Node, body: Node) -> None:
    """Composite density of a node: characters per tag, lowered the more of them stand in links."""
    node.total = 0.0
    for child in node.parts:
        if isinstance(child, Node):
            _weigh(child, body)
            node.total += child.density * (child.tag not in INLINE)
    c, t, lc, lt = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
    base = log(c / max(1, c - node.link_chars) * node.link_chars + body.link_chars / max(1, body.chars) * c + e)
    node.density = c / t * log(max(1.0, c / lc * t / lt) + e - 1) / log(base + e - 1) if c else 0.0


def _densest(node: Node) -> Node:
    best = node
    for child in node.parts:
        if isinstance(child, Node) and child.tag not in INLINE:
            found = _densest(child)
            if found.total > best.total:
                best = found
    return best


def _article(body: Node) -> Node:
    """The subtree with the largest sum of child densities, widened while its surroundings keep up.

    The lowest density between that subtree and the body is the threshold: a parent is taken instead
    if another of its blocks passes it.  The body itself is taken only for blocks of the same kind.
    """
    best = node = _densest(body)
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    for parent in path[1:]:
        others = [p for p in parent.parts if isinstance(p, Node) and p is not node and p.chars
                  and p.density >= threshold and 2 * p.link_chars < p.chars]
        if parent is body:
            others = [p for p in others if (p.tag, p.names) == (node.tag, node.names)]
        if others:
            best = parent
        node = parent
    return best


def _blocks(node: Node, blocks: list[list[str]]) -> None:
    """Collect text by block; a menu without a name, a list of several links only, is left out."""
    if node.link_tags > 2 and node.tag not in INLINE and 10 * node.link_chars > 9 * node.chars:
        return
    if node.tag not in INLINE:
        blocks.append([])
    elif node.tag == "br":
        blocks[-1].append(" ")
    for part in node.parts:
        if isinstance(part, str):
            blocks[-1].append(part)
        else:
            _blocks(part, blocks)
    if node.tag not in INLINE:
        blocks.append([])


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    body = parse(html)
    _drop_furniture(body)
    if not body.chars:
        return ""
    _weigh(body, body)
    blocks: list[list[str]] = [[]]
    _blocks(_article(body), blocks)
    texts = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def extract_pages(pages: DataFrame, html: str = "html", into: str = "article") -> DataFrame:
    """Add the struct ``into``: ``text``, the article of each page, and ``n_chars``, its code points.

    Null, empty and textless pages give an empty text.  All rows and columns stay; a column already
    named ``into`` is replaced.
    """
    def run(data: bytes) -> tuple:
        text = main_text(data.decode())
        return text, len(text)

    return pages.withColumn(into, text_udf(lambda: run, "text string, n_chars long")(F.col(html)))
