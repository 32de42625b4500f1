"""Extract the main text of web pages by composite text density.

Each page is parsed into a tree of elements. An element's density is its characters per
block tag, scaled by how few of them sit in links. The densities of an element's children are
summed, and the subtree with the largest sum is the core of the main content. Where the page
marks what the core belongs to by main or article elements, all of these stays. Elsewhere the core is
widened along its path to the body until a parent would bring in only links; the smallest
density on that path is the threshold under which lists of links are left out.

Elements that are furniture by their meaning (navigation, forms, asides, scripts)
or by a class, id or role that says so (adverts, cookie notices, reader comments)
are removed before densities are computed. Such a name never removes a main or
article element, nor one that contains them, unless the page has another article
outside such elements: then they hold reader comments or teasers.

Text is joined over inline elements; block elements and line breaks part it with
one space. Null and empty pages, and pages without text, give an empty string.
Unclosed and stray tags are repaired as browsers do for paragraphs and lists.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "img", "br"}
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "canvas", "audio", "video",
          "button", "select", "textarea", "form", "nav", "footer", "aside", "menu", "dialog"}
# Whole names in class, id or role that mark furniture: one of these words, alone or with words that only say which or where.
_WORD = (r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|commentlist|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu"
         r"|modal|nav[a-z]*|newsletter|notice|pagination|popup|promo[a-z]*|related|replies|search|share|sharing|sidebar"
         r"|siteheader|site[_-]header|social|sponsor[a-z]*|subscribe|toolbar|widget|complementary)")
_PLACE = (r"(?:area|bar|block|bottom|box|buttons?|container|form|global|inner|item|left|links?|list|main|media|mobile|outer|page|posts?|primary"
          r"|right|secondary|section|signup|site|slot|top|unit|wrap|wrapper|[0-9]+)")
FURNITURE = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_PLACE}))*(?!\S)", re.I)
MARKS = ("article", "main")
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4",
            "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}


class _Node:
    __slots__ = ("tag", "parent", "parts", "unseen", "named", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: "_Node | None", unseen: bool, named: bool = False):
        self.tag, self.parent, self.parts = tag, parent, []
        self.unseen, self.named = unseen or named, named and not unseen  # named: unseen by its class, id or role alone
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("body", None, False)
        self.open = Counter()  # elements not yet closed, by tag

    def _leave(self, node):
        """Close every open element up to and with ``node``."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            while self.at.parent is not None and self.at.unseen:  # an unclosed head ends here
                self._leave(self.at)
            return
        closes = CLOSED_BY.get(tag)
        if closes or tag in CLOSES_P:
            node = self.at
            while node.parent is not None and (node.tag in INLINE or node.tag == "p"):
                node = node.parent
            inside_p = self.at
            while inside_p.parent is not None and inside_p.tag in INLINE:
                inside_p = inside_p.parent
            if closes and node.tag in closes:
                self._leave(node)
            elif inside_p.tag == "p":
                self._leave(inside_p)
        words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        inside_article = tag == "header" and self.open["article"] > 0
        unseen = tag in UNSEEN or tag == "header" and not inside_article or any(k == "hidden" for k, _ in attrs)
        node = _Node(tag, self.at, unseen, bool(words and FURNITURE.search(words)))
        if tag in MARKS:
            around = node
            while around is not None:
                if around.named:
                    around.unseen, around.named = False, tag == "article"
                around = around.parent
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.tag == tag and tag not in ("html", "body"):
            self._leave(self.at)

    def handle_endtag(self, tag):
        if not self.open[tag]:
            return
        node = self.at
        while node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:  # a stray inline end tag closes no block
                return
            node = node.parent
        self._leave(node)

    def handle_data(self, data):
        self.at.parts.append(data)


def _walk(root: _Node) -> list[_Node]:
    """Seen elements, parents first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [p for p in reversed(node.parts) if isinstance(p, _Node) and not p.unseen]
    return order


def _measure(order: list[_Node]) -> None:
    for node in reversed(order):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len("".join(part.split()))
            elif not part.unseen:
                node.chars += part.chars
                node.tags += part.tags + (part.tag not in INLINE)
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = order[0]
    for node in reversed(order):
        if node.chars:
            linked, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + math.e)
            ratio = node.chars / linked * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(ratio + 1) / math.log(base + 1)
        node.total = sum(p.total if p.tag in INLINE else p.density
                         for p in node.parts if isinstance(p, _Node) and not p.unseen)


def _around(node: _Node) -> set[_Node]:
    """The elements that hold ``node``."""
    out = set()
    while node.parent is not None:
        node = node.parent
        out.add(node)
    return out


def _mostly_links(node: _Node) -> bool:
    return node.link_chars * 2 > node.chars


def _marked(order: list[_Node]) -> list[_Node]:
    """The outermost main and article elements with text, without comments and teasers if there are others."""
    found, inside, named = [], set(), set()
    for node in order:
        if node.named or node.parent in named:
            named.add(node)
        if node.parent in inside or node.tag in MARKS and node.chars:
            inside.add(node)
            if node.parent not in inside:
                found.append(node)
    if any(n.tag == "article" and n.chars and not _mostly_links(n) and n not in named for n in order):
        for node in named:
            node.unseen = node.unseen or node.named
        found = [n for n in found if n not in named]
    return [n for n in found if not _mostly_links(n)] or found


def _select(root: _Node) -> tuple[list[_Node], float]:
    """The elements that hold the main content, and the density under which their link lists are left out."""
    order = _walk(root)
    _measure(order)
    marked = _marked(order)  # hides comments and teasers
    best = node = max((n for n in _walk(root) if n.tag not in INLINE), key=lambda n: n.total)
    core = set(_walk(best)) | _around(best)
    if any(n in core for n in marked):
        return marked, 0.0
    threshold = best.density
    while node.parent is not None:
        beside = [p for p in node.parent.parts if p is not node and (p.strip() if isinstance(p, str) else p.chars and not p.unseen)]
        if beside and all(isinstance(p, _Node) and _mostly_links(p) for p in beside):
            break
        node = node.parent
        if beside:
            best, threshold = node, min(threshold, node.density)
    return [best], threshold


def main_text(html: str | None) -> str:
    """The article text of one page."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    chosen, threshold = _select(tree.root)
    pieces: list[str] = []
    stack: list = chosen[::-1]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif part.tag == "br":
            pieces.append(" ")
        elif part.tag in INLINE:
            stack += [] if part.unseen else reversed(part.parts)
        elif not part.unseen and (not _mostly_links(part) or part.density >= threshold or part in chosen):
            stack += [" ", *reversed(part.parts), " "]
        else:
            pieces.append(" ")
    return re.sub(r"[ \t\n\r\f]+", " ", "".join(pieces)).strip(" ")


def extract_text(html: Column) -> Column:
    """The main text of each page in ``html``."""
    return F.arrow_udf(lambda pages: pa.array([main_text(x.as_py()) for x in pages], pa.string()), "string")(html)


ship_by_value(__name__)
