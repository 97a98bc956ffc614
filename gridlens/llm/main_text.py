"""Main text of web pages by composite text density.

Each element gets the characters per tag of its subtree, reduced the more of
them are links; text-level markup such as bold type counts neither as an
element nor as a tag. An element's score is the sum of its children's densities. The
best-scoring element holds the article, and the lowest density on its path up
to the body is the threshold that other parts of the page must reach to count.
Elements that are page furniture by their name, role or class are left out first,
unless the article is in them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import pages

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
TEXTLESS = frozenset("script style noscript template head title button select textarea iframe "
                     "object svg canvas".split())
FURNITURE = frozenset("nav footer aside form dialog menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog "
                            "alert menu menubar toolbar".split())
# A class or id marks furniture when it is one of these words, alone or with PLAIN_WORDS:
# "comment-list" does, the layout names "has-sidebar" and "content-sidebar-wrap" don't.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination pager popup promo promoted related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
PLAIN_WORDS = frozenset(
    "area bar block body bottom box button buttons container count div form group header icons inner "
    "item items left links list main media module page post posts primary right secondary section "
    "site slot text top unit wrap wrapper".split())
WORDS = re.compile(r"[a-z]+")
# What an opening tag closes when it is still open, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table article section main div body".split())


class Node:
    __slots__ = ("tag", "parent", "content", "chars", "tags", "link_chars", "link_tags",
                 "density", "score", "dropped", "furniture", "comments", "in_markup")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False,
                 furniture: bool = False, comments: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.furniture, self.comments = furniture, comments
        # Text-level furniture needs the markup inside it to find its own end.
        self.in_markup = parent is not None and (
            parent.in_markup or furniture and tag in INLINE and tag != "a")
        self.content: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.score = 0.0


class TreeBuilder(HTMLParser):
    """Builds the element tree; unclosed, crossing and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.nodes = [self.root]
        self.open = Counter()       # by tag, so that an end tag without a start costs nothing

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        dropped = self.at.dropped or tag in TEXTLESS
        names = [] if dropped else furniture_names(attrs)
        furniture = not dropped and is_furniture(tag, attrs, names, self.at)
        if tag in INLINE and tag != "a" and not (dropped or furniture or self.at.in_markup):
            if tag == "br":
                self.at.content.append(" ")
            return
        if tag not in INLINE:
            self._close_until(("p",), LISTS | {"td", "th", "li"})
        if tag in CLOSES:
            self._close_until(CLOSES[tag], LISTS)
        node = Node(tag, self.at, dropped, furniture, not COMMENT_WORDS.isdisjoint(names))
        self.at.content.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close_until((tag,), frozenset() if tag not in INLINE else LISTS)

    def _close_until(self, tags, stop: frozenset) -> None:
        """Close the nearest open element of ``tags``, unless one of ``stop`` lies between."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.content.append(data)


def furniture_names(attrs: list[tuple[str, str | None]]) -> list[str]:
    """The furniture words of the classes and ids that mark furniture as a whole."""
    found = []
    for name, value in attrs:
        for one in (value or "").lower().split() if name in ("class", "id") else ():
            words = set(WORDS.findall(one))
            if words <= FURNITURE_WORDS | PLAIN_WORDS:
                found += words & FURNITURE_WORDS
    return found


def is_furniture(tag: str, attrs: list[tuple[str, str | None]], names: list[str],
                 parent: Node) -> bool:
    if tag in FURNITURE or tag == "header" and parent.tag not in ("article", "main", "section"):
        return True
    if any(name == "role" and value in FURNITURE_ROLES or name == "hidden" for name, value in attrs):
        return True
    return bool(names) and tag not in ("article", "main")


def drop_furniture(nodes: list[Node]) -> None:
    """Drop furniture, but nothing that holds an article or main element.

    On a page without such an element outside its furniture, what holds most of the
    plain text is kept as well. A comment is no article.
    """
    plain, holds = {id(n): 0 for n in nodes}, set()
    for node in reversed(nodes):
        if node.dropped:
            continue
        if node.tag in ("article", "main") and not node.comments:
            holds.add(id(node))
        if node.tag != "a":
            plain[id(node)] += sum(len(c.strip()) for c in node.content if isinstance(c, str))
            if node.parent is not None:
                plain[id(node.parent)] += plain[id(node)]
        if id(node) in holds and node.parent is not None:
            holds.add(id(node.parent))
    within: set[int] = set()
    marked = False
    for node in nodes[1:]:
        if node.furniture or id(node.parent) in within:
            within.add(id(node))
        elif node.tag in ("article", "main") and id(node) in holds:
            marked = True
    total = plain[id(nodes[0])]
    for node in nodes[1:]:
        most = not marked and 2 * plain[id(node)] > total
        node.dropped = node.dropped or node.parent.dropped or (
            node.furniture and id(node) not in holds and not most)


def measure(nodes: list[Node]) -> None:
    """Fill in counts, densities and scores. Children come after their parents in ``nodes``."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        node.chars += sum(len(c.strip()) for c in node.content if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        up = node.parent
        if up is not None:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    overall = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.dropped or not node.chars:
            continue
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + overall * node.chars + math.e)
        links = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * max(math.log(links), 0) / math.log(base + 1)
        if node.parent is not None:
            node.parent.score += node.density


def article_nodes(nodes: list[Node]) -> list[Node]:
    """The elements whose subtrees make up the article, in page order."""
    best = max(reversed(nodes), key=lambda n: n.score)
    if not best.score:
        return nodes[:1]
    threshold, node = best.density, best
    while node.parent is not None:
        node = node.parent
        threshold = min(threshold, node.density)
    strongest: dict[int, Node] = {}
    for node in reversed(nodes):
        own = strongest.get(id(node), node)
        own = node if node.score >= own.score else own
        strongest[id(node)] = own
        if node.parent is not None:
            held = strongest.get(id(node.parent))
            if held is None or own.score >= held.score:
                strongest[id(node.parent)] = own
    chosen = {id(strongest[id(n)]) for n in nodes
              if n.parent is not None and not n.dropped and n.density and n.density >= threshold}
    chosen.add(id(best))
    return [n for n in nodes if id(n) in chosen and not inside(n.parent, chosen)]


def inside(node: Node | None, chosen: set[int]) -> bool:
    while node is not None:
        if id(node) in chosen:
            return True
        node = node.parent
    return False


def blocks(top: Node) -> list[str]:
    """Texts of the blocks below ``top``, in page order, white space turned into single spaces."""
    found: list[str] = []
    line: list[str] = []

    def end() -> None:
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()

    stack: list[Node | str | None] = [top]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif not item.dropped:
            if item.tag not in INLINE:
                end()
                stack.append(None)
            stack.extend(reversed(item.content))
    end()
    return found


def extract_text(html: str | None) -> str:
    """The article's blocks joined by line feeds. Null, empty and textless pages give ''."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    drop_furniture(builder.nodes)
    measure(builder.nodes)
    return "\n".join(b for n in article_nodes(builder.nodes) for b in blocks(n))


def main_text(html: Column) -> Column:
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([extract_text(t) for t in texts], dtype="object")

    return F.pandas_udf(extract, "string").asNondeterministic()(html)


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    found = pages(spark, base_dir).select("page_id", "url", main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
