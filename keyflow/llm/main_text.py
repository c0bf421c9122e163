"""The main text of web pages by composite text density.

For every element, the density is its characters per tag, adjusted for links: text inside links
counts against it, and the more so the more of the page is links. The sum of the densities of an
element's children tells a body of text from a wrapper around many small parts. The smallest
density on the path from the body to the densest element is the threshold: among the elements that
reach it, the subtree with the largest density sum is the article.

Elements that never hold an article (scripts, menus, comment sections) are removed first. Forms, page
headers and elements named after a side part are removed too, unless they hold most of the page's text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("script style noscript template head nav footer aside button select textarea iframe object svg "
                    "canvas dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strong sub sup time tt u var wbr".split())
# Elements that end where another of their kind, or of the block kind, begins.
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                            "ol p pre section table ul".split()),
             "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
             "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"}), "tr": frozenset({"tr"}),
             "option": frozenset({"option"})}
# Elements whose own header belongs to the article.
ARTICLE = frozenset("article main section".split())
# Words that name a part beside the article, and words that say where or of what kind it is. A name in
# class, id or role counts if it holds one of the first and nothing but these.
SIDE = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus "
                 "footer menu nav navbar navigation newsletter notice popup promo promotion related replies share sharing sidebar "
                 "social sponsor sponsored subscribe toolbar widget widgets".split())
PLACE = frozenset("area article bar block blog bottom box button buttons consent container entry form group icons inner item items left "
                  "links list main page panel post posts primary right row secondary section site slot thread top unit wrap "
                  "wrapper".split())
PAGE_HEADERS = frozenset("header masthead site-header global-header top-header".split())
# A comment section can be longer than the article, so its plain name is enough.
COMMENTS = frozenset("comment comments disqus disqus_thread replies".split())
SPACE = re.compile(r"\s+")


def names_side_part(name: str) -> bool:
    """Whether a class name says that its element stands beside the article."""
    words = set(re.split("[_-]+", name))
    return not words.isdisjoint(SIDE) and words <= SIDE | PLACE


class Node:
    """An element with its text and children in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "doubtful", "inner", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, doubtful: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.inner: bool = tag in ARTICLE or parent is not None and parent.inner
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class PageParser(HTMLParser):
    """Builds the element tree of a page, however its tags are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in CLOSED_BY.get(self.at.tag, ()):
            self.at = self.at.parent
        elif tag not in INLINE:
            # A block ends an open paragraph, also from within an inline element of it.
            node = self.at
            while node.tag in INLINE:
                node = node.parent
            if tag in CLOSED_BY.get(node.tag, ()):
                self.at = node.parent
        names = {n for name, value in attrs if name in ("class", "id", "role") and value for n in value.lower().split()}
        comments = not names.isdisjoint(COMMENTS)
        header = not self.at.inner and (tag == "header" or not names.isdisjoint(PAGE_HEADERS))
        beside = tag == "form" or header or any(map(names_side_part, names))
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        node = Node(tag, self.at, tag in DROPPED or comments or hidden, beside)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent is not None and node.tag != tag:
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def parse_html_declaration(self, i: int) -> int:
        """Skips ``<!...>``; what isn't a comment or document type counts as a comment, up to the next ``>``."""
        if self.rawdata.startswith("<![", i):
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)
        return super().parse_html_declaration(i)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _in_order(root: Node) -> list[Node]:
    """Elements that aren't dropped, parents first."""
    out = [root]
    for node in out:
        out.extend(p for p in node.parts if isinstance(p, Node) and not p.dropped)
    return out


def drop_side_parts(root: Node) -> None:
    """Drops the doubtful elements that hold at most half of the page's text outside links."""
    nodes = _in_order(root)
    if not any(node.doubtful for node in nodes):
        return
    plain = {}
    for node in reversed(nodes):
        plain[node] = 0 if node.tag == "a" else sum(
            len("".join(p.split())) if isinstance(p, str) else plain.get(p, 0) for p in node.parts)
    for node in nodes:
        node.dropped = node.doubtful and 2 * plain[node] <= plain[root]


def measure_density(root: Node) -> list[Node]:
    """Fills in densities and density sums of the tree; returns its elements, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars += sum(len(SPACE.sub("", p)) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            per_tag = node.chars / max(node.tags, 1)
            base = math.log(node.chars / plain * max(node.link_chars, 1) + share * node.chars + math.e)
            links = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = per_tag * math.log(max(links, 1.0) + 1) / base
        if node.parent is not None:
            node.parent.total += node.density
    return nodes


def find_article(root: Node) -> Node:
    """The subtree with the largest density sum above the threshold of the path to the densest element."""
    nodes = measure_density(root)
    blocks = [n for n in nodes if n.tag not in INLINE]
    densest = max(blocks, key=lambda n: n.total)
    threshold, node = densest.density, densest
    while node is not None:
        threshold, node = min(threshold, node.density), node.parent
    article = max((n for n in blocks if n.density >= threshold), key=lambda n: n.total)
    # The heading and short parts beside the paragraphs belong to the article that encloses them.
    node = article
    while node is not None:
        if node.tag in ("article", "main"):
            return node
        node = node.parent
    return article


def blocks_of(article: Node) -> list[str]:
    """Texts of the blocks in page order, white space turned into single spaces."""
    blocks, text, todo = [], [], [article]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            text.append(part)
        elif part is None:
            blocks.append(SPACE.sub(" ", "".join(text)).strip())
            text = []
        elif part.tag == "br":
            text.append(" ")
        elif not part.dropped:
            edge = [] if part.tag in INLINE else [None]
            todo += [*edge, *reversed(part.parts), *edge]
    blocks.append(SPACE.sub(" ", "".join(text)).strip())
    return [b for b in blocks if b]


def extract_text(html: str | None) -> str:
    """The article of a page as blocks with an empty line between them; empty if there is none."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    drop_side_parts(parser.root)
    return "\n\n".join(blocks_of(find_article(parser.root)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    The whole of ``html`` is read; null counts as empty. A page without text gives "".
    """

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in parts:
            yield html.map(extract_text, na_action=None)

    text = F.pandas_udf(run, "string")(F.col("html").cast("string"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_pages(read_table(spark, folder, "pages"))
