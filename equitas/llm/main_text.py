"""Main text of web pages by tree scoring.

Paragraphs earn points for their length and their commas and pass them to
their ancestors; an element's points shrink with the share of its text that is
links.  If the page marks articles, the one with the best container is the text.
Otherwise what lies around the best container is kept too, be it short or long,
except for parts that are mostly links.  Menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles and reader comments are left out before scoring.

A null or empty page, and one without text outside those parts, has an empty
text.  Unclosed and misnested tags are repaired as browsers do for common cases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas.llm.texts import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold article text.
DROPPED = frozenset(
    "applet aside audio button canvas dialog embed footer form head iframe input map menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
#: An element of the key closes open elements of the value, up to the nearest container that scopes them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARAGRAPHS = frozenset("p pre blockquote li dd td h1 h2 h3 h4 h5 h6 #block".split())

#: Words that name a part around an article in its class, id or role.
ASIDE_WORDS = frozenset(
    "menu nav navbar navigation breadcrumb breadcrumbs pagination "  # menus
    "header banner footer contentinfo sidebar complementary related "  # headers, footers and sidebars
    "notice notices cookie cookies consent popup modal "  # notices
    "ad ads advert adverts advertisement promo sponsored "  # adverts
    "search newsletter subscribe signup share social "  # forms and buttons
    "comment comments replies".split()  # reader comments
)
#: Before such a word these say what an element has around it, not what it is: ``with-sidebar``.
HAVING = frozenset("with without has have no show hide".split())
KEPT = frozenset({"html", "body", "article", "main"})
HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())


def names_aside(value: str) -> bool:
    """Whether a class, id or role names a part around the article."""
    for name in value.lower().split():
        words = re.split("[_-]+", name)
        if not HAVING.intersection(words) and ASIDE_WORDS.intersection(words):
            return True
    return False


class Element:
    """An element with its children in order: texts and elements."""

    __slots__ = ("tag", "parent", "children", "dropped", "points", "size", "linked")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[str | Element] = []
        self.points = 0.0
        self.size = self.linked = 0

    def link_density(self) -> float:
        return self.linked / self.size if self.size else 0.0


class TreeBuilder(HTMLParser):
    """Builds the element tree of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("#root", None)

    def parse_html_declaration(self, i: int) -> int:
        """Skip marked sections such as ``<![endif]>`` up to the next ``>``, as browsers do."""
        if not self.rawdata.startswith("<![", i):
            return super().parse_html_declaration(i)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        dropped = tag in DROPPED or tag == "header" and not self._inside("article")
        if not dropped and tag not in KEPT:
            dropped = any(
                value and (name in ("class", "id", "role") and names_aside(value) or name == "aria-hidden" and value == "true")
                or name == "hidden"
                for name, value in attrs
            )
        element = Element(tag, self.at, dropped)
        self.at.children.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"td", "th", "table", "article"} - {tag} if tag not in BLOCKS else set())

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _inside(self, tag: str) -> bool:
        at: Element | None = self.at
        while at is not None and at.tag != tag:
            at = at.parent
        return at is not None

    def _close(self, tags: set[str], scope: set[str] | frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``scope`` is nearer."""
        at: Element | None = self.at
        while at is not None and at.tag not in tags:
            if at.tag in scope:
                return
            at = at.parent
        if at is not None and at.parent is not None:
            self.at = at.parent


def walk(top: Element) -> Iterator[tuple[Element, str | None]]:
    """Elements as they open (with None), their texts, and elements as they close (with "")."""
    stack: list[tuple[Element, Iterator[str | Element]]] = [(top, iter(top.children))]
    yield top, None
    while stack:
        element, rest = stack[-1]
        child = next(rest, None)
        if child is None:
            yield element, ""
            stack.pop()
        elif isinstance(child, str):
            if child:
                yield element, child
        elif not child.dropped:
            yield child, None
            stack.append((child, iter(child.children)))


def text_blocks(top: Element) -> list[str]:
    """Texts of the blocks below ``top`` in page order, white space made single."""
    blocks, parts = [], []
    for element, text in walk(top):
        if text:
            parts.append(text)
        elif element.tag in BLOCKS:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
        elif element.tag in ("br", "td", "th"):
            parts.append(" ")
    blocks.append(" ".join("".join(parts).split()))
    return [block for block in blocks if block]


def score(top: Element) -> list[Element]:
    """Give every element below ``top`` its size, its linked size and its points; returns the elements in page order."""
    elements, links = [], 0
    own: dict[int, list[int]] = {}
    for element, text in walk(top):
        if text is None:
            elements.append(element)
            links += element.tag == "a"
        elif text:
            size = len(text.strip())
            element.size += size
            element.linked += size * bool(links)
            # Text that lies bare in a container counts as a paragraph of that container.
            holder = element
            while holder.tag not in BLOCKS and holder.tag not in PARAGRAPHS and holder.parent is not None:
                holder = holder.parent
            told = own.setdefault(id(holder), [0, 0])
            told[0] += size
            told[1] += text.count(",") + text.count("،") + text.count("、") + text.count("，")
        else:
            links -= element.tag == "a"
            size, commas = own.pop(id(element), (0, 0))
            if size:
                points = 1 + commas + min(size / 100, 3)
                holder = element.parent if element.tag in PARAGRAPHS else element
                for share in (1.0, 0.5, 0.25, 0.125):
                    if holder is None:
                        break
                    holder.points += points * share
                    holder = holder.parent
            if element is not top and element.parent is not None:
                element.parent.size += element.size
                element.parent.linked += element.linked
    for element in elements:
        element.points *= 1 - element.link_density()
    return elements


def without_link_lists(best: Element) -> Element:
    """Take parts that are mostly links out of all that surrounds ``best``; returns the ``main`` or page around it.

    A headline stays even as a link, since many lead to their own article.
    """
    while best.tag != "main" and best.parent is not None:
        outer, kept = best.parent, []
        # A block is a part of its own; bare texts and inline elements in a row are one part.
        for _, group in groupby(outer.children, lambda x: id(x) if isinstance(x, Element) and x.tag in BLOCKS else None):
            part = list(group)
            size = sum(len(x.strip()) if isinstance(x, str) else x.size for x in part)
            linked = sum(x.linked for x in part if isinstance(x, Element))
            if linked * 2 <= size or any(x is best or isinstance(x, Element) and x.tag in HEADLINES for x in part):
                kept += part
        outer.children, best = kept, outer
    return best


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line feeds."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    elements = score(builder.root)
    articles = [element for element in elements if element.tag == "article" and element.size]
    if not articles:
        hidden = hidden_article(builder.root)
        if hidden is not None:
            return article_text(hidden)
    if articles:
        best = max((x for article in articles for x, text in walk(article) if text is None), key=lambda element: element.points)
        while best.tag != "article" and best.parent is not None:
            best = best.parent
        return article_text(best)
    best = max(elements, key=lambda element: element.points)
    if not best.points:
        return "\n".join(text_blocks(builder.root))
    at: Element | None = best
    while at is not None:
        if at.tag == "main":
            best = at
        at = at.parent
    return "\n".join(text_blocks(without_link_lists(best)))


def article_text(article: Element) -> str:
    """The text of an article without those inside it, which are comments on it or teasers."""
    for element, _ in walk(article):
        for child in element.children:
            if isinstance(child, Element) and child.tag == "article":
                child.dropped = True
    return "\n".join(text_blocks(article))


def hidden_article(root: Element) -> Element | None:
    """The largest article inside left-out parts, if it is longer than all the text outside them."""
    found, most, stack = None, root.size, [root]
    while stack:
        element = stack.pop()
        if element.tag == "article":
            size = sum(len(text.strip()) for _, text in walk(element) if text)
            if size > most:
                found, most = element, size
        elif element.tag not in DROPPED:
            stack.extend(x for x in element.children if isinstance(x, Element))
    return found


def extract_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the column ``html`` replaced by the main ``text`` of each page."""
    rest = df.drop(text) if text != html else df
    kept = [name for name in rest.columns if name != html]
    schema = rest.select(*kept, F.lit("").alias(text)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, html):
            texts = pa.array([main_text(page) for page in part.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), texts], names=[*kept, text])

    return rest.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
