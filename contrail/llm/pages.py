"""Main text of web pages by composite text density.

For every element of a page, the density of its text is the characters per
tag, lowered where much of the text is links.  The element whose children have
the largest sum of densities holds the main text; inline elements are part of
their block's text and add nothing to such a sum.  The least density on its way
up to the body is the threshold that what stands beside this way must reach to
join it; headings and what holds only them always do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW = "script|style|noscript|template|textarea|iframe|svg|title"
#: Attributes, without backtracking and with a bound on their number, so that
#: broken markup can't make a page slow.
_ATTRIBUTES = r"""((?:[^<>"']++|"[^"]*+"|'[^']*+'){0,2000}+)"""
#: An svg that ends in "/>" is empty; the other raw elements need an end tag.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_ATTRIBUTES[1:-1]}(?<=/)>"
    rf"|<({RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*){_ATTRIBUTES}>|<[!?/][^<>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements nested deeper than this count as siblings, as browsers have it.
DEEPEST = 512
#: An opening tag ends these open elements, unless a container stands between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = set("article aside body div dl footer form header main nav ol section table td th ul".split())
#: Elements that never hold main text, by tag.
ASIDE_TAGS = set("head nav aside footer button select dialog menu object".split())
#: Whole words of class, id or role that tell of other text than the main one.
#: They may be joined with each other and with words for places, as in
#: "site-footer", but not with others, as in "no-sidebar".
_ASIDE = (
    "(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay"
    "|newsletter|subscri[a-z]+|signup|login|share|sharing|social|sidebar|side-bar|widgets?|menu|nav|navbar|navigation|breadcrumbs?"
    "|pagination|pager|toolbar|comments?|commentlist|disqus|repl(?:y|ies)|respond|related|recommended|footer|foot|contentinfo"
    "|complementary|masthead|topbar|site-header|page-header|search)"
)
_PLACE = (
    r"(?:site|page|post|entry|main|area|box|list|item|section|wrap|wrapper|container|block|unit|slot|body|inner|outer"
    r"|top|bottom|left|right|primary|secondary|\d+)"
)
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*+{_ASIDE}(?:[_-]+(?:{_ASIDE}|{_PLACE}))*+(?!\S)", re.I)
#: Of these words, the ones that themes also give to elements around the main text.
WRAPPING = re.compile(r"side-?bar|widget|menu|nav|search|modal|popup|overlay|share|sharing|(?:site|page)-header", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Their ids name what they are about, for links to them.
TITLED = HEADINGS | {"section"}


class _Element:
    __slots__ = ("tag", "names", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "heading_chars", "density", "total", "size", "holds_main")

    def __init__(self, tag: str, names: str, parent: _Element | None):
        self.tag, self.names, self.parent, self.parts = tag, names, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = self.heading_chars = 0
        self.density = self.total = 0.0
        self.size, self.holds_main = 0, False

    def is_aside(self) -> bool:
        return self.tag in ASIDE_TAGS or self.tag == "header" and not self.within("article")

    def may_be_aside(self) -> bool:
        """Whether it is one unless it holds the main text: pages wrap that in
        forms, and in elements named after what stands beside it."""
        return self.tag == "form" or self.tag not in ("html", "body", "article", "main") and self.named_aside()

    def named_aside(self) -> bool:
        return bool(self.names and ASIDE_NAMES.search(self.names))

    def joins(self, least: float) -> bool:
        """Whether it belongs to the main text that it stands beside."""
        plain = self.tag not in BLOCKS and self.link_chars < self.chars
        return self.density >= least or plain or self.heading_chars == self.chars

    def may_wrap(self) -> bool:
        """Whether elements of this name are also found around the main text."""
        return not self.named_aside() or bool(WRAPPING.search(self.names))

    def within(self, tag: str) -> bool:
        at = self.parent
        while at is not None and at.tag != tag:
            at = at.parent
        return at is not None


def _parse(html: str) -> tuple[_Element, list[_Element]]:
    """The root of the page and its elements, parents first; asides are left out."""
    root = _Element("html", "", None)
    elements, stack, at, hidden = [root], [root], 0, None

    def close(to: int) -> None:
        nonlocal hidden
        if hidden is not None and to <= hidden:
            hidden = None
        del stack[to:]

    for m in [*_TOKEN.finditer(html), None]:
        text = html[at : m.start() if m else len(html)]
        if text and hidden is None:
            stack[-1].parts.append(unescape(text) if "&" in text else text)
        if m is None:
            break
        at = m.end()
        tag = (m[4] or "").lower()
        if not tag or tag in ("html", "body") and not m[3] and any(e.tag == tag for e in stack[1:]):
            continue
        if m[3]:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if open_at:
                close(open_at)
            continue
        ends = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                close(i)
                if tag != "tr":
                    break
            elif stack[i].tag in CONTAINERS:
                break
        names = _NAMES.findall(m[5]) if m[5] else []
        names = " ".join(a or b or c for kind, a, b, c in names if tag not in TITLED or kind.lower() != "id")
        element = _Element(tag, names, stack[-1])
        if hidden is None:
            if element.is_aside() and tag not in VOID and len(stack) < DEEPEST:
                hidden = len(stack)
            else:
                stack[-1].parts.append(element)
                elements.append(element)
        if tag not in VOID and len(stack) < DEEPEST:
            stack.append(element)
    return root, _without_asides(elements)


def _without_asides(elements: list[_Element]) -> list[_Element]:
    """Leaves out what may be an aside, unless it holds an article or a main
    element or, where its name allows for that, most of the page's text.  An
    advert or comments may well outweigh a short article.  A single comment can
    be an article, too."""
    for e in reversed(elements):
        e.size += sum(len(x.strip()) for x in e.parts if isinstance(x, str))
        if up := e.parent:
            up.size += e.size
            up.holds_main |= e.holds_main or e.tag == "main" or e.tag == "article" and not e.named_aside()
    half, gone = elements[0].size / 2, set()
    for e in elements:
        if e.parent in gone or e.may_be_aside() and not e.holds_main and (e.size <= half or not e.may_wrap()):
            gone.add(e)
    if gone:
        elements = [e for e in elements if e not in gone]
        for e in elements:
            e.parts = [x for x in e.parts if isinstance(x, str) or x not in gone]
    return elements


def _measure(elements: list[_Element]) -> None:
    for e in reversed(elements):
        e.chars += sum(len(x.strip()) for x in e.parts if isinstance(x, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.tag in HEADINGS:
            e.heading_chars = e.chars
        if up := e.parent:
            up.chars += e.chars
            up.tags += e.tags + 1
            up.link_chars += e.link_chars
            up.link_tags += e.link_tags
            up.heading_chars += e.heading_chars
    page = elements[0]
    page_links = page.link_chars / max(1, page.chars)
    for e in reversed(elements):
        if e.chars:
            tags, plain = max(1, e.tags), max(1, e.chars - e.link_chars)
            base = math.log(e.chars / plain * e.link_chars + page_links * e.chars + math.e)
            ratio = e.chars / max(1, e.link_chars) * tags / max(1, e.link_tags)
            e.density = e.chars / tags * max(0.0, math.log(max(ratio, 1.0)) / math.log(base + 1))
        if e.parent and e.tag in BLOCKS:
            e.parent.total += e.density


def _blocks(e: _Element, out: list[list[str]]) -> None:
    """Adds the text below ``e``, in page order; every block element parts it."""
    work: list[object] = [e]
    while work:
        x = work.pop()
        if x is None:
            out.append([])
        elif isinstance(x, str):
            out[-1].append(x)
        elif x.tag == "br":
            out[-1].append(" ")
        else:
            edge = [None] if x.tag in BLOCKS else []
            work += [*edge, *reversed(x.parts), *edge]


def main_text(html: str | None) -> str:
    """The article of a page: blocks with single spaces, parted by empty lines."""
    root, elements = _parse(html or "")
    _measure(elements)
    best = max(elements, key=lambda e: e.total)
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    least = min(e.density for e in way)
    for inner, outer in zip(way, way[1:]):
        outer.parts = [x for x in outer.parts if x is inner or isinstance(x, str) or x.joins(least)]
    out: list[list[str]] = [[]]
    _blocks(root, out)
    return "\n\n".join(x for x in (" ".join("".join(b).split()) for b in out) if x)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 256):
            part = batch.slice(lo, 256)
            texts = pa.array([main_text(x.as_py()) for x in part["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([part["id"], part["url"], texts], ["id", "url", "text"])


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: id, url, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; character references are decoded.  A row
    comes out for every row in; null or empty html, and a page without main
    text, give an empty text.
    """
    source = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    )
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(_extract, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
