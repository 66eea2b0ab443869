"""Extract the main text of web pages by tag-path ratios.

Text that belongs together sits under the same path of tags.  Per root-to-leaf path the extractor adds
up text length and punctuation and divides by the number of nodes: running text scores high, links and
captions low.  Ratios are smoothed over neighbouring nodes in page order, fused with the punctuation,
and the paths above a threshold are the content.  The ratios decide

* where the article is: in the smallest section that holds all content paths;
* what else belongs to it: headings and short pieces between its running text stay, paths made of links
  and whatever surrounds the running text go;
* whether a part that names itself a sidebar, a form or the like holds the article after all.

Other parts that name themselves as something else, such as reader comments and adverts, are left out
even if they hold running text, since nothing but the name tells them from the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after "=".  One that never closes, or whose end would lie in another tag's value,
# is a plain character, so that no text disappears in it.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<attributes>(?:[^>\"'=]+|=\s*+(?:\"[^\">]*\"|'[^'>]*'|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>]))|[=\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL,
)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements whose content is not text to read.
_RAW = frozenset("script style noscript template iframe textarea title svg math object canvas audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run inside a line of text; all others start a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that are not part of the article, unless they hold it.
_ASIDE = frozenset("nav header footer aside form menu dialog button select".split())
# Words in class, id or role that mark such parts.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer disqus footer header masthead menu nav navbar navigation newsletter "
    "notice notices pager pagination popup promo related replies reply search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Those of them whose parts have no running text of their own: if there is much, it is the article's.
_LAYOUT_NAMES = frozenset(
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination search share sharing sidebar social toolbar "
    "widget".split()
)
# Those of them that an article can be about: they count alone, or before a word for a part of a page.
_TOPICS = frozenset("alert notice search share social".split())
_PART_WORDS = frozenset(
    "area bar block box button buttons container form icon icons inner item items link links list media panel section "
    "widget wrap wrapper".split()
)
# A paragraph ends where one of these starts.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
# Elements that end where another of their kind, or of the kinds named, starts.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SECTIONS = frozenset("article main section div body td".split())
_WHOLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can end an article although they hold no running text.
_ENDINGS = frozenset("blockquote dd dt figcaption li pre td th".split())
# Elements whose names describe the whole page or article, such as "with-sidebar".
_FRAMES = frozenset("html body article main".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：¿¡]")


@dataclass(slots=True, eq=False)
class Element:
    """An element of the page; ``number`` and ``last`` are the places of it and its last descendant.

    ``path`` numbers the path of tags down to it.  An ``aside`` element is beside the article by its tag or
    by the words in ``marks``; ``wrapper`` says whether it may be a frame around the article, ``beside``
    whether it or one around it is an aside, and ``whole`` whether it is in an article or main element that
    is not beside anything.
    """

    tag: str
    parent: Element | None
    number: int = 0
    path: int = 0
    block: Element | None = None
    marks: set[str] = field(default_factory=set)
    aside: bool = False
    last: int = 0
    holds: set[str] = field(default_factory=set)
    wrapper: bool = False
    beside: bool = False
    framed: bool = True
    whole: bool = False
    held: int = 0


@dataclass(slots=True)
class Block:
    """A stretch of text without a block border inside; ``linked`` characters of it are links."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def read_page(html: str) -> tuple[list[Element], list[Block]]:
    """The page's elements and text blocks in order; comments, scripts and the like are gone.

    References are decoded.  Unclosed elements end where HTML lets them end, and stray end tags are ignored.
    """
    here = Element("", None)
    here.block = here
    elements, blocks, place = [here], [], 0
    paths: dict[tuple[int, str], int] = {}
    opened: Counter[str] = Counter()
    block, links, lowered = None, 0, None

    def close(inner: Element, outer: Element) -> Element:
        while inner is not outer.parent:
            inner.last = len(elements) - 1
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while match := _TOKEN.match(html, place):
        place = match.end()
        text, tag = match["text"], match["tag"]
        if text is not None:
            if block is None:
                block = Block(here.block)
                blocks.append(block)
            block.parts.append(unescape(text))
            block.linked += len(text) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if match["close"]:
            if opened[tag]:
                found = here
                while found.tag != tag:
                    found = found.parent
                here = close(here, found)
                links = max(0, links - (tag == "a"))
        elif tag in _RAW:
            if not match["attributes"].endswith("/"):
                lowered = lowered or _ascii_lower(html)
                end = lowered.find(f"</{tag}", place)
                place = len(html) if end < 0 else end
        elif tag not in _VOID:
            ends = _SIBLINGS.get(tag) or ({"p"} if tag in _ENDS_PARAGRAPH else set())
            if any(opened[end] for end in ends):
                borders = {"table", "ul", "ol", "dl"} if tag in _SIBLINGS else _SECTIONS | {"table", "ul", "ol"}
                found, ended = here, None
                while found.tag and found.tag not in borders:
                    ended = found if found.tag in ends else ended
                    found = found.parent
                here = close(here, ended) if ended else here
            path = paths.setdefault((here.path, tag), len(paths) + 1)
            names = " ".join(filter(None, (g for m in _NAMED.findall(match["attributes"]) for g in m))).lower()
            marks = _aside_names(names)
            here = Element(tag, here, len(elements), path, here.block, marks, tag in _ASIDE or tag not in _FRAMES and bool(marks))
            if tag not in _INLINE:
                here.block = here
            elements.append(here)
            opened[tag] += 1
            links += tag == "a"
        if tag not in _INLINE:
            block, links = None, links if here.tag == "a" or links and tag == "br" else 0
    close(here, elements[0])
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return elements, [b for b in blocks if b.text]


def _aside_names(names: str) -> set[str]:
    """The words that mark a part beside the article.

    "has-sidebar" and the like only mention one, and a "share-price" is no button to share with.
    """
    marks = set()
    for name in names.split():
        words = [w for w in re.split("[_-]+", name) if w]
        if {"has", "with", "no"}.isdisjoint(words):
            marks |= {
                word
                for word, after in zip(words, [*words[1:], None])
                if word in _ASIDE_NAMES and (word not in _TOPICS or after is None or after in _PART_WORDS | _ASIDE_NAMES)
            }
    return marks


def _ascii_lower(text: str) -> str:
    """Lower case that keeps every character's place."""
    return text.translate({c: c + 32 for c in range(65, 91)})


def _find_wrappers(elements: list[Element]) -> None:
    """Note which parts beside the article may be wrappers around it.

    A page has one main element, and a form holds an article only if it holds the page.  Other parts can
    also list teasers or comments as articles, so their text has to decide.
    """
    for element in reversed(elements[1:]):
        inside = element.parent.holds
        inside |= element.holds
        if element.tag == "h1" or element.tag in _WHOLE and not element.marks:
            inside.add(element.tag)
        named = element.tag not in _ASIDE
        element.wrapper = (
            (named or element.tag == "form") and element.marks <= _LAYOUT_NAMES
            or not _WHOLE.isdisjoint(element.holds)
            or named and "h1" in element.holds
        )
        if "main" in element.holds or element.tag == "form" and "article" in element.holds:
            element.aside = False


def _spread_asides(elements: list[Element]) -> None:
    """Pass on to all elements inside whether a part is beside the article."""
    for element in elements[1:]:
        above = element.parent
        element.beside = above.beside or element.aside
        element.framed = above.framed and (element.wrapper or not element.aside)
        element.whole = above.whole or element.tag in _WHOLE and not above.beside


def content_paths(blocks: list[Block], threshold: float) -> set[int]:
    """The paths that hold running text, by the ratios of text and punctuation to nodes."""
    totals = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        total = totals[block.element.path]
        total[0] += max(0, len(block.text) - block.linked)
        total[1] += len(_PUNCTUATION.findall(block.text))
        total[2] += 1
    lengths, marks = (np.array([totals[b.element.path][i] / totals[b.element.path][2] for b in blocks]) for i in (0, 1))
    smooth = np.convolve(np.pad(lengths, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    ratios = defaultdict(float)
    for block, ratio in zip(blocks, np.sqrt(smooth * lengths) * np.log2(2 + marks)):
        ratios[block.element.path] = max(ratios[block.element.path], ratio)
    least = threshold * max(ratios.values())
    return {path for path, ratio in ratios.items() if ratio >= least}


def _open_wrappers(elements: list[Element], blocks: list[Block], threshold: float) -> None:
    """Let parts that hold most of the page's running text no longer count as beside the article."""
    blocks = [b for b in blocks if b.element.framed]
    if not any(b.element.beside for b in blocks):
        return
    # Where an article is in plain view, only parts inside it can hold more of it.
    if any(b.element.whole and _PUNCTUATION.search(b.text) for b in blocks):
        blocks = [b for b in blocks if b.element.whole]
    paths, most = content_paths(blocks, threshold), 0
    for block in blocks:
        if block.element.path in paths and _PUNCTUATION.search(block.text):
            size = max(0, len(block.text) - block.linked)
            block.element.held += size
            most += size / 2
    for element in reversed(elements[1:]):
        element.parent.held += element.held
        element.aside = element.aside and element.held <= most
    _spread_asides(elements)


def _article_blocks(blocks: list[Block], threshold: float) -> list[Block]:
    """The blocks of the article, given those that are not beside it."""
    paths = content_paths(blocks, threshold)
    running = [b.element.number for b in blocks if b.element.path in paths]
    article = next(b.element for b in blocks if b.element.path in paths)
    while article.tag and not (
        article.tag in _SECTIONS and article.number <= min(running) and max(running) <= article.last
    ):
        article = article.parent
    above = article
    while above is not None:
        article = above if above.tag in _WHOLE else article
        above = above.parent
    linked, sizes = Counter(), Counter()
    for block in blocks:
        linked[block.element.path] += block.linked
        sizes[block.element.path] += len(block.text)
    # Paths made of links are menus, whatever they are called; headings may link to themselves.
    blocks = [b for b in blocks if article.number <= b.element.number <= article.last]
    text = [
        b.element.path in paths or b.element.tag in _HEADINGS or 2 * linked[b.element.path] < sizes[b.element.path]
        for b in blocks
    ]
    if article.tag in _WHOLE:
        return [b for b, stays in zip(blocks, text) if stays]
    # Without an element that says where the article begins, it begins with the headings above its first running
    # text, and ends with its last or with the list, table or quotation that follows.
    places = [i for i, b in enumerate(blocks) if b.element.path in paths]
    first, end = places[0], places[-1] + 1
    for i in range(first - 1, -1, -1):
        if blocks[i].element.tag in _HEADINGS:
            first = i
        elif not text[i] and blocks[first].element.tag in _HEADINGS:
            break
    while end < len(blocks) and text[end] and blocks[end].element.tag in _ENDINGS:
        end += 1
    return [b for b, stays in zip(blocks[first:end], text[first:end]) if stays]


def main_text(html: str | None, threshold: float = 0.5) -> str:
    """The article's text: its blocks in page order, joined by one space; empty if there is none."""
    elements, blocks = read_page(html or "")
    _find_wrappers(elements)
    _spread_asides(elements)
    if blocks:
        _open_wrappers(elements, blocks, threshold)
    blocks = [b for b in blocks if not b.element.beside]
    return " ".join(b.text for b in _article_blocks(blocks, threshold)) if blocks else ""


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page (replacing any such column).

    Null and empty pages, and pages that are all menus and notices, have an empty text.
    """

    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.coalesce(html_col, F.lit(""))))
