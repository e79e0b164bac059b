"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element, and text lengths
are summed over a sliding window of lines.  The text begins where these
sums first surge and ends where they finally dive; valleys between are
menus.  Elements only set the lines' weights: what stands in navigation,
forms, adverts, comments and the like is no text at all, and a line that is
nothing but a link weighs nothing outside the article's own element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import read_table

LINES = 3

# Elements whose content is never text of the page.
RAW = "script|style|noscript|template|iframe|object|svg|math|canvas|select|textarea|title|audio|video"
# Elements that hold what surrounds an article.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "header"}
# Elements that hold the article itself.
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end a line of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol
    option p pre section summary table tbody td tfoot th thead tr ul""".split())
# Blocks that hold others; the rest end with the next block when their end tag is missing.
HOLDERS = AROUND | {"article", "body", "main", "section", "div", "ul", "ol", "dl", "table", "figure", "details",
                    "blockquote", "fieldset", "center", "p", "span"}
# Words in a class, id or role that mark what surrounds an article.
MARKS = set("""ad ads advert adverts advertisement advertising adbox sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice notices alert popup modal overlay comment comments disqus replies respond sidebar
    sidebars menu menus nav navbar navigation breadcrumb breadcrumbs share sharing social related recommended
    newsletter subscribe subscription signup login footer header masthead toolbar pagination pager widget widgets
    complementary contentinfo search skip hidden""".split())

# Words that say nothing about an element's content when they stand beside a mark.
FRAMES = set("""area bar block bottom box button buttons container global group inner item items left link links list
    main outer page panel post primary right row secondary section site slot top unit wrap wrapper""".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*+>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*+>""",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""",
                       re.IGNORECASE)


# How surely an element holds surroundings.
NOT, MAYBE, LIKELY, CERTAIN = range(4)


def surroundings(attributes: str) -> int:
    """How surely an element's attributes mark it as menu, advert, notice, comments and so on, or as hidden.

    A name made of marks and frame words alone, such as ``cookie-notice`` or
    ``sidebar-inner``, is a likely sign; any other name with a mark in it,
    such as ``has-sidebar``, may as well describe the page.
    """
    sign = NOT
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return CERTAIN
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
                return CERTAIN
            continue
        for own in value.split():
            parts = {part for part in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", own).lower()) if part}
            if parts & MARKS:
                sign = max(sign, LIKELY if parts <= MARKS | FRAMES else MAYBE)
    return sign


class Element:
    """An open element that can hold lines: its sign of surroundings, and what was found in it."""

    def __init__(self, tag: str, parent: Element | None, sign: int):
        self.tag, self.parent, self.sign = tag, parent, sign
        self.holds_main = tag in MAIN and sign < LIKELY
        self.in_main = self.holds_main or parent is not None and parent.in_main
        self.length = 0
        self.left_out = False


def page_lines(html: str) -> tuple[list[list[tuple[str, Element, bool]]], list[Element]]:
    """Each line's pieces (text, element, does it weigh), and the elements in page order."""
    lines: list[list[tuple[str, Element, bool]]] = []
    held: list[tuple[str, Element, bool]] = []
    stack = [Element("", None, NOT)]
    elements = [stack[0]]
    link = heading = False
    at = 0

    def close_line() -> None:
        if held:
            lines.append(held.copy())
            held.clear()

    def add(text: str) -> None:
        if text:
            held.append((text, stack[-1], not link or heading or stack[-1].in_main))

    for found in TOKEN.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            held.append((" ", stack[-1], True))
        elif tag == "a":
            link = not found["end"]
        if tag not in BLOCKS and tag not in HOLDERS:
            continue
        if tag in BLOCKS:
            close_line()
            link, heading = False, tag in HEADINGS and not found["end"]
        if found["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in ("p", "span") and stack[depth].tag not in ("p", "span"):
                    break
        elif tag in HOLDERS and not found["attributes"].endswith("/"):
            # A paragraph ends where the next block begins.
            while tag in BLOCKS and stack[-1].tag in ("p", "span"):
                stack.pop()
            sign = NOT if tag == "body" else surroundings(found["attributes"])
            # A header within an article holds its title.
            if tag in AROUND and not (tag == "header" and stack[-1].in_main):
                sign = max(sign, LIKELY)
            if tag in MAIN and sign < LIKELY and "comment" in found["attributes"].lower():
                sign = LIKELY
            stack.append(Element(tag, stack[-1], sign))
            elements.append(stack[-1])
    add(html[at:])
    close_line()
    return lines, elements


def leave_out_surroundings(lines: list[list[tuple[str, Element, bool]]], elements: list[Element]) -> None:
    """Decide for every element whether it is left out.

    An element around the article's own element is not its surroundings,
    whatever it is called, nor is one with a doubtful name that holds more
    than half of the text.
    """
    for element in reversed(elements[1:]):
        element.parent.holds_main |= element.holds_main
    for element in elements[1:]:
        element.left_out = (element.parent.left_out or element.sign == CERTAIN
                            or element.sign == LIKELY and not element.holds_main)
    for line in lines:
        for text, element, _ in line:
            if not element.left_out:
                element.length += len(text)
    for element in reversed(elements[1:]):
        element.parent.length += element.length
    for element in elements[1:]:
        element.left_out |= element.parent.left_out or (
            element.sign == MAYBE and not element.holds_main and 2 * element.length <= elements[0].length)


def main_text(html: str) -> str:
    """The article's lines joined by newlines; empty if the page has no text of its own."""
    lines, elements = page_lines(html)
    leave_out_surroundings(lines, elements)
    texts, weights = [], []
    for line in lines:
        own = [(piece, weighs) for piece, element, weighs in line if not element.left_out]
        text = " ".join(unescape("".join(piece for piece, _ in own)).split())
        if text:
            texts.append(text)
            weights.append(sum(len(piece.strip()) for piece, weighs in own if weighs))
    if not any(weights):
        # A page of nothing but links has these as its text.
        weights = [len(text) for text in texts]
    weighty = np.flatnonzero(weights)
    if not len(weighty):
        return ""
    surge, dive = weighty[0], weighty[-1] + 1
    # Lines in a window without any weight form a valley.
    sums = np.convolve(weights, np.ones(LINES, int))[LINES - 1:]
    valley = np.zeros(len(texts) + LINES, bool)
    for start in np.flatnonzero(sums[:max(0, len(texts) - LINES + 1)] == 0):
        valley[start:start + LINES] = True
    return "\n".join(texts[i] for i in range(surge, dive) if not valley[i])


def extract_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """``keep`` columns of every page with the ``text`` of its article and n_chars.

    A null or empty page, or one with nothing but surroundings, gives an
    empty text.  Pages are never cut; repeated rows are extracted each.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(page) for page in part.column("_html").to_pylist()]
                yield pa.record_batch([part.column(name) for name in keep]
                                      + [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                      names=[*keep, "text", "n_chars"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema)
    rows = pages.select(*keep, F.coalesce(F.col(html).cast("string"), F.lit("")).alias("_html"))
    return rows.mapInArrow(extract, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
