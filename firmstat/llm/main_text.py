"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped such that every block element becomes a line.  What the
markup itself marks as something else (menus, adverts, scripts, forms, reader
comments and so on) becomes empty lines, unless the element so marked wraps the
main text itself; a header inside an article or main element is part of it.
Text lengths are summed over windows of ``WINDOW`` lines: the sum surges where
running text begins and dives to zero where it ends.

The text between surges and dives decides where the main text is.  Text in the
same outermost ``article`` or ``main`` element counts together, and such an
element goes before text outside of any; then the most text between surge and
dive wins, then the most text at all, then the first.  A chosen element is
returned whole; other text with the paragraphs beside its own in the same element.

Null and empty pages give an empty text; pages of any length are read whole, in
time proportional to their length; unclosed and misplaced tags are closed as
browsers do, near enough.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
# A window must hold this many characters to count as a surge.
SURGE_CHARS = 80

# Elements that never hold the article's own text.
ASIDE_TAGS = frozenset(
    "nav header footer aside form script style noscript template svg math iframe object button select option "
    "textarea input dialog menu head title audio video canvas".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
# Words in a class or id that mark the same.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar aside footer masthead cookie cookies consent gdpr notice notices popup modal overlay "
    "newsletter subscribe signup login share sharing social related recommended comment comments disqus respond "
    "pagination pager toolbar widget copyright".split()
)
# A name with one of these tells what an element has or in what state it is, not what it is: has-sidebar, comments-open.
STATE_WORDS = frozenset("has have no not with without is hide hidden show open opened closed enabled disabled on off active".split())
COMMENT_WORDS = frozenset("comment comments disqus respond".split())
# A marked element with this share of the text around it is a wrapper.
WRAPPER_SHARE = 2 / 3
MAIN_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACE_TAGS = frozenset(("br", "td", "th"))

# Outside quotes no tag runs past a "<".  So of all tags that might begin in a stretch of unclosed
# ones, no more than two are read on at any place, and the search takes time in proportion to the page.
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<rest>{_ATTRIBUTES}(?=>)|[^<>]*+)>?
    |<[!?/][^<>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


def _mark(tag: str, rest: str) -> str:
    """What the markup says of an element: "aside", "comment", "maybe" if it may also be a wrapper, or nothing."""
    if tag in ("html", "body"):
        return ""
    if tag in ASIDE_TAGS:
        return "maybe" if tag == "form" else "aside"
    if not rest:
        return ""
    words: set[str] = set()
    for name, *values in _MARKS.findall(rest):
        value = "".join(values).lower()
        if name.lower() != "role":
            for name_words in map(_WORDS.findall, value.split()):
                if STATE_WORDS.isdisjoint(name_words):
                    words.update(name_words)
        elif value in ASIDE_ROLES and tag not in MAIN_TAGS:
            return "aside"
    if not COMMENT_WORDS.isdisjoint(words):
        return "comment"
    if tag in MAIN_TAGS:
        return ""
    if _HIDDEN.search(rest):
        return "aside"
    return "" if ASIDE_WORDS.isdisjoint(words) else "maybe"


class _Element(NamedTuple):
    """An open element and what is known of those around it; numbers count the page's tags, 0 is none."""

    tag: str
    number: int
    mark: str = ""
    text_before: int = 0
    article: int = 0  # innermost article or main element, itself included
    doubtful: int = 0  # innermost element marked "maybe", itself included
    beside: int = 0  # element that holds the innermost paragraph


class _OpenElements:
    """The stack of open elements, which also knows how many of each tag are open."""

    def __init__(self) -> None:
        self.stack = [_Element("", 0)]
        self.counts: Counter[str] = Counter()

    def push(self, element: _Element) -> None:
        self.stack.append(element)
        self.counts[element.tag] += 1

    def pop(self) -> _Element:
        element = self.stack.pop()
        self.counts[element.tag] -= 1
        return element

    def closed_by(self, tag: str) -> Iterator[_Element]:
        """Close the innermost element of that tag, if any, and all inside it; innermost first."""
        if self.counts[tag]:
            while True:
                element = self.pop()
                yield element
                if element.tag == tag:
                    break


def _asides(page: str) -> set[int]:
    """Which tags of the page, by number, open an element without main text.

    Marked elements stay if they hold a main element, the longest article, or
    most of the text of the article that they are in, or of a page without articles.
    """
    asides: set[int] = set()
    doubtful: list[tuple[int, int, int]] = []  # number, text and surrounding article of each "maybe"
    wrapped_by: dict[int, int] = {}  # the innermost "maybe" around each "maybe" and each article
    sizes: dict[int, int] = {}  # text of each article, and of a page without any as 0
    comments: list[int] = []  # open elements of reader comments
    elements = _OpenElements()
    size = at = outside = 0  # outside: open elements that surely hold no main text

    def closed(element: _Element) -> None:
        nonlocal outside
        if element.number in asides:
            outside -= 1
            if element.mark == "comment":
                comments.pop()
        elif element.mark == "maybe":
            doubtful.append((element.number, size - element.text_before, element.article))
        elif element.tag in MAIN_TAGS and not outside:
            sizes[element.number] = size - element.text_before

    for number, found in enumerate(_MARKUP.finditer(page), 1):
        if not outside:
            size += len(page[at : found.start()].strip())
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in VOID_TAGS:
            continue
        if found["close"]:
            for element in elements.closed_by(tag):
                closed(element)
            continue
        if tag in BLOCK_TAGS and elements.stack[-1].tag == "p":
            closed(elements.pop())
        around = elements.stack[-1]
        mark = "" if tag == "header" and around.article else _mark(tag, found["rest"])
        if mark in ("aside", "comment"):
            outside += 1
            asides.add(number)
            if mark == "comment":
                comments.append(number)
        elif tag == "main":
            # Comments don't hold the main element: what looked like them is its wrapper.
            outside -= len(comments)
            asides.difference_update(comments)
            comments.clear()
        if mark == "maybe" or tag in MAIN_TAGS:
            wrapped_by[number] = around.doubtful
        article = number if tag in MAIN_TAGS else around.article
        elements.push(_Element(tag, number, mark, size, article, number if mark == "maybe" else around.doubtful))
    if not outside:
        size += len(page[at:].strip())
    while len(elements.stack) > 1:
        closed(elements.pop())
    wrappers: set[int] = set()
    if sizes:
        wrapper = wrapped_by[max(sizes, key=sizes.__getitem__)]
        while wrapper:
            wrappers.add(wrapper)
            wrapper = wrapped_by[wrapper]
    if not any(sizes.values()):
        sizes[0] = size
    most = {scope: WRAPPER_SHARE * text for scope, text in sizes.items()}
    asides.update(n for n, text, scope in doubtful if n not in wrappers and text <= most.get(scope, size))
    return asides


class Line(NamedTuple):
    """One block of text, or an empty line where something else stood."""

    text: str = ""
    article: int = 0  # the outermost article or main element around it
    beside: int = 0  # the element whose paragraph it is


def page_lines(page: str) -> list[Line]:
    """The page's lines; aside elements leave an empty line, the ends of articles ``WINDOW`` of them."""
    lines: list[Line] = []
    parts: list[str] = []
    elements = _OpenElements()
    asides = _asides(page)
    aside = article = 0  # the outermost open element of each kind

    def end_line() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                lines.append(Line(text, article, elements.stack[-1].beside))
            parts.clear()

    at = 0
    for number, found in enumerate(_MARKUP.finditer(page), 1):
        if not aside and found.start() > at:
            parts.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["close"]:
            if not aside and tag in BLOCK_TAGS and elements.counts[tag]:
                end_line()
            for element in elements.closed_by(tag):
                if element.number == aside:
                    aside = 0
                    lines.append(Line())
                elif element.number == article:
                    end_line()
                    article = 0
                    lines.extend([Line()] * WINDOW)
            continue
        if not aside:
            if tag in BLOCK_TAGS:
                end_line()
                if elements.stack[-1].tag == "p":
                    elements.pop()
            elif tag in SPACE_TAGS:
                parts.append(" ")
        if tag in VOID_TAGS:
            continue
        if not aside:
            if number in asides:
                aside = number
            elif tag in MAIN_TAGS and not article:
                article = number
                lines.extend([Line()] * WINDOW)
        around = elements.stack[-1]
        elements.push(_Element(tag, number, beside=around.number if tag == "p" else around.beside))
    if not aside:
        parts.append(page[at:])
    end_line()
    return lines


def text_runs(lines: list[Line]) -> Iterator[tuple[range, int, bool]]:
    """Stretches of lines from where text begins to where it dives to zero: lines, characters, and if it surged."""
    lengths = [len(line.text) for line in lines] + [0] * WINDOW
    at = 0
    while at < len(lines):
        if not lengths[at]:
            at += 1
            continue
        start, surged = at, False
        while window := sum(lengths[at : at + WINDOW]):
            surged = surged or window >= SURGE_CHARS
            at += 1
        yield range(start, min(at, len(lines))), sum(lengths[start:at]), surged


def main_text(page: str | None) -> str:
    """The blocks of the page's main text, two line breaks between them."""
    lines = page_lines(page or "")
    runs: dict[tuple[int, int], range] = {}  # by article, or by first line outside of any
    surging: Counter[tuple[int, int]] = Counter()
    sizes: Counter[tuple[int, int]] = Counter()
    for run, size, surged in text_runs(lines):
        article = lines[run.start].article
        place = (article, 0 if article else run.start)
        runs.setdefault(place, run)
        sizes[place] += size
        surging[place] += size * surged
    if not runs:
        return ""
    chosen = max(runs, key=lambda place: (surging[place] > 0, place[0] > 0, surging[place], sizes[place]))
    if chosen[0]:
        return "\n\n".join(line.text for line in lines if line.text and line.article == chosen[0])
    run = runs[chosen]
    beside = {lines[i].beside for i in run} - {0}
    return "\n\n".join(line.text for i, line in enumerate(lines) if line.text and (i in run or line.beside in beside))


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(page: Column) -> Column:
    """The main text of each page in an html column."""
    return _main_texts(page)


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
