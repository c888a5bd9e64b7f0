"""Main text of web pages by the distribution of text over their lines.

Markup is stripped first: each block element gives one line, and lines in menus, headers, footers,
sidebars, notices, adverts, forms, scripts and reader comments, known by element, role or class
name, are left out.  An element that holds the page's article is a layout and stays, whatever its
name.  Then the text lengths of the remaining lines are summed over a sliding window.  The text
surges where a sum reaches a share of the page's densest window, so that pages of short lines have a
low threshold, and dives where the window runs empty; what stands between is the main text, with the
heading or the short lines that lead up to the surge.  Links do not count as text of their line.

Lines that the page marks as its article weigh more.  Where the densest window is one of these, the
article is the main text, every line of it; otherwise the mark is taken for a teaser's, and the
windows decide over all lines.

Character references are decoded, white space inside a line becomes one space, and lines are joined
by an empty line.  Null, empty and textless pages have an empty text.  Every row gives one row, also
repeated ones.  Pages are read whole, however long; one page at a time has to fit a worker's memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import slices_by_bytes

SLICE_BYTES = 4 << 20
WINDOW_LINES = 3
#: Share of the densest window's text from which text surges.
SURGE_SHARE = 0.15
#: How much more the text of a marked article weighs.
ARTICLE_WEIGHT = 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var".split()
)
SKIPPED = frozenset(
    "head nav footer aside form script style noscript template button select textarea option iframe object svg canvas"
    " menu dialog audio video".split()
)
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words in the class or id of an element that holds no main text.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu"
    " breadcrumb breadcrumbs footer sidebar aside widget cookie cookies consent notice notices disclaimer popup modal"
    " newsletter subscribe signup share sharing social related recommended comment comments disqus replies pagination"
    " pager toolbar skip".split()
)

#: Of these, words for what readers wrote; an article among them is a comment.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: First words of class names that tell what stands beside an element, such as has-sidebar.
BESIDE = frozenset("has with no without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of their own kind.
ITEMS = frozenset("li dt dd tr td option".split())

KEPT, DOUBTED, SKIPPED_FOR_GOOD = range(3)


class Line(NamedTuple):
    text: str
    size: int  # characters outside links
    heading: bool
    marked: bool  # inside an article
    doubts: tuple[int, ...]  # enclosing elements whose names speak against them


class Element(NamedTuple):
    tag: str
    skipped: bool
    own: bool  # skipped or doubted for its own sake, not for an element around it
    doubts: tuple[int, ...]


ROOT = Element("", False, False, ())


class LineReader(HTMLParser):
    """Collects the ``lines`` of a page, and in ``articles`` the doubted elements around each article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.articles: set[tuple[int, ...]] = set()
        self.open: list[Element] = []
        self.count: Counter[str] = Counter()
        self.doubted = 0
        self.text: list[str] = []
        self.linked = 0

    @property
    def inside(self) -> bool:
        return bool(self.count["article"] or self.count["main"])

    def end_line(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                heading = any(self.count[h] for h in HEADINGS)
                doubts = self.open[-1].doubts if self.open else ()
                self.lines.append(Line(text, max(0, len(text) - self.linked), heading, self.inside, doubts))
        self.text, self.linked = [], 0

    def leave(self) -> None:
        self.count[self.open.pop().tag] -= 1

    def judge(self, tag: str, attrs: dict[str, str | None]) -> int:
        """Whether an element's text is kept, left out unless the article stands in it, or left out."""
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
        split = [re.split("[^a-z]+", name) for name in names]
        words = {word for parts in split if parts[0] not in BESIDE for word in parts}
        if tag in ("html", "body", "main"):
            return KEPT
        if not words.isdisjoint(COMMENT_WORDS):
            return SKIPPED_FOR_GOOD
        if tag == "article":
            return KEPT
        if tag in SKIPPED and tag != "form":
            return SKIPPED_FOR_GOOD
        if (
            tag == "form" or (attrs.get("role") or "").lower() in SKIPPED_ROLES or not words.isdisjoint(SKIPPED_WORDS)
            or not self.inside and (tag == "header" or "header" in words)
        ):
            return SKIPPED_FOR_GOOD if tag in INLINE or self.inside else DOUBTED
        return KEPT

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag not in INLINE:
            self.end_line()
            # A block ends open paragraphs and inline elements, and an item the one before it.  An
            # inline element that is left out, such as an advert, lasts until its own end.
            while self.open and (
                self.open[-1].tag in INLINE and not self.open[-1].own
                or self.open[-1].tag == "p" or tag in ITEMS and self.open[-1].tag == tag
            ):
                self.leave()
            if tag == "body":
                while self.open and self.open[-1].tag != "html":
                    self.leave()
        if tag != "hr":
            above, verdict = self.open[-1] if self.open else ROOT, self.judge(tag, dict(attrs))
            doubts = above.doubts
            if verdict == DOUBTED:
                self.doubted += 1
                doubts += (self.doubted,)
            skipped = above.skipped or verdict == SKIPPED_FOR_GOOD
            self.open.append(Element(tag, skipped, verdict != KEPT, doubts))
            self.count[tag] += 1
            if tag in ("article", "main") and not skipped:
                self.articles.add(doubts)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if self.count[tag] > 0:
            while self.open[-1].tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].skipped):
            self.text.append(data)
            if self.count["a"] > 0:
                self.linked += len(data.strip())


def without_doubted(lines: list[Line], articles: set[tuple[int, ...]]) -> list[Line]:
    """Lines outside doubted elements, or in those around the article if it would else be lost.

    An article in a doubted element is the page's own if it holds more text than all that stands
    outside such elements; otherwise it is one of those that sidebars recommend.
    """
    plain = [line for line in lines if not line.doubts]
    sizes: Counter[tuple[int, ...]] = Counter()
    for line in lines:
        if line.marked and line.doubts in articles:
            sizes[line.doubts] += len(line.text)
    if sizes:
        around, size = max(sizes.items(), key=lambda item: item[1])
        if around and size > sum(line.size for line in plain):
            return [line for line in lines if set(line.doubts) <= set(around)]
    return plain


def window_sums(sizes: list[int], window: int = WINDOW_LINES) -> list[int]:
    """Text of each line and those after it in its window."""
    return [sum(sizes[i : i + window]) for i in range(len(sizes))]


def text_between(lines: list[Line], surge: float) -> list[str]:
    """Lines from each point where the text surges, and what leads up to it, to where it dives."""
    kept, inside, dived = [], False, 0
    for i, ahead in enumerate(window_sums([line.size for line in lines])):
        if ahead == 0:
            inside, dived = False, i + 1
        elif not inside and lines[i].size > 0 and ahead >= surge:
            before = range(dived, i)
            start = next((j for j in before if lines[j].heading), next((j for j in before if lines[j].size > 0), i))
            kept += [line.text for line in lines[start:i]]
            inside = True
        if inside:
            kept.append(lines[i].text)
    return kept


def densest(lines: list[Line]) -> int:
    return max(window_sums([line.size for line in lines]), default=0)


def main_text(html: str) -> str:
    """The main text of one page."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    lines = without_doubted(reader.lines, reader.articles)
    # Inside an article, links are part of the text.
    marked = [line._replace(size=len(line.text)) for line in lines if line.marked]
    others = [line for line in lines if not line.marked]
    if marked and ARTICLE_WEIGHT * densest(marked) >= densest(others):
        return "\n\n".join(text_between(marked, 1))
    surge = max(1, SURGE_SHARE * densest(lines))
    runs = [list(run) for _, run in groupby(lines, key=lambda line: line.marked)]
    return "\n\n".join(text for run in runs for text in text_between(run, surge))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``(id, url, text)`` for every row of ``pages``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "html", SLICE_BYTES):
                texts = [main_text(h) if h else "" for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(
        pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"), pages[html_col].alias("html"))
    return rows.mapInArrow(run, "id long, url string, text string").withColumnRenamed("id", id_col)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
