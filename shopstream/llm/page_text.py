"""Main text of web pages by text-to-tag ratio.

The parser's events turn a page into lines: the text between two block-level tags, with the
number of tags met on the way.  The ratio of letters to tags is smoothed over neighbouring
lines with a Gaussian, and a threshold between the two clusters of ratios selects dense lines.
The element that holds most of their text is the content region; all its lines are kept,
short ones too.

Elements that markup names as something else than the article, and forms, are left out, unless
they hold most of the dense text: such a name can also stand on a wrapper around the article.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.staging import corpus_table

#: Tags that don't end a line.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("nav footer aside script style noscript template iframe object svg canvas select button dialog menu "
                    "head title textarea".split())
#: Words in a class, id or role that mark elements which are rarely part of one.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that hold single lines, too small to be a content region.
SMALL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th tr blockquote figure figcaption a span b i em strong".split())
#: Elements whose names and classes say nothing about their place in the page.
ROOTS = frozenset(["html", "body", "main", "article"])
#: Share of the dense text that the content region must hold.
SHARE = 0.8


Line = tuple[str, int, int]


class PageLines(HTMLParser):
    """Collects the text between block-level tags, with the elements that each piece is in.

    Elements are numbered in page order from 1, so those around an element have smaller numbers;
    0 stands for the page.  Each element knows only the one around it, which keeps the cost of
    deeply nested pages in step with their length.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[tuple[str, int]], int, int]] = []  # pieces with their marked elements, tags, region
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, number, whether never read
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where elements of a name stand in ``open``
        self.blocks = [0]  # where elements that end lines stand there
        self.regions = [0]  # for each element the innermost one, itself included, that may be the content region
        self.around = [0]  # the same without itself
        self.marks = [0]  # for each element the innermost marked one, itself included
        self.marked: dict[int, int] = {}  # the marked element around each marked one
        self.articles: list[int] = []
        self.text: list[tuple[str, int]] = []
        self.tags = 0

    def end_line(self) -> None:
        if any(text.strip() for text, _ in self.text):
            self.found.append((self.text, self.tags, self.regions[self.open[-1][1]]))
            self.tags = 0
        self.text = []

    def lines(self, left_out: set[int]) -> list[Line]:
        """Text, tags and the innermost possible region, without the marked elements ``left_out``."""
        gone = {0: False}
        for n, outer in self.marked.items():
            gone[n] = n in left_out or gone[outer]
        lines, tags = [], 0
        for pieces, own, region in self.found:
            tags += own
            text = " ".join("".join(text for text, mark in pieces if not gone[mark]).split())
            if text:
                lines.append((text, max(1, tags), region))
                tags = 0
        return lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            if tag in VOID or not attrs:
                return
        else:
            self.end_line()
            if tag in VOID:
                return
            if tag == "p" and self.open[-1][0] == "p":
                self.close_from(len(self.open) - 1)
        name, outer, outside = self.open[-1]
        outside = outside or tag in OUTSIDE
        outside = outside or tag == "header" and not self.places["article"] and not self.places["main"]
        named = tag == "form"
        if not outside and tag not in ROOTS:
            outside = any(k == "hidden" for k, _ in attrs)
            named = named or any(k in ("class", "id", "role") and v and OUTSIDE_NAMES.search(v) for k, v in attrs)
        if tag in INLINE and not outside and not named and name not in INLINE:
            return
        number = len(self.marks)
        self.marks.append(self.marks[outer])
        if named and not outside:
            self.marked[number] = self.marks[outer]
            self.marks[number] = number
        self.around.append(self.regions[outer])
        self.regions.append(self.regions[outer] if tag in SMALL else number)
        if tag in ("article", "main"):
            self.articles.append(number)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append((tag, number, outside))

    def close_from(self, place: int) -> None:
        for name, *_ in self.open[place:]:
            self.places[name].pop()
            if name not in INLINE:
                self.blocks.pop()
        del self.open[place:]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        places = self.places[tag]
        if places and (tag not in INLINE or places[-1] > self.blocks[-1]):
            self.close_from(places[-1])

    def handle_data(self, data: str) -> None:
        _, number, outside = self.open[-1]
        if not outside:
            self.text.append((data, self.marks[number]))


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing; at the ends the weights of the lines there are sum to one."""
    reach = min(3, (len(values) - 1) // 2)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(values, weights, "same") / np.convolve(np.ones(len(values)), weights, "same")


def dense(ratios: np.ndarray) -> np.ndarray:
    """Lines above the threshold half-way between the means of the two clusters of ratios."""
    values = np.log1p(ratios)
    threshold = (values.min() + values.max()) / 2
    for _ in range(20):
        high = values >= threshold
        if high.all():
            return high
        moved = (values[high].mean() + values[~high].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return values >= threshold


def dense_lines(lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each line and whether it is dense."""
    sizes = np.array([len(text) for text, _, _ in lines])
    return sizes, dense(smoothed(sizes / np.array([tags for _, tags, _ in lines])))


def furniture(page: PageLines) -> set[int]:
    """Marked elements that don't hold the article.

    The one with the least dense text goes first, until each one left holds most of what is left.
    An element without an article or main element goes too if one with dense text stands beside it.
    """
    if not page.marked:
        return set()
    sizes, chosen = dense_lines(page.lines(set()))
    depths = {0: 0}
    for n, outer in page.marked.items():
        depths[n] = depths[outer] + 1
    held, filled = dict.fromkeys(depths, 0), [False] * len(page.around)
    for i in np.flatnonzero(chosen):
        pieces, _, region = page.found[i]
        filled[region] = True
        held[min((mark for text, mark in pieces if text.strip()), key=depths.__getitem__)] += int(sizes[i])
    for n in range(len(filled) - 1, 0, -1):
        filled[page.around[n]] |= filled[n]

    with_article = {page.marks[n] for n in page.articles}
    for n in reversed(page.marked):
        if n in with_article:
            with_article.add(page.marked[n])
    # Articles with dense text: those around each element, and those that no other marked element parts from it.
    articles = {n for n in page.articles if filled[n]}
    outside_of = [0]
    for n in range(1, len(page.around)):
        outside_of.append(outside_of[page.around[n]] + (n in articles))
    near = Counter(page.marks[n] for n in articles)
    for n, outer in page.marked.items():
        near[n] += near[outer]

    gone: set[int] = set()
    total = int(sizes[chosen].sum())
    undecided = Counter(page.marked.values())  # an element holds no less than those inside it, so they come first
    queue = [(held[n], -n) for n in page.marked if not undecided[n]]
    heapq.heapify(queue)
    while queue:
        size, n = heapq.heappop(queue)
        n = -n
        outer = page.marked[n]
        beside = n not in with_article and near[outer] > outside_of[page.around[n]]
        if size and size >= SHARE * total and not beside:
            held[outer] += size
        else:
            gone.add(n)
            total -= size
        undecided[outer] -= 1
        if outer and not undecided[outer]:
            heapq.heappush(queue, (held[outer], -outer))
    return gone


def main_text(html: str) -> str:
    """The article's lines in page order, parted by an empty line; empty if there are none."""
    parser = PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.found and parser.lines(furniture(parser))
    if not lines:
        return ""
    sizes, chosen = dense_lines(lines)
    held = [0] * len(parser.around)
    for i in np.flatnonzero(chosen):
        held[lines[i][2]] += int(sizes[i])
    for n in range(len(held) - 1, 0, -1):
        held[parser.around[n]] += held[n]
    enough = [n for n in range(1, len(held)) if held[n] >= SHARE * held[0]]
    region = max(set(parser.articles).intersection(enough) or enough, default=0)  # the innermost
    inside = [region == 0]
    for n in range(1, len(held)):
        inside.append(n == region or inside[parser.around[n]])
    return "\n\n".join(text for text, _, n in lines if inside[n])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, from its whole ``html``.

    Null and empty pages, and pages without an article, give an empty text.  Repeated rows
    stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(run, pages.withColumnRenamed("html", "text").schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_text(corpus_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
