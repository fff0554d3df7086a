"""The main text of web pages, by text-to-tag ratio.

Parser events cut a page into lines, one for each block of text. Each line has
its text length and the number of tags in it; their ratio, smoothed over the
neighbouring lines with a Gaussian, is high in running text and low in menus and
other furniture. Two-means clustering sets the threshold between both. The lines
above it vote, by their length, for the part of the page that holds them; the
main text is every line of that part, short ones too, and the running text,
headings and paragraphs beside it, but for what its elements mark as furniture:
navigation, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
comments of readers.

Forms and the words in a class, id or role are hints only, since themes also put
them on what wraps the article. An element does not count as furniture for a hint
if it holds the page's main element, all its articles, or most of its running text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farescope.llm import words as W

SMOOTHING_LINES = 1.0
#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is not shown or never part of an article.
FURNITURE = frozenset(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements of running text and its headings, which belong to the main text wherever they are.
PROSE = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark furniture, unless they say what an element has or lacks.
MARKS = re.compile(
    r"(?:^|[\s_-])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|complementary|contentinfo|cookies?|consent|disqus|footer|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|"
    r"sidebar|site-?header|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Words that mark what readers wrote, which is never the article, however long.
REMARKS = re.compile(r"(?:^|[\s_-])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?:comments?|comment-?list|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


@dataclass
class Part:
    """An open element: its name, its place in the page, whether it is furniture, the
    innermost hint, block, link and article at this place (-1 for none)."""

    tag: str
    number: int
    hidden: bool
    hint: int
    block: int
    link: int
    article: int


@dataclass
class Hint:
    """An element that may be furniture: the hint around it, whether it is marked as
    remarks of readers, and what it holds."""

    outer: int
    remarks: bool
    articles: int = 0
    has_main: bool = False


@dataclass
class Line:
    """One block of text, with the innermost block element around it. Each piece has its
    text, the number of tags before it, its innermost hint and its link."""

    block: int
    pieces: list[tuple[str, int, int, int]] = field(default_factory=list)

    def is_menu(self) -> bool:
        """Whether all its text lies in links, of which there are several."""
        links = {link for data, _, _, link in self.pieces if data.strip()}
        return -1 not in links and len(links) > 1

    def is_linked(self) -> bool:
        """Whether half of its text or more lies in links."""
        linked = [(len(data.strip()), link >= 0) for data, _, _, link in self.pieces]
        return 2 * sum(length for length, link in linked if link) >= sum(length for length, _ in linked)


class LineParser(HTMLParser):
    """Collects the lines outside furniture. Elements left open end with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Part] = []
        self.lines: list[Line] = []
        self.names: list[str] = []
        self.outer: list[int] = []  # for each element, the block around it
        self.count: Counter[str] = Counter()  # open elements by name
        self.hints: list[Hint] = []
        self.articles = 0
        self.tags = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self._text(" ")
        if tag in VOID:
            self.fresh |= tag == "hr"
            return
        if tag in BLOCKS:
            self.fresh = True
            if self._inside("p"):  # a block ends an open paragraph
                self._close("p")
            if tag in ("li", "td", "th", "tr", "dt", "dd") and self._inside(tag):
                self._close(tag)
        values = [value for name, value in attrs if name in ("class", "id", "role") and value]
        content = tag in ("html", "body", "main", "article")
        around = self.open[-1] if self.open else Part("", -1, False, -1, -1, -1, -1)
        header = tag == "header" and around.article < 0
        hidden = around.hidden or tag in FURNITURE or header or any(name == "hidden" for name, _ in attrs)
        hint = around.hint
        if not hidden and content:
            self._note_content(tag, hint, any(map(REMARKS.search, values)))
        elif not hidden and (tag == "form" or any(map(MARKS.search, values))):
            self.hints.append(Hint(hint, any(map(REMARKS.search, values))))
            hint = len(self.hints) - 1
        number = len(self.names)
        self.open.append(Part(tag, number, hidden, hint, number if tag in BLOCKS else around.block,
                              number if tag == "a" else around.link, number if tag == "article" else around.article))
        self.names.append(tag)
        self.outer.append(around.block)
        self.count[tag] += 1

    def _note_content(self, tag: str, hint: int, remarks: bool) -> None:
        """Tell all hints around a main element or an article that they hold it."""
        article = tag == "article" and not remarks
        self.articles += article
        while (article or tag == "main") and hint >= 0:
            self.hints[hint].articles += article
            self.hints[hint].has_main |= tag == "main"
            hint = self.hints[hint].outer

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def _inside(self, tag: str) -> bool:
        for part in reversed(self.open):
            if part.tag == tag:
                return True
            if part.tag in BLOCKS:
                return False
        return False

    def _close(self, tag: str) -> None:
        while self.open:
            closed = self.open.pop().tag
            self.count[closed] -= 1
            if closed == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.fresh = True
        if tag in BLOCKS or tag in FURNITURE:
            if self.count[tag]:
                self._close(tag)
        elif self.open and self.open[-1].tag == tag:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].hidden):
            self._text(data)

    def _text(self, data: str) -> None:
        if self.open and self.open[-1].hidden:
            return
        if self.fresh or not self.lines:
            if not data.strip():
                return
            self.lines.append(Line(self.open[-1].block if self.open else -1))
            self.fresh = False
        self.lines[-1].pieces.append((data, self.tags, *((self.open[-1].hint, self.open[-1].link) if self.open else (-1, -1))))
        self.tags = 0

    def within(self, chosen: Callable[[int], bool]) -> list[bool]:
        """For each element, whether it or one around it is chosen. The last entry, False,
        stands for text outside all elements."""
        found = [False] * (len(self.names) + 1)
        for part, outer in enumerate(self.outer):
            found[part] = chosen(part) or found[outer]
        return found

    def furniture(self) -> list[bool]:
        """For each hint, whether its element or one around it is furniture. An element that
        holds nearly all running text is not, whatever its marks say. What readers wrote
        doesn't count as such."""
        lengths = [0] * len(self.hints)
        remarks: list[bool] = []
        for hint in self.hints:
            remarks.append(hint.remarks or (hint.outer >= 0 and remarks[hint.outer]))
        lines = _visible(self.lines, [False] * len(self.hints))
        running = content_lines(np.array([len(text) for _, text, _ in lines]), np.array([tags for _, _, tags in lines])) if lines else []
        prose = self.within(lambda part: self.names[part] in PROSE)
        total = 0
        for (line, _, _), content in zip(lines, running):
            for data, _, hint, _ in line.pieces if content or prose[line.block] else ():
                if hint < 0 or not remarks[hint]:
                    total += len(data.strip())
                    if hint >= 0:
                        lengths[hint] += len(data.strip())
        for number in reversed(range(len(self.hints))):  # inner ones have higher numbers
            if self.hints[number].outer >= 0:
                lengths[self.hints[number].outer] += lengths[number]
        found: list[bool] = []
        for hint, length in zip(self.hints, lengths):
            holds = hint.has_main or (self.articles > 0 and hint.articles == self.articles) or (10 * length >= 9 * total > 0 and not hint.remarks)
            found.append(not holds or (hint.outer >= 0 and found[hint.outer]))
        return found


def _visible(lines: list[Line], furniture: list[bool]) -> list[tuple[Line, str, int]]:
    """Lines with text outside furniture: the line, that text, and the tags before it."""
    found, waiting = [], 0
    for line in lines:
        texts, tags = [], 0
        for data, before, hint, _ in line.pieces:
            waiting += before
            if hint < 0 or not furniture[hint]:
                texts.append(data)
                tags, waiting = tags + waiting, 0
        text = _SPACE.sub(" ", "".join(texts)).strip()
        if text:
            found.append((line, text, tags))
    return found


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to running text, by smoothed text-to-tag ratio."""
    ratios = lengths / np.maximum(tags, 1)
    steps = np.arange(-3, 4)
    weights = np.exp(-0.5 * (steps / SMOOTHING_LINES) ** 2)
    smooth = np.convolve(ratios, weights / weights.sum())[3 : 3 + len(ratios)]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        above = smooth >= (low + high) / 2
        if above.all():
            break
        low, high = smooth[~above].mean(), smooth[above].mean()
    return smooth >= (low + high) / 2


def main_text(html: str | None) -> str:
    """The article of a page: its lines joined by a line feed, white space inside a
    line as one space. A null, an empty page or one without text gives no text."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    lines = _visible(parser.lines, parser.furniture())
    if not lines:
        return ""
    lengths = np.array([len(text) for _, text, _ in lines])
    chosen = content_lines(lengths, np.array([tags for _, _, tags in lines]))
    names, outer = parser.names, parser.outer
    votes: Counter[int] = Counter()
    for (line, _, _), length, content in zip(lines, lengths.tolist(), chosen.tolist()):
        if content:
            votes[line.block] += length
    for part in reversed(range(len(names))):  # inner elements have higher numbers
        if part in votes and outer[part] >= 0:
            votes[outer[part]] += votes[part]
    del votes[-1]
    region = _region(names, votes, int(lengths[chosen].sum()))
    inside = parser.within(lambda part: part == region)
    prose = parser.within(lambda part: names[part] in PROSE)
    listed = parser.within(lambda part: names[part] in ("li", "dd", "dt"))

    def belongs(line: Line, content: bool) -> bool:
        if content or prose[line.block]:
            return True
        if region is None or inside[line.block]:
            return not line.is_menu()
        return listed[line.block] and not line.is_linked()

    return "\n".join(text for (line, text, _), content in zip(lines, chosen.tolist()) if belongs(line, content))


def _region(names: list[str], votes: Counter[int], total: int) -> int | None:
    """The innermost part of the page with most of the running text: an article or
    main element if there is one, else whatever holds nearly all of it."""
    named = [part for part, length in votes.items() if names[part] in ("article", "main") and 2 * length > total]
    if named:
        return max(named)
    holding = [part for part, length in votes.items() if 10 * length >= 9 * total and names[part] not in ("p", "li", "td", "pre")]
    return max(holding, default=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches, "html"):
            texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
