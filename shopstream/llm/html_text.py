"""Main text of web pages.

A page is read once as a stream of parser events.  Each block of text becomes a
line with the number of tags around it; the ratio of text to tags, smoothed over
neighbouring lines, is high in an article and low in menus and link lists.  Lines
above a threshold are dense.  The part of the page that holds the dense lines is
the article, and all of its lines are returned, dense or not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody tfoot thead title tr ul".split()
)
#: Elements that hold other blocks and are closed by a tag of their own.
_CONTAINERS = frozenset(
    "article aside blockquote body button details dialog div dl fieldset figure footer form header iframe main menu nav "
    "noscript ol object section select svg table template textarea title ul".split()
)
_LANDMARKS = frozenset(["article", "main"])
_NEVER_TEXT = frozenset(
    "aside button dialog footer header iframe menu nav noscript object select svg template textarea title".split()
)
#: An opening or closing tag of one of those.
_NEVER_TEXT_TAG = re.compile(rf"<(/?)({'|'.join(sorted(_NEVER_TEXT))})(?![-\w])", re.IGNORECASE)
#: Where an article begins, so that what was left open before it has ended.
_BEGINNINGS = frozenset(["article", "main", "h1"])
#: Names in class, id or role that mark what isn't part of an article.
_ASIDE = (
    r"ad|ads|advert\w*|adsense|banner|breadcrumbs?|complementary|contentinfo|footer|header|masthead|menu\w*|modal|nav\w*|newsletter|"
    r"notification|pagination|popup|promo\w*|recommend\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
#: The same for parts that may well be longer than the article.
_LONG_ASIDE = r"comments?|comment-?(?:list|area|section)|cookie-?(?:bar|banner|notice|consent)|disqus|repl(?:y|ies)|respond|cookies?|consent|gdpr|disclaimer|notice\w*"
#: What such names are combined with; with any other word ("has-sidebar", "category-social") they say something else.
_BESIDE = (
    r"area|article|bar|block|body|bottom|box|buttons?|container|entry|form|icons?|image|inner|items?|left|links?|list|main|page|panel|post|posts|"
    r"primary|right|secondary|section|site|slot|text|title|top|unit|wrap|wrapper|\d+"
)


def _names(words: str) -> re.Pattern[str]:
    others = rf"(?:{_BESIDE}|{_ASIDE}|{_LONG_ASIDE})"
    return re.compile(rf"(?<!\S)(?:{others}[-_]+)*(?:{words})(?:[-_]+{others})*(?!\S)")


_ASIDE_NAMES, _LONG_ASIDE_NAMES = _names(_ASIDE), _names(_LONG_ASIDE)
_MARKED = frozenset("aside blockquote div dl figure ol section table ul".split())
_SMOOTHING = np.exp(-0.5 * (np.arange(-3, 4) / 0.6) ** 2)
#: Share of the dense text that a container must hold to stand for the one around it.
_NEARLY_ALL = 0.9


def _named(attrs: list[tuple[str, str | None]]) -> str:
    return " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()


class _Line(NamedTuple):
    place: int  # number of the innermost container
    text: str
    tags: int
    linked: int  # characters in links


class _Page(HTMLParser):
    """Collects each block of text outside of menus, forms and the like, and the containers around it.

    Containers are numbered in page order, so each comes after the one around it; 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.around = [0]
        self.landmarks = [0]  # outermost article or main that each container is in, or 0
        self.asides: dict[int, bool] = {}  # containers named like asides, and whether like long ones
        self.unclosed: Counter[str] = Counter()  # elements without text of the article that the page never closes
        self._open: list[tuple[str, int, bool]] = []  # tag, container, whether text in it is left out
        self._open_tags: Counter[str] = Counter()
        self._aside_block = False
        self._parts: list[str] = []
        self._tags = self._linked = 0
        self._in_link = False

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        place, left_out = self._open[-1][1:] if self._open else (0, False)
        if text and not left_out and not self._aside_block:
            self.lines.append(_Line(place, text, self._tags, self._linked))
        if self._parts:
            self._tags = self._linked = 0
        self._parts, self._aside_block = [], False

    def _close_from(self, depth: int) -> None:
        self._open_tags.subtract(x[0] for x in self._open[depth:])
        del self._open[depth:]

    def _end_unclosed(self) -> None:
        """End the elements around an article that would otherwise swallow it."""
        for depth, (tag, _, _) in enumerate(self._open):
            if self.unclosed[tag] > 0:
                self.unclosed[tag] -= 1
                self._close_from(depth)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag in _NEVER_TEXT:
            self._end_line()
        elif tag in ("br", "td", "th"):
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = True
        self._tags += 1
        if tag in _BEGINNINGS and self.unclosed:
            self._end_unclosed()
        if tag not in _CONTAINERS:
            if tag in _BLOCKS:
                named = _named(attrs)
                self._aside_block = bool(named and (_LONG_ASIDE_NAMES.search(named) or _ASIDE_NAMES.search(named)))
            return
        around, left_out = self._open[-1][1:] if self._open else (0, False)
        place = len(self.around)
        self.around.append(around)
        self.landmarks.append(self.landmarks[around] or (place if tag in _LANDMARKS else 0))
        # An article inside of another may be a comment on it; others are articles whatever their name.
        if tag in _MARKED or tag == "article" and self._open_tags["article"] > 0:
            named = _named(attrs)
            if named and (long := bool(_LONG_ASIDE_NAMES.search(named)) or _ASIDE_NAMES.search(named)):
                self.asides[place] = long is True
        elif tag == "form":
            self.asides[place] = False  # some pages are one form
        # The header of an article holds its headline.
        never = tag in _NEVER_TEXT and not (tag == "header" and self.landmarks[around])
        self._open.append((tag, place, left_out or never))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS or tag in _NEVER_TEXT:
            self._end_line()
        elif tag == "a":
            self._in_link = False
        self._tags += 1
        if self._open_tags[tag] > 0:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._close_from(depth)  # with whatever was left open inside

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "object"):
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()

    def totals(self, amounts: Iterable[tuple[int, int]]) -> list[int]:
        """Sum of the amounts in each container, with those inside of it."""
        sums = [0] * len(self.around)
        for place, amount in amounts:
            sums[place] += amount
        for place in range(len(sums) - 1, 0, -1):
            sums[self.around[place]] += sums[place]
        return sums

    def lines_outside_asides(self) -> list[_Line]:
        """All lines but those of asides; all lines if there are no others.

        A name doesn't make an aside of what holds most of the page's text or all
        of its articles, unless it names something that may be longer than them.
        A single block counts only without any article: a short one may have a
        longer advert beside it.
        """
        if not self.asides:
            return self.lines
        chars = self.totals((x.place, len(x.text)) for x in self.lines)
        blocks = self.totals((x.place, 1) for x in self.lines)
        marked = self.totals((x.place, len(x.text)) for x in self.lines if self.landmarks[x.place])
        hidden = [False] * len(self.around)
        for place in range(1, len(hidden)):
            around = self.around[place]
            hidden[place] = hidden[around]
            if place in self.asides and not hidden[around]:
                most = 2 * chars[place] > chars[0] and (blocks[place] > 1 or not marked[0])
                all_articles = not self.landmarks[around] and 0 < marked[place] == marked[0]
                hidden[place] = self.asides[place] or not (most or all_articles)
        return [x for x in self.lines if not hidden[x.place]] or self.lines


def _density(lines: list[_Line]) -> tuple[np.ndarray, np.ndarray, float]:
    """Characters and smoothed ratio of text to tags of each line, and the ratio from which text is dense.

    That lies half-way between the mean of all lines, weighted by their text, and zero.
    """
    chars = np.array([len(x.text) for x in lines], float)
    ratios = chars / np.maximum(1, [x.tags for x in lines])
    weights = np.convolve(np.ones(len(lines)), _SMOOTHING, "full")[3:-3]
    smooth = np.convolve(ratios, _SMOOTHING, "full")[3:-3] / weights
    return chars, smooth, 0.5 * (smooth * chars).sum() / chars.sum()


def _dense_landmarks(lines: list[_Line], landmarks: list[int]) -> list[_Line]:
    """Lines of the landmarks that are dense as a whole; the one with most text always is."""
    chars, smooth, threshold = _density(lines)
    ids, place = np.unique([landmarks[x.place] for x in lines], return_inverse=True)
    text = np.bincount(place, chars)
    level = np.bincount(place, smooth * chars) / text
    chosen = (level >= threshold) | (text == text.max())
    return [x for x, i in zip(lines, place) if chosen[i]]


def article_lines(page: _Page) -> list[_Line]:
    """Lines of the page's landmarks if they hold most of its dense text, else of the container that holds it.

    Lists of links before the first and after the last dense line of that
    container are menus.
    """
    lines = page.lines_outside_asides()
    if not lines:
        return []
    chars, smooth, threshold = _density(lines)
    dense = smooth >= threshold
    in_landmark = np.array([page.landmarks[x.place] > 0 for x in lines])
    if 2 * chars[dense & in_landmark].sum() > chars[dense].sum():
        return _dense_landmarks([x for x, marked in zip(lines, in_landmark) if marked], page.landmarks)
    counts = dense & ~in_landmark
    held = page.totals((lines[i].place, len(lines[i].text)) for i in np.flatnonzero(counts))
    # Containers that hold nearly all lie inside of each other; the last one is the innermost.
    chosen = max(i for i, n in enumerate(held) if n >= _NEARLY_ALL * held[0])
    inside = [False] * len(held)
    inside[chosen] = True
    for place in range(chosen + 1, len(held)):
        inside[place] = inside[page.around[place]]
    first, last = np.flatnonzero(counts)[[0, -1]]
    return [
        x for i, x in enumerate(lines)
        if inside[x.place] and (first <= i <= last or x.place == chosen or 2 * x.linked <= len(x.text))
    ]


def main_text(html: str) -> str:
    """The article's blocks in page order, with an empty line between them; empty if there is none.

    Time grows with the length of the page, also for pages with tags or elements
    that are never closed.
    """
    # A tag or comment that never ends would have the parser search the rest of the page, again for each of them.
    html = html.replace("<![", "<!")
    end = html.rfind("-->") + 1
    html = html[:end] + html[end:].replace("<!--", "")
    end = html.rfind(">") + 1
    html = html[:end] + re.split(r"<(?=[A-Za-z/!?])", html[end:], maxsplit=1)[0]
    page = _Page()
    for closing, tag in _NEVER_TEXT_TAG.findall(html):
        page.unclosed[tag.lower()] += -1 if closing else 1
    page.unclosed = +page.unclosed
    page.feed(html)
    page.close()
    return "\n\n".join(x.text for x in article_lines(page))


def extract_text(html: Column) -> Column:
    """``main_text`` of a column of pages; a missing page counts as an empty one."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return of(html)
