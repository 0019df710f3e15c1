"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's streaming parser turns a page into lines, one per block element. A
line's ratio is its text length per tag; page furniture (menus, forms, adverts, comments)
counts as nothing but tags. Gaussian smoothing lifts short lines between long ones. Lines above a
threshold mark the content regions, each from its first such line to its last within a stretch free of
furniture; a region stays whole, its short lines too. An ``article`` or ``main`` element marks
its own region: there the threshold is zero, so short articles stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = frozenset("head script style nav footer aside form button select textarea noscript template "
                      "iframe object svg dialog menu".split())
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
REGIONS = frozenset(("article", "main"))
# Words in class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted related replies respond search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside them in a name: "comment-list" marks comments, "social-policy" doesn't.
FURNITURE_PARTS = frozenset(
    "area bar block bottom box btn button buttons container content form header icons inner item items left "
    "links list main outer page post posts right section site top widgets wrap wrapper".split())
# The main part of a page is never inside these, so it ends one that was left open.
NEVER_AROUND_REGIONS = ("nav", "menu", "button", "select")
_CLOSES_PARAGRAPH = BLOCKS - {"body", "td", "th", "tr", "tbody", "thead", "tfoot"}
SMOOTHING_LINES = 1.0
THRESHOLD = 0.5


def _is_furniture(name: str) -> bool:
    """Whether a class, id or role names page furniture."""
    parts = set(re.findall("[a-z]+", name))
    return not parts.isdisjoint(FURNITURE_NAMES) and parts <= FURNITURE_NAMES | FURNITURE_PARTS


class _Lines(HTMLParser):
    """Collects [text parts, tags, inside a region, is furniture] for each line of a page.

    With ``unwrap``, a region counts as content inside a form or an element named like furniture.
    ``wrapped`` tells whether the page has such a region.
    """

    def __init__(self, unwrap: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.unwrap, self.wrapped = unwrap, False
        self.lines = [[[], 0, False, False]]
        self.open: list[tuple[str, bool, bool]] = []  # tag, inside a region, is furniture
        self.open_tags: Counter[str] = Counter()

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def _break(self) -> None:
        self.lines.append([[], 0, *self._state()])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CLOSES_PARAGRAPH and any(t == "p" for t, _, _ in self.open[-8:]):
            self._close("p", BLOCKS)
        if tag in REGIONS:
            for other in NEVER_AROUND_REGIONS:
                self._close(other)
        region, furniture = self._state()
        if tag not in VOID:
            named = any(_is_furniture(name) for key, value in attrs if key in ("class", "id", "role") and value
                        for name in value.lower().split())
            if (furniture and not region and tag in REGIONS
                    and all(t == "form" or t not in FURNITURE and t != "header" for t, _, _ in self.open)):
                self.wrapped = True
                furniture = not self.unwrap
            furniture = (furniture or tag in FURNITURE or (tag == "header" and not region)
                         or (tag not in ("body", "html") and named))
            region = region or tag in REGIONS
            self.open.append((tag, region, furniture))
            self.open_tags[tag] += 1
        if tag in BLOCKS:
            self._break()
        elif tag == "br":
            self.lines[-1][0].append(" ")
        elif self.lines[-1][2:] != [region, furniture]:
            self._continue()
        self.lines[-1][1] += 1

    def _continue(self) -> None:
        """Inline furniture inside a line: what follows it belongs to the line before it."""
        self.lines[-1][2:] = [*self._state()] if not self.lines[-1][0] else self.lines[-1][2:]

    def _close(self, tag: str, stop: frozenset[str] = frozenset()) -> None:
        """End the last open ``tag`` and all within it, unless one of ``stop`` is open inside it."""
        if not self.open_tags[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.open_tags.subtract(inner for inner, _, _ in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in BLOCKS:
            self._break()
        self.lines[-1][1] += 1

    def handle_data(self, data: str) -> None:
        if not self._state()[1]:
            self.lines[-1][0].append(data)
            self.lines[-1][3] = False


def _smooth(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING_LINES)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    return np.convolve(np.pad(ratios, reach), kernel / kernel.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order, joined by line feeds; empty if there is none.

    Where all regions lie in a form or an element named like furniture, that may be a wrapper
    around the whole page or a box of teasers: the longer of the two readings is taken.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    text = _content(parser)
    if parser.wrapped and not any(region and "".join(parts).strip() for parts, _, region, _ in parser.lines):
        parser = _Lines(unwrap=True)
        parser.feed(html)
        parser.close()
        text = max(text, _content(parser), key=len)
    return text


def _content(parser: _Lines) -> str:
    lines = [(" ".join("".join(parts).split()), tags, region, furniture)
             for parts, tags, region, furniture in parser.lines]
    lines = [line for line in lines if line[0] or line[3]]
    if not lines:
        return ""
    ratios = np.array([0.0 if furniture else len(text) / max(tags, 1)
                       for text, tags, _, furniture in lines])
    smooth = _smooth(ratios)
    has_region = any(region and text for text, _, region, _ in lines)
    limit = np.where([region for _, _, region, _ in lines], 0.0,
                     np.inf if has_region else THRESHOLD * smooth.std())
    chosen = smooth >= limit
    # Furniture parts the page into stretches; within one, all between two chosen lines stays.
    furniture = np.array([line[3] for line in lines])
    stretch = np.cumsum(furniture)
    at = np.flatnonzero(chosen & ~furniture)
    first, last = np.full(stretch[-1] + 1, len(lines)), np.full(stretch[-1] + 1, -1)
    np.minimum.at(first, stretch[at], at)
    np.maximum.at(last, stretch[at], at)
    place = np.arange(len(lines))
    inside = (first[stretch] <= place) & (place <= last[stretch]) & ~furniture & np.isfinite(limit)
    return "\n".join(lines[i][0] for i in np.flatnonzero(inside) if lines[i][0])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; a null or empty page has an empty text.

    Every row gives one row, also where ids are null or repeat. Other columns are ignored.
    """
    return (pages.selectExpr("cast(page_id as long) page_id", "url", "html")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))
