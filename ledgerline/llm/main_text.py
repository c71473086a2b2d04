"""Main text of web pages: page differencing against the nearest URL, guided by the page's own markup.

Pages of a site share their frame and differ in their content. Each page is paired with the page of
the same host whose URL path is nearest, their lines are aligned by longest common subsequence, and
shared lines are deleted. Copies of an article share its lines too, so a page is compared with the nearest
one that is no copy of it, and lines inside an article or main element are never deleted for being shared;
and what the markup names as navigation, adverts, forms
or comments goes even where the other page has something else there.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ids import assign_ids
from ledgerline.llm.workers import arrow_udf
from ledgerline.session import stored

# Where a line stands: inside the article, in the page's frame, or in neither as far as markup tells.
ARTICLE, FRAME, UNMARKED = range(3)

_ARTICLE_TAGS = {"article", "main"}
_FRAME_TAGS = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
_RAW_TAGS = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object", "math"}
_CONTAINERS = _ARTICLE_TAGS | _FRAME_TAGS | {"header", "div", "section", "ul", "ol", "table", "figure", "details"}
_LINE_TAGS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "tr", "td", "th", "pre",
                            "blockquote", "hr", "body", "html", "address", "figcaption", "summary", "fieldset", "center"}
# Whole class, id and role values that name parts of a page's frame. A value like no-sidebar or
# comments-open, which only has such a word in it, says nothing about its element.
_FRAME_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "reply", "respond", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "comment-form", "comment-list", "comments-area",
    "comments-section", "cookie-banner", "cookie-consent", "cookie-notice", "main-menu", "main-nav",
    "main-navigation", "nav-menu", "newsletter-signup", "page-footer", "primary-menu", "related-articles",
    "related-posts", "share-buttons", "share-links", "side-bar", "site-footer", "site-nav", "site-navigation",
    "social-links", "social-share", "widget-area",
}
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?])[^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none", re.I)
# The rows of an alignment that are kept at once; others are computed again on the way back.
_KEPT_ROWS = 256
# Pages are copies when they share at least this part of the longer one's text outside its frame.
COPY_SHARE = 0.9
# Larger tables of deleted lines are joined by a shuffle instead of being sent to every task.
_BROADCAST_LINES = 1_000_000


def _named_frame(attributes: str) -> bool:
    names = " ".join(m[1].strip("\"'") for m in _NAMES.finditer(attributes)).lower().replace("_", "-")
    return not _FRAME_NAMES.isdisjoint(names.split())


class _Element:
    """An open element, or one that lines were found in."""

    def __init__(self, name: str, attributes: str, parent: _Element | None):
        self.name, self.parent = name, parent
        marked = bool(attributes.strip())
        self.hidden, self.named = marked and bool(_HIDDEN.search(attributes)), marked and _named_frame(attributes)
        self.in_article = parent is not None and (parent.in_article or parent.name == "article")
        self.holds_article = False
        self._place: int | None = None
        if name in _ARTICLE_TAGS and not self.in_article:
            element = self
            while element and not element.holds_article:
                element.named, element.holds_article = False, True
                element = element.parent

    def place(self) -> int:
        """Where its lines stand; to be asked when the whole page is read."""
        chain, element = [], self
        while element and element._place is None:
            chain.append(element)
            element = element.parent
        place = element._place if element else UNMARKED
        for e in reversed(chain):
            if e.hidden or e.named or e.name in _FRAME_TAGS or (e.name == "header" and place != ARTICLE):
                place = FRAME
            elif e.name in _ARTICLE_TAGS and place != FRAME:
                place = ARTICLE
            e._place = place
        return place


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """(text, place) of every block with text, in page order.

    Character references are decoded and white space is one space. Unclosed elements end with what
    holds them, and a page that breaks off ends there. Names never make frame of an article or main
    element or of what holds one; only articles inside another article, like comments, can be frame by name.
    """
    out: list[tuple[str, _Element]] = []
    held: list[str] = []
    open_ = [_Element("", "", None)]
    html, at = html or "", 0

    def end_line() -> None:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            out.append((text, open_[-1]))

    while at < len(html):
        tag = _PIECES.search(html, at)
        if tag is None:
            held.append(unescape(html[at:]))
            break
        if tag.start() > at:
            held.append(unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in _RAW_TAGS:
            if not tag[1] and not tag[3].endswith("/"):
                close = re.compile(f"</{name}[^>]*>?", re.I).search(html, at)
                at = close.end() if close else len(html)
            continue
        if name == "br":
            held.append(" ")
        if name not in _LINE_TAGS:
            continue
        end_line()
        if name not in _CONTAINERS and name not in ("p", "li"):
            continue
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name), 0)
            if depth:
                del open_[depth:]
            continue
        # These often stay open; only one of them can be, and no paragraph holds an article.
        if open_[-1].name in ("p", "li") and (name == open_[-1].name or name in _ARTICLE_TAGS and open_[-1].name == "p"):
            open_.pop()
        element = _Element(name, tag[3], open_[-1])
        if name not in ("p", "li") or element.hidden or element.named:
            open_.append(element)
    end_line()
    return [(text, element.place()) for text, element in out]


def line_hashes(lines: list[tuple[str, int]]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(text) for text, _ in lines], np.uint64).view(np.int64)


def shared_lines(ours: list[int], theirs: list[int]) -> set[int]:
    """Positions in `ours` that a longest common subsequence with `theirs` takes.

    Rows of the alignment are bit vectors, one bit for each line of `theirs`. Every _KEPT_ROWS-th row
    is kept, which bounds memory on very long pages.
    """
    where: dict[int, int] = {}
    for i, line in enumerate(theirs):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(theirs)) - 1

    def after(row: int, line: int) -> int:
        hit = row & where.get(line, 0)
        return ((row + hit) | (row - hit)) & full

    kept, row = [], full
    for i, line in enumerate(ours):
        if i % _KEPT_ROWS == 0:
            kept.append(row)
        row = after(row, line)
    taken, column = set(), len(theirs)
    for block in range(len(kept) - 1, -1, -1):
        rows = [kept[block]]
        for line in ours[block * _KEPT_ROWS:(block + 1) * _KEPT_ROWS]:
            rows.append(after(rows[-1], line))
        for i in range(len(rows) - 2, -1, -1):
            # A zero bit marks a column at which the common subsequence of the row grows.
            while column and rows[i + 1] >> (column - 1) & 1:
                column -= 1
            if column and rows[i] >> (column - 1) & 1:
                taken.add(block * _KEPT_ROWS + i)
                column -= 1
    return taken


def _shared_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def are_copies(a: dict, b: dict) -> bool:
    """Nearly all text of either page is in the other too. Pages have lines and their sizes, 0 in the frame."""
    left, common = Counter(b["lines"]), 0
    for line, size in zip(a["lines"], a["sizes"]):
        if left[line] > 0:
            left[line] -= 1
            common += size
    return common >= COPY_SHARE * max(sum(a["sizes"]), sum(b["sizes"]))


def _next_other(placed: DataFrame, step: int) -> DataFrame:
    """(place, other): for pages with unmarked lines, the next place in one direction that holds no copy.

    `other` may be a place on another host or none at all. A page that meets a copy goes on from where
    that copy has got to, so a row of n copies takes about log2(n) rounds.
    """
    page = F.struct("host", "lines", "sizes")
    ours = placed.select("place", page.alias("page"))
    theirs = placed.select(F.col("place").alias("other"), page.alias("met"))

    @arrow_udf("boolean")
    def copies(pages: pa.Array, met: pa.Array) -> pa.Array:
        return pa.array([are_copies(a, b) for a, b in zip(pages.to_pylist(), met.to_pylist())], pa.bool_())

    reached = placed.where(F.size("unmarked") > 0).select("place", (F.col("place") + step).alias("other"))
    moving = reached
    while True:
        met = moving.join(ours, "place").join(theirs, "other").where("page.host = met.host")
        met = stored(met.select("place", "other", copies("page", "met").alias("copy")).where("copy"), "copies")
        if met.isEmpty():
            return reached
        beyond = reached.select(F.col("place").alias("other"), F.col("other").alias("beyond"))
        moving = stored(met.join(beyond, "other", "left").select(
            "place", F.coalesce("beyond", F.col("other") + step).alias("other")), "moving")
        reached = stored(reached.join(moving, "place", "left_anti").union(moving), "reached")


def shared_with_nearest(pages: DataFrame) -> DataFrame:
    """(id, shared): the unmarked line numbers of each page that the nearest other page on its host has too.

    `pages` has id, host, path, lines, sizes and unmarked. All pages are put in the order of host and path
    and numbered, so that each meets its neighbours by number and a host of any size is no single group.
    Copies of a page are passed over. The nearest page is the neighbour whose path has the longer common
    start, the earlier one on ties. Without any page but copies, no line is shared.
    """
    placed = assign_ids(pages, ["host", "path", "id"], 0, "place")
    about = F.struct("host", "path", "lines")
    one = placed.where(F.size("unmarked") > 0)
    before, later = (_next_other(placed, step).join(
        placed.select(F.col("place").alias("other"), about.alias(name)), "other").select("place", name)
        for step, name in ((-1, "before"), (1, "later")))

    @arrow_udf("array<int>")
    def shared(page: pa.Array, before: pa.Array, later: pa.Array) -> pa.Array:
        out = []
        for p, *others in zip(page.to_pylist(), before.to_pylist(), later.to_pylist()):
            others = [o for o in others if o and o["host"] == p["host"]]
            nearest = max(others, key=lambda o: _shared_start(o["path"] or "", p["path"] or ""), default=None)
            found = shared_lines(p["lines"], nearest["lines"]) if nearest else set()
            out.append(sorted(found.intersection(p["unmarked"])))
        return pa.array(out, pa.list_(pa.int32()))

    return one.join(before, "place", "left").join(later, "place", "left").select(
        "id", shared(F.struct("host", "path", "lines", "unmarked"), "before", "later").alias("shared")
    ).where(F.size("shared") > 0)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(id, url, text): the text blocks of every page that belong to its content, joined by an empty line.

    A null or empty page, or one without content, gives an empty text. A page whose URL is null or has
    no host, or that is alone on its host but for copies, loses no line for being shared. Ids are expected to be unique.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    @arrow_udf("struct<lines: array<bigint>, sizes: array<int>, unmarked: array<int>>")
    def outline(column: pa.Array) -> pa.Array:
        found = [page_lines(h.as_py()) for h in column]
        return pa.array([{"lines": line_hashes(x), "sizes": [len(text) * (at != FRAME) for text, at in x],
                          "unmarked": [i for i, (_, at) in enumerate(x) if at == UNMARKED]} for x in found],
                        pa.struct([("lines", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                                   ("unmarked", pa.list_(pa.int32()))]))

    @arrow_udf("string")
    def content(column: pa.Array, shared: pa.Array) -> pa.Array:
        out = []
        for html, drop in zip(column, shared.to_pylist()):
            drop = set(drop or ())
            out.append("\n\n".join(text for i, (text, at) in enumerate(page_lines(html.as_py()))
                                   if at != FRAME and i not in drop))
        return pa.array(out, pa.string())

    outlines = rows.where(F.col("id").isNotNull()).select(
        "id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
        F.try_parse_url("url", F.lit("PATH")).alias("path"), outline("html").alias("o")).select(
        "id", "host", "path", "o.*").where(F.col("host").isNotNull())
    shared = shared_with_nearest(outlines)
    counted = shared.agg(F.sum(F.size("shared") + 1)).first()[0] or 0
    if counted <= _BROADCAST_LINES:  # numbers of a fixed width
        shared = F.broadcast(shared)
    return rows.join(shared, "id", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), content("html", "shared").alias("text"))
