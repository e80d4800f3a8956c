"""Main text of web pages, told from page furniture by comparing neighbouring pages."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.steps import numbered
from feedhouse.llm.url_rules import host_of, path_of

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Elements that never hold article text.
FURNITURE = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
             "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Words in a class, id or role that mark menus, notices, adverts, sidebars and reader comments.
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu",
                   "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
                   "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                   "toolbar", "widget"}
#: Words that stand beside these in names such as site-footer or comment-list.
PLAIN_NAMES = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "form", "global", "header", "icons", "inner",
               "item", "items", "left", "link", "links", "list", "main", "overlay", "posts", "primary", "right", "secondary",
               "section", "site", "top"}
CONTENT = {"article", "main"}

#: Pages compared in one task at a time.
BLOCK_PAGES = 512
#: Pages before and after a page with which it is compared.
NEIGHBOURS = 4
#: So many neighbours must be left to tell furniture within a marked article.
LEAST_IN_ARTICLE = 3


def _names_furniture(name: str) -> bool:
    """Whether a whole class name, id or role speaks of furniture: comment-list does, tag-search does not."""
    words = set(name.replace("_", "-").split("-")) - {""}
    return bool(words & FURNITURE_NAMES) and words <= FURNITURE_NAMES | PLAIN_NAMES


class _Lines(HTMLParser):
    """Cuts a page into lines, one for each block, and tells content from furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.lines: list[tuple[str, str]] = []

    def _end_line(self):
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.open[-1][1] if self.open else "other"))
        self.parts = []

    def _leave(self, tag: str):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        above = self.open[-1][1] if self.open else "other"
        if above == "furniture" or tag in FURNITURE:
            return "furniture"
        if tag in CONTENT or ("role", "main") in attrs:
            # Readers' comments are often articles too, so one under such a name counts only if there is no other.
            return "doubtful" if above in ("named", "doubtful") and tag == "article" else "content"
        if tag not in ("html", "body") and any(_names_furniture(name) for k, v in attrs if k in ("class", "id", "role") and v
                                               for name in v.lower().split()):
            return "named"
        return "furniture" if tag == "header" and above not in ("content", "doubtful", "named") else above

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self._end_line()
            # A paragraph ends where the next block begins, and an item where the next item does.
            for closed in ("p", tag if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else "p"):
                if any(t == closed for t, _ in self.open[-3:]):
                    self._leave(closed)
        if tag not in VOID:
            kind = self._kind(tag, attrs)
            if tag in INLINE and kind != (self.open[-1][1] if self.open else "other"):
                self._end_line()
            self.open.append((tag, kind))

    def handle_endtag(self, tag):
        if tag not in INLINE or (self.open and self.open[-1][0] == tag and len(self.open) > 1
                                 and self.open[-1][1] != self.open[-2][1]):
            self._end_line()
        self._leave(tag)

    def handle_data(self, data):
        self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, str]]:
    """Lines of a page, each ``content`` (in an article or main element), ``furniture`` or ``other``."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    kinds = {"named": "furniture", "doubtful": "furniture" if any(k == "content" for _, k in parser.lines) else "content"}
    return [(text, kinds.get(kind, kind)) for text, kind in parser.lines]


def shared_lines(one: list[str], two: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``two``.

    Whole columns of the alignment are held as the bits of one integer, so a
    page of thousands of lines is compared in thousands of steps.
    """
    where: dict[str, int] = defaultdict(int)
    for i, line in enumerate(one):
        where[line] |= 1 << i
    full = (1 << len(one)) - 1
    columns = [full]
    for line in two:
        last = columns[-1]
        match = last & where.get(line, 0)
        columns.append(((last + match) | (last - match)) & full)
    # A cleared bit marks a place where the subsequence grows; walk back from the end.
    shared, i = set(), len(one) - 1
    for j in range(len(two), 0, -1):
        while i >= 0 and columns[j] >> i & 1:
            i -= 1
        if i < 0:
            break
        if columns[j - 1] >> i & 1:
            shared.add(i)
            i -= 1
    return shared


def main_text(lines: list[tuple[str, str]], neighbours: list[list[tuple[str, str]]]) -> str:
    """Drop furniture and the lines that neighbouring pages have too.

    A neighbour that shares over half of the text in question is a copy of the
    page, such as its print version, and says nothing about furniture.  Of the
    others, half must have a line for it to go.  Articles may quote the same
    paragraph, so within a marked article a line goes only if all of at least
    ``LEAST_IN_ARTICLE`` neighbours have it.
    """
    wanted = "content" if any(kind == "content" for _, kind in lines) else "other"
    own = [text for text, kind in lines if kind == wanted]
    size = sum(map(len, own))
    shared = [shared_lines(own, [text for text, _ in page]) for page in neighbours]
    telling = [places for places in shared if 2 * sum(len(own[i]) for i in places) <= size]
    times = Counter(i for places in telling for i in places)
    if wanted == "other":
        least = max(1, (len(telling) + 1) // 2)
    else:
        least = max(len(telling), LEAST_IN_ARTICLE)
    return "\n".join(text for i, text in enumerate(own) if times[i] < least)


def _packed(lines: list[tuple[str, str]]) -> bytes:
    """Lines in compressed form, as they travel between tasks; a line holds no line break or tab."""
    return zlib.compress("\n".join(f"{kind}\t{text}" for text, kind in lines).encode())


def _unpacked(lines: bytes) -> list[tuple[str, str]]:
    text = zlib.decompress(lines).decode()
    return [(line, kind) for kind, line in (x.split("\t") for x in text.split("\n"))] if text else []


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        html = pages.pop("html")
        yield pages.assign(lines=[_packed(page_lines(page)) for page in html])


def _compared(key: tuple, pages: pd.DataFrame) -> pd.DataFrame:
    pages = pages.sort_values("place")
    lines = [_unpacked(x) for x in pages["lines"]]
    hosts, at = pages["host"].tolist(), pages["place"].tolist()
    texts = []
    for i, own in enumerate(lines):
        near = range(max(i - NEIGHBOURS, 0), min(i + NEIGHBOURS + 1, len(lines)))
        texts.append(main_text(own, [lines[j] for j in near if j != i and hosts[j] == hosts[i]]) if at[i] // BLOCK_PAGES == key[0] else "")
    pages = pages.assign(text=texts)
    return pages.loc[pages["place"] // BLOCK_PAGES == key[0], ["page_id", "url", "text"]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks, one a line) for every page.

    Pages are sorted by host and path, and each is aligned with its nearest
    neighbours on the same host: lines that most of them have are furniture,
    copies of the page aside.  A page that marks its article (``article``,
    ``main``) keeps no lines from elsewhere.  Menus, headers, footers, forms,
    adverts and comments that are marked as such always go.  A page with no
    neighbours but copies is told by its marks alone.  A null page has an empty
    text.
    """
    keyed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = keyed.mapInPandas(
        _parsed, "page_id long, url string, host string, path string, lines binary")
    placed = numbered(parsed, "host", "path", "page_id", name="place")
    near = F.array_distinct(F.transform(F.array(F.lit(-NEIGHBOURS), F.lit(0), F.lit(NEIGHBOURS)),
                                        lambda d: F.floor((F.col("place") + d) / BLOCK_PAGES)))
    return (placed.withColumn("block", F.explode(near))
            .groupBy("block").applyInPandas(_compared, "page_id long, url string, text string"))
