"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element. The lengths of the lines
are summed over a sliding window; where the sum surges the main text begins, and
where it dives to nearly nothing it ends. Text in links counts nothing, and text
inside ``<article>`` or ``<main>`` counts several times.

Elements that seldom hold main text (forms, menus, adverts and the like) are left
out by their name or class, unless they hold most of the page's running text: a
form around the whole page or a class such as ``has-sidebar`` hides nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text, up to their end tag.
RAW = "script style noscript template textarea svg math iframe object select title"
#: Elements and words in class, id or role that mark what surrounds an article.
ASIDE = set("nav header footer aside form button menu dialog".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer header masthead menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)


def _markup(attributes: str, end: str) -> re.Pattern:
    """Comments, elements without text and tags, whose attributes and ends look as given."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        rf"|<(?P<raw>{'|'.join(RAW.split())})(?=[\s/>])[^<>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
        rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attrs>{attributes})(?:(?P<closed>>){end})"
        rf"|<[!?][^>]*+(?:>|\Z)",
        re.IGNORECASE | re.DOTALL,
    )


#: A tag that is still open at the end of the page matches too, or each one would be searched to the end again.
TOKEN = _markup(r"(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^'\">])*+", "|\\Z")
LOOSE_TOKEN = _markup("[^<>]*+", "")
MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")
WORD = re.compile(r"[^\W_]")

#: Elements whose end tags may be left out.
OPEN_ENDED = set("p li dt dd tr td th option".split())

#: Lines in a window, and characters in it that mark the surge (on pages with little text, half of the fullest window).
WINDOW, SURGE = 3, 80
#: How often text inside an article counts, and characters outside of articles that are much running text.
ARTICLE_WEIGHT, MUCH = 4, 200


def tokens(page: str) -> Iterator[re.Match]:
    """The markup of a page, in one pass. From a tag that never ends on, quotes mean nothing and tags end before the next."""
    for m in TOKEN.finditer(page):
        if m["name"] and not m["closed"]:
            yield from LOOSE_TOKEN.finditer(page, m.start())
            return
        yield m


def mark_of(name: str, attrs: str) -> str | None:
    """What marks an element as surroundings of an article: its name, or the first such class, id or role."""
    if name in ASIDE:
        return name
    if attrs and name not in ("html", "body", "article", "main"):
        for word in " ".join("".join(x) for x in MARKS.findall(attrs)).lower().split():
            if not ASIDE_WORDS.isdisjoint(re.split("[_-]+", word)):
                return f".{word}"
    return None


def shown_areas(areas: list[tuple[str, int]], lengths: list[int], articles: set[int]) -> list[bool]:
    """Which areas, given as (mark, enclosing area), hold text to look at. The first is the page itself.

    A mark whose areas hold more than twice the running text shown so far does
    not tell surroundings from text on this page, so its areas are shown, and
    what encloses them.
    """
    shown = [i == 0 for i in range(len(areas))]
    while True:
        hidden: dict[str, int] = {}
        for i, (mark, _) in enumerate(areas):
            if not shown[i]:
                hidden[mark] = hidden.get(mark, 0) + lengths[i]
        seen = sum(n for n, s in zip(lengths, shown) if s)
        with_article = {areas[i][0] for i in articles}
        found = [m for m, n in hidden.items() if n > 2 * seen and (n >= MUCH or m in with_article)]
        if not found:
            return shown
        most = max(found, key=hidden.__getitem__)
        for i, (mark, _) in enumerate(areas):
            if mark == most and lengths[i]:
                while not shown[i]:
                    shown[i] = True
                    i = areas[i][1]


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """(text, counted length, whether in an article) of each non-empty block in page order, without what surrounds articles."""
    lines: list[tuple[list[tuple[str, int, int]], bool]] = []  # parts of each line: text, counted length, area
    parts: list[tuple[str, int, int]] = []
    areas, lengths, articles = [("", 0)], [0], set()
    open_: list[tuple[str, int, bool]] = []  # name, the area around it, whether it is an article
    names: Counter[str] = Counter()  # of what is open
    area = inside = links = at = 0

    def close_line() -> None:
        nonlocal parts
        if parts:
            lines.append((parts, inside > 0))
            parts = []

    def text_until(end: int) -> None:
        if end > at:
            text = page[at:end]
            n = len(text.strip()) if WORD.search(text) else 0
            running = 0 if links else n * (ARTICLE_WEIGHT if inside else 1)
            lengths[area] += running
            if inside and running:
                articles.add(area)
            parts.append((text, n if links and inside else running, area))

    def close_from(depth: int) -> None:
        nonlocal area, inside
        area = open_[depth][1]
        inside -= sum(main for _, _, main in open_[depth:])
        names.subtract(name for name, _, _ in open_[depth:])
        del open_[depth:]

    for m in tokens(page):
        text_until(m.start())
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_line()
        elif name == "br":
            parts.append((" ", 0, area))
        if name == "a":
            links = 0 if m["end"] else 1
        if name in VOID or name in INLINE and name not in ("span", "label"):
            continue
        if m["end"]:
            if names[name] > 0:
                close_from(next(i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name))
        elif not m["attrs"].endswith("/"):
            if open_ and open_[-1][0] in OPEN_ENDED and (name == open_[-1][0] or open_[-1][0] == "p" and name not in INLINE):
                close_from(len(open_) - 1)
            mark, main = mark_of(name, m["attrs"]), name in ("article", "main")
            if name in OPEN_ENDED and not mark:
                continue
            open_.append((name, area, main))
            names[name] += 1
            inside += main
            if mark:
                areas.append((mark, area))
                lengths.append(0)
                area = len(areas) - 1
    text_until(len(page))
    close_line()

    shown = shown_areas(areas, lengths, articles)
    found = []
    for line, main in lines:
        if text := SPACE.sub(" ", html.unescape("".join(t for t, _, i in line if shown[i]))).strip():
            found.append((text, sum(n for _, n, i in line if shown[i]), main))
    return found


def main_text(page: str, window: int = WINDOW, surge: int = SURGE) -> str:
    """The main text of one page: its blocks joined by line feeds, empty if there is none."""
    lines = lines_of(page)
    sums = [sum(n for _, n, _ in lines[i : i + window]) for i in range(len(lines))]
    surge = min(surge, max(sums, default=0) / 2)
    kept: list[str] = []
    i = last = 0
    while i < len(lines):
        if sums[i] < surge or not lines[i][1]:
            i += 1
            continue
        end = i  # the dive: a whole window without text of its own
        while end < len(lines) and sums[end]:
            end += 1
        while i > last and lines[i][2] and lines[i - 1][2]:  # short lines at the head of an article
            i -= 1
        kept += [text for text, _, _ in lines[i:end]]
        i = last = end
    return "\n".join(kept)


def extract_text(page: Column) -> Column:
    """``main_text`` of a column of whole pages; NULL counts as empty."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extracted(F.coalesce(page, F.lit("")))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and its length ``n_chars`` in code points. No shuffle."""
    return pages.select(F.col(id_col), F.col(url_col), extract_text(F.col(html_col)).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
