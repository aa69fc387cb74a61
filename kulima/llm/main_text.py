"""Main text of web pages by the distribution of text over lines.

Markup is stripped and every block element becomes a line.  Elements that are marked as
menus, headers, footers, sidebars, notices, adverts, forms or comments are left out;
where only a class or id says so, they stay if they hold most of the text, as a page's
wrapper does.  Words inside links weigh nothing.  Text lengths are summed over sliding
windows of lines: the text surges where a window first holds text and dives where it holds none
any more.  What lies between is kept, with headings right before it.  Where the page
marks its article, all of the article's lines are kept, also those that are only links."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3  # lines summed together
SEPARATORS = " \t\r\n\xa0|/\\·•‣»«›‹>→,;:–—-"  # signs that part links and are no text of their own
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr script style template noscript".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = set(
    "script style noscript template head title nav footer aside form button select textarea menu dialog iframe "
    "object svg canvas audio video".split()
)
ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Whole class names and ids: 'has-sidebar' or 'entry-header' say nothing about the element's own text.
MARKED = re.compile(
    r"(ads?|advert\w*|banner|breadcrumbs?|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notices?|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"|(site|global|top)[_-](header|footer|banner|bar|menu|nav|navigation)|(main|primary|secondary|footer|mobile)[_-](menu|nav|navigation)"
    r"|(ads?|advert)[_-](banner|block|box|container|slot|unit|wrapper)|cookies?[_-](banner|bar|consent|notice|popup)"
    r"|(share|sharing|social)[_-](bar|buttons|icons|links|share)|related[_-](articles|content|links|posts|stories)"
    r"|newsletter[_-](box|form|signup)|(footer|sidebar)[_-]widgets?|widget[_-]area",
    re.I,
)
COMMENT = re.compile(
    r"((article|post|user)[_-])?comments?([_-](area|body|content|form|list|section|text|thread|\d+))?|commentlist", re.I
)
REPLY = re.compile(r"(reply|replies)([_-]\d+)?", re.I)


def _named(names: list[str], kind: re.Pattern[str]) -> bool:
    return any(kind.fullmatch(x) for x in names)


class _Lines(HTMLParser):
    """Lines of a page as [text parts, inside the marked article, heading].

    A part is (text, characters outside links, numbers of the elements around it whose names mark boilerplate)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = [[[], False, False]]
        self.skipped = ""  # the element that is left out, and how many of its kind are open
        self.depth = self.links = self.articles = self.named = 0
        self.marks: list[list] = []  # open elements with marking names: [tag, how many of its kind are open, number]
        self.begun = self.headline = False  # whether the article has text yet, and whether this line is its headline

    def _boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        given = {k: v or "" for k, v in attrs}
        names = self._names(attrs)
        if tag == "article" or self.articles and tag == "header":
            return _named(names, COMMENT) or _named(names, REPLY)
        return (
            tag in NEVER_TEXT or tag == "header" or "hidden" in given or given.get("role", "").lower() in ROLES
            or _named(names, COMMENT)
        )

    def _names(self, attrs: list[tuple[str, str | None]]) -> list[str]:
        return [x for k, v in attrs if k in ("class", "id") for x in (v or "").split()]

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Note an opened element, and whether its names mark it as boilerplate."""
        for mark in self.marks:
            mark[1] += tag == mark[0]
        names = self._names(attrs)
        if self.articles:
            names = [x for x in names if x.lower() != "header"]  # the article's own
        if names and tag not in ("html", "body", "main", "article", "header") and _named(names, MARKED):
            self.named += 1
            self.marks.append([tag, 1, self.named])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            # An article, or a block after an open paragraph, ends what was never closed.
            ends = tag in ("article", "main") and self.skipped != "article" or self.skipped == "p" and tag not in INLINE
            if not ends:
                self.depth += tag == self.skipped
                return
            self.skipped = ""
        if tag not in INLINE:
            self._line()
            # The same holds for elements with marking names.
            ends = [i for i, mark in enumerate(self.marks) if tag in ("article", "main") or mark[0] == "p"]
            del self.marks[ends[0] if ends else len(self.marks) :]
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
        elif self._boilerplate(tag, attrs):
            self.skipped, self.depth = tag, 1
        else:
            self._mark(tag, attrs)
            if tag == "a":
                self.links = 1
            elif tag in ("article", "main"):
                self.begun = self.begun and self.articles > 0
                self.articles += 1
                self._line()
            elif tag in HEADINGS:
                self.lines[-1][2] = True
                self.headline = self.articles > 0 and (tag == "h1" or not self.begun)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in NEVER_TEXT:
            self.handle_starttag(tag, attrs if tag not in VOID else [])
            if tag not in VOID:
                self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
                if tag not in INLINE:
                    self._line()
            return
        for at, mark in enumerate(self.marks):
            mark[1] -= tag == mark[0]
            if not mark[1]:
                del self.marks[at:]
                break
        if tag == "a":
            self.links = 0
        elif tag in ("article", "main"):
            self.articles = max(0, self.articles - 1)
        if tag not in INLINE:
            self.links = 0
            self._line()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            marks = () if self.headline else tuple(mark[2] for mark in self.marks)
            self.lines[-1][0].append((data, 0 if self.links else len(data.strip(SEPARATORS)), marks))
            self.begun = self.begun or self.articles > 0 and not marks and not data.isspace()

    def _line(self) -> None:
        self.lines.append([[], self.articles > 0, False])
        self.headline = False


def _without_boilerplate(lines: list[list]) -> list[tuple[str, int, bool]]:
    """Lines (text, characters outside links, heading) without elements named as boilerplate, but for those with most of the text."""
    sizes: Counter[int] = Counter()
    total = 0
    for parts, _, _ in lines:
        for _, length, marks in parts:
            total += length
            for mark in marks:
                sizes[mark] += length
    left_out = {mark for mark, size in sizes.items() if 2 * size <= total}
    kept = [([x for x in parts if left_out.isdisjoint(x[2])], heading) for parts, _, heading in lines]
    found = [(" ".join("".join(x[0] for x in parts).split()), sum(x[1] for x in parts), heading) for parts, heading in kept]
    return [x for x in found if x[0]]


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; '' for NULL and for pages without text."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    marked = _without_boilerplate([x for x in page.lines if x[1]])
    if marked:
        return "\n".join(x[0] for x in marked)
    lines = _without_boilerplate(page.lines)
    kept: list[str] = []
    after = 0  # the line after the last one with text
    for at, (_, length, _) in enumerate(lines):
        if length:
            start = after
            if not after or at - after >= WINDOW - 1:  # the window held no text
                start = at
                while start > after and lines[start - 1][2]:
                    start -= 1
            kept += [x[0] for x in lines[start : at + 1]]
            after = at + 1
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text, n_chars) per row of `pages` (page_id, url, html).

    NULL, empty and text-free pages give an empty text; n_chars counts code points.
    Repeated rows are kept and other columns are ignored."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    text = pages.select("page_id", "url", extracted("html").alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the `pages` table."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
