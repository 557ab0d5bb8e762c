"""Extract the main text of web pages.

The standard library's parser streams over a page and turns it into lines, one per block
element. Each line's ratio of text to tags tells running text from menus; smoothing the ratios
with a Gaussian lets short paragraphs between long ones count, and a threshold clusters the
lines into content and the rest. The element that holds the content region gives the text: all
its blocks in page order, except those in elements marked as something else (menus, notices,
adverts, forms, comments and the like).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.sources.tables import read_table

# Elements that start a new line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements without a text of their own for readers.
_SILENT = frozenset("script style noscript template svg math iframe object canvas audio video head title".split())
# Elements that never hold the main text.
_ASIDE = frozenset("nav footer aside menu dialog button select textarea fieldset".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words that name something else than the main text in class and id values. A name counts if all
# its words are among these or the plain ones, so "cookie-notice" does and "social-history" doesn't.
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice popup modal overlay newsletter subscribe subscription signup login sidebar sidenav menu nav navbar "
    "navigation breadcrumb breadcrumbs header masthead footer comment comments disqus replies reply respond share "
    "sharing social related recommended recommendations pagination pager toolbar widget".split()
)
_PLAIN_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container form global icons inner items left links list "
    "main page panel post posts primary right secondary section site slot top unit user wrap wrapper".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
_PAGE_HEADER = frozenset("header masthead site page top global main".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SECTIONS = frozenset("html body main article section div td table center details".split())
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_SIGMA = 1.0
# A mark is taken for a mistake if its element holds this share of all text, and every article.
_MOST = 2 / 3
# Elements that end an open one of the same kind, unless an element between them starts anew.
_ENDS = {
    **dict.fromkeys(["li"], (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(["tr"], (("tr",), ("table",))),
    **dict.fromkeys(["tbody", "thead", "tfoot"], (("tbody", "thead", "tfoot"), ("table",))),
    **dict.fromkeys(["option"], (("option",), ("select",))),
}


class _Lines(HTMLParser):
    """Collects lines as (text, tags, aside, section, mark).

    ``sections`` and ``marks`` (elements that a class, id or role names as something else) are trees:
    each entry knows the entry around it, which comes earlier, and lines know their innermost ones.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool, int, int]] = []
        self.sections: list[tuple[str, int]] = [("html", 0)]
        self.marks: list[tuple[bool, int]] = [(False, 0)]  # whether it marks comments
        self.articles: list[int] = []  # the mark around each article
        self._open: list[tuple[str, bool, bool, int, int]] = []  # name, aside, silent, section and mark around it
        self._places: dict[str, list[int]] = {}  # where elements of a name are among the open ones
        self._text: list[str] = []
        self._tags = self._aside = self._silent = self._section = self._mark = 0

    def flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._aside > 0, self._section, self._mark))
            self._tags = 0
        self._text = []

    def _last(self, *names: str) -> int:
        """The place of the innermost open element with one of these names, or -1."""
        return max((self._places[n][-1] for n in names if self._places.get(n)), default=-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append("\n")
        if tag in _BLOCKS:
            self.flush()
            self._close("head", "p")  # both end where a block begins
        if tag in _ENDS:
            same, around = _ENDS[tag]
            if self._last(*same) > self._last(*around):
                self._close(*same)
        if tag in _VOID or not (tag in _BLOCKS or tag in _SILENT or tag in _ASIDE):
            return
        aside, silent = tag in _ASIDE or tag == "header" and self._last("article") < 0, tag in _SILENT
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, aside, silent, self._section, self._mark))
        self._aside += aside
        self._silent += silent
        if tag in _SECTIONS:
            self.sections.append((tag, self._section))
            self._section = len(self.sections) - 1
        if tag in ("main", "article"):
            self.articles.append(self._mark)
        words = set() if tag in ("html", "body", "main", "article") else self._marking_words(tag, dict(attrs))
        if words:
            self.marks.append((not words.isdisjoint(_COMMENT_WORDS), self._mark))
            self._mark = len(self.marks) - 1

    def _marking_words(self, tag: str, attrs: dict[str, str | None]) -> set[str]:
        """The words by which an element is named as something else than main text."""
        found = {tag} if tag == "form" or attrs.get("role") in _ASIDE_ROLES else set()
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = {w.lower() for w in _WORD.findall(name)}
            if "header" in words and (self._last("article") >= 0 or not words <= _PAGE_HEADER):
                continue
            if words <= _ASIDE_WORDS | _PLAIN_WORDS:
                found |= words & _ASIDE_WORDS
        return found

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCKS:
            self.flush()
        self._close(tag)

    def _close(self, *names: str) -> None:
        """End the innermost open element with one of these names, and all inside it."""
        at = self._last(*names)
        if at < 0:
            return
        self.flush()
        while len(self._open) > at:
            name, aside, silent, self._section, self._mark = self._open.pop()
            self._places[name].pop()
            self._aside -= aside
            self._silent -= silent

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)


def _held(parents: list[int], own: list[int]) -> list[int]:
    """How much each entry of a tree holds together with all inside it."""
    total = list(own)
    for i in range(len(parents) - 1, 0, -1):
        total[parents[i]] += total[i]
    return total


def _lines(html: str | None) -> tuple[list[tuple[str, int, bool, int]], list[tuple[str, int]]]:
    """Lines as (text, tags, aside, section) and the sections of a page, after weighing the marks."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    own, articles = [0] * len(parser.marks), [0] * len(parser.marks)
    for text, _, aside, _, mark in parser.lines:
        own[mark] += 0 if aside else len(text)
    for mark in parser.articles:
        articles[mark] += 1
    parents = [around for _, around in parser.marks]
    held, articles = _held(parents, own), _held(parents, articles)
    counts = [False]
    for size, inside, (comments, around) in list(zip(held, articles, parser.marks))[1:]:
        counts.append(counts[around] or comments or size < _MOST * held[0] or inside < articles[0])
    return [(text, tags, aside or counts[mark], section) for text, tags, aside, section, mark in parser.lines], parser.sections


def _content_lines(ratio: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster of high text-to-tag ratios after smoothing."""
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * _SIGMA**2))
    smooth = np.convolve(ratio, weights, mode="full")[3 : 3 + len(ratio)]
    smooth = smooth / np.convolve(np.ones(len(ratio)), weights, mode="full")[3 : 3 + len(ratio)]
    return smooth >= min(smooth.std(), smooth.max())


def extract_text(html: str | None) -> str:
    """The main text of a page, one block per line; empty if there is none."""
    lines, sections = _lines(html)
    own = [i for i, line in enumerate(lines) if not line[2]]
    if not own:
        return ""
    ratio = np.array([0.0 if aside else len(text) / (tags + 1) for text, tags, aside, _ in lines])
    content = _content_lines(ratio)
    sizes = [0] * len(sections)
    for i in own:
        sizes[lines[i][3]] += len(lines[i][0]) if content[i] else 0
    around = [parent for _, parent in sections]
    held = _held(around, sizes)
    # The article or main around nearly all content text, or else the innermost section with all of it.
    root = max(i for i, n in enumerate(held) if n >= 0.9 * held[0])
    while root and sections[root][0] not in ("article", "main"):
        root = around[root]
    root = root or max(i for i, n in enumerate(held) if n == held[0])
    inside = [root == 0]
    for i in range(1, len(sections)):
        inside.append(i == root or inside[around[i]])
    return "\n".join(lines[i][0] for i in own if inside[lines[i][3]])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of ``html``.

    A null page has an empty text, as has one without main text. Repeated rows stay repeated, no rows
    give no rows, and broken markup is read as a browser would: open elements end where they must.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def extract(batches):
        for batch in batches:
            texts = [extract_text(html) for html in batch["html"].to_pylist()]
            columns = [batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"]
            )

    bound_text_batches(pages.sparkSession)
    source = pages.select(*kept, F.col("html").cast("string").alias("html"))
    fields = pages.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return source.mapInArrow(extract, fields)


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
