"""Main text of web pages by a maximum-scoring subsequence.

A page is read as a row of blocks: runs of text between tags that start a new
line. Elements that are not part of the text, such as scripts, forms, menus and
comments, are left out with all they hold, unless that is most of the page.
Each word of a block adds to its score and each tag takes away what it costs.
One linear scan then finds the contiguous run of blocks with the highest total.

What a tag costs is learned from pages that mark their main text themselves, by
an ``article`` or ``main`` element: a tag that comes more often per word outside
the marked parts than inside costs more. In a page with such marks, words
outside them have no part in a run, so each marked part is one.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = {"article", "main"}
# Elements that hold no article text.
DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "option", "dialog", "menu", "iframe", "object",
           "canvas", "audio", "video", "map", "datalist", "fieldset", "label", "input"}
# Elements around the text of a page, never around all of it.
FRAME = {"header", "nav", "footer", "aside"}
# Elements whose content is not markup.
RAW = "script|style|noscript|template|textarea|title|svg|xmp"
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that start and end a block.
BLOCK = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
         "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section",
         "summary", "table", "tbody", "tfoot", "thead", "tr", "ul", "caption"}
# Words in a class, role or id that mark an element as something other than the text.
MARKS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
         "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus",
         "footer", "gdpr", "login", "menu", "menubar", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
         "notification", "pagination", "popup", "promo", "promotion", "related", "replies", "reply", "search", "share",
         "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*+)>|([^<]+|<)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|\S+))?")
NAME_PART = re.compile(r"[a-z]+")
NOT_SHOWN = re.compile(r"\bdisplay\s*:\s*none\b")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements of a main part whose id can tell what they are for. Others have one as the target of links to the text.
GROUPS = {"div", "ul", "ol"}


def _left_out(name: str, attributes: str, in_main: bool) -> bool:
    if name in DROPPED or name == "header" and not in_main:
        return True
    if not attributes or name in MAIN and not in_main or name in ("html", "body"):
        return False
    # Of attributes with the same name, the first counts.
    own = {key: value.strip("\"'") for key, value in reversed(ATTRIBUTE.findall(attributes.lower()))}
    if (own.get("hidden", "until-found").strip() != "until-found" or own.get("aria-hidden", "").strip() == "true"
            or NOT_SHOWN.search(own.get("style", ""))):
        return True
    kinds = own.get("class", "")
    anchor = name in HEADINGS or in_main and (name not in GROUPS or "section" in kinds.split())
    told = f"{kinds} {own.get('role', '')} {'' if anchor else own.get('id', '')}"
    return not MARKS.isdisjoint(NAME_PART.findall(told))


@dataclass
class _Aside:
    """An element that looks like something other than the text."""

    name: str
    level: int
    parent: int | None
    words: int = 0
    holds_main: bool = False
    holds_heading: bool = False


class _Asides:
    """The elements of a page that look like something other than the text, and which of them are open.

    ``words`` counts the words outside all of them; ``main`` and ``heading`` say
    whether the page has a marked main part and a heading of its text.
    """

    def __init__(self) -> None:
        self.words, self.main, self.heading = 0, False, False
        self.all: list[_Aside] = []
        self.open: list[int] = []
        self.level: dict[str, int] = {}
        self.places: dict[str, list[int]] = {}

    def start(self, name: str, aside: bool) -> None:
        self.level[name] = self.level.get(name, 0) + 1
        if aside:
            self.places.setdefault(name, []).append(len(self.open))
            self.all.append(_Aside(name, self.level[name], self.open[-1] if self.open else None))
            self.open.append(len(self.all) - 1)

    def end(self, name: str) -> None:
        self.level[name] = max(0, self.level.get(name, 0) - 1)
        places = self.places.get(name)
        if places and self.all[self.open[places[-1]]].level > self.level[name]:
            # Elements within it that were never closed end with it.
            for number in self.open[places[-1]:][::-1]:
                self.places[self.all[number].name].pop()
                self.open.pop()

    def kept(self) -> list[bool]:
        """Which elements hold the text after all.

        A class such as "has-sidebar" or "menu-open" may stand on an element
        around the whole page, and a form may enclose it. Such an element holds
        most of the words and the first marked main part or, on a page without
        one, the first heading.
        """
        for aside in reversed(self.all):
            if aside.parent is not None:
                self.all[aside.parent].words += aside.words
        total = self.words + sum(a.words for a in self.all if a.parent is None)
        kept: list[bool] = []
        for aside in self.all:
            holds_text = aside.holds_main if self.main else aside.name not in FRAME and (aside.holds_heading or not self.heading)
            around = holds_text and 2 * aside.words > total
            kept.append(around and (aside.parent is None or kept[aside.parent]))
        return kept


def blocks(page: str) -> list[tuple[str, list[str], bool]]:
    """Blocks of a page in order: text, the tags that came with it, and whether it is in a marked main part."""
    found: list[tuple[str, list[str], bool, int | None]] = []
    text, tags, main, asides = [], [], 0, _Asides()

    def close() -> None:
        own = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if own:
            within = asides.open[-1] if asides.open else None
            counted = asides if within is None else asides.all[within]
            counted.words += own.count(" ") + 1
            found.append((own, tags.copy(), main > 0, within))
            tags.clear()

    for token in TOKEN.finditer(page):
        if token[5] is not None:
            text.append(token[5])
            continue
        if token[3] is None:
            continue
        name, ends = token[3].lower(), bool(token[2])
        aside = not ends and name not in VOID and _left_out(name, token[4], main > 0)
        if name in BLOCK or aside or ends and name in asides.places:
            close()
        elif name in ("br", "td", "th"):
            text.append(" ")
        if ends:
            main -= name in MAIN and main > 0
            asides.end(name)
            continue
        if name in BLOCK and asides.open and asides.all[asides.open[-1]].name == "p":
            asides.end("p")
        if name not in VOID:
            asides.start(name, aside)
        if name in MAIN:
            main += 1
            if not asides.main:
                asides.main = True
                for number in asides.open:
                    asides.all[number].holds_main = True
            continue
        if name in HEADINGS and not asides.heading and not any(asides.all[k].name in FRAME for k in asides.open):
            asides.heading = True
            for number in asides.open:
                asides.all[number].holds_heading = True
        tags.append(name)
    close()
    kept = asides.kept()
    return [(own, of_block, inside) for own, of_block, inside, within in found if within is None or kept[within]]


def best_run(parts: list[tuple[str, list[str], bool]], costs: dict[str, float]) -> list[str]:
    """Texts of the contiguous blocks with the highest score; of equal runs the first and longest.

    Each part that a page marks as main text is a run of its own, and all of them are kept.
    """
    if any(inside for _, _, inside in parts):
        return [text for text, _, inside in parts if inside]
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for k, (text, tags, _) in enumerate(parts):
        if total < 0:
            total, start = 0.0, k
        total += text.count(" ") + 1 - sum(costs.get(t, 0.0) for t in tags)
        if total >= best and total > 0:
            best, best_span = total, (start, k + 1)
    return [text for text, _, _ in parts[slice(*best_span)]]


def learn_tag_costs(pages: DataFrame, max_pages: int = 2000) -> dict[str, float]:
    """Cost of each tag in words, from about ``max_pages`` pages picked by a hash of their id.

    Only pages with a marked main part and words outside it count. Tags that
    none of them has cost nothing. Counts of tags reach the driver.
    """
    def count(batches):
        for batch in batches:
            seen: dict[tuple[str, bool], int] = {}
            for page in batch.column(0):
                parts = blocks(page.as_py())
                if len({inside for _, _, inside in parts}) == 2:
                    for text, tags, inside in parts:
                        seen["", inside] = seen.get(("", inside), 0) + text.count(" ") + 1
                        for tag in tags:
                            seen[tag, inside] = seen.get((tag, inside), 0) + 1
            yield pa.record_batch({"tag": pa.array([t for t, _ in seen], pa.string()),
                                   "inside": pa.array([i for _, i in seen], pa.bool_()),
                                   "n": pa.array(list(seen.values()), pa.int64())})

    share = min(1.0, max_pages / max(1, pages.count()))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(5), "page_id"), 11) / F.lit(float(1 << 53))
    rows = (pages.filter(F.col("html").isNotNull() & (draw < share)).select("html")
            .mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag")
            .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                 F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside")).collect())
    counts = {r["tag"]: (r["inside"], r["outside"]) for r in rows}
    words_in, words_out = counts.pop("", (0, 0))
    return {tag: 2 * max(0.0, log2((outside + 0.5) / (words_out + 1)) - log2((inside + 0.5) / (words_in + 1)))
            for tag, (inside, outside) in counts.items()} if words_out else {}


# Costs in words where no page marks its main part: links and list entries mostly belong to menus.
USUAL_COSTS = {"a": 4.0, "li": 3.0, "img": 2.0, "ul": 2.0, "td": 1.0}


def extract_main_text(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """page_id, url and main text of every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space and blocks are joined by line
    breaks; character references are decoded. Null and empty pages, and pages
    without text, have an empty text. Pages are read whole. Other columns are
    ignored; no rows give no rows.
    """
    costs = USUAL_COSTS | costs

    def extract(batches):
        for batch in batches:
            texts = ["\n".join(best_run(blocks(page.as_py() or ""), costs)) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pages.select("page_id", "url").schema]
    return pages.select("page_id", "url", "html").mapInArrow(extract, ", ".join([*fields, "text string"]))
