"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes a line.  Lines of known
page furniture (menus, adverts, forms, comments and the like) and link text
count as empty.  The text length summed over a sliding window of lines then
surges where the article begins and dives to nothing where it ends; the text
between those points is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import read_text_table

# Elements whose text never shows, or is no text of the page.
HIDDEN = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea",
          "select", "button", "title", "canvas", "math", "audio", "video")
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu"}
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"br", "hr", "img", "input", "link", "meta", "wbr", "source", "track", "area", "base", "col", "embed"}
# Elements whose end tag may be left out: the start of a like one ends them, unless
# an element that can hold another list or table lies between.
LISTS, CELLS = {"ul", "ol", "menu", "dl"}, {"td", "th", "caption"}
PARTS = ({"li"}, LISTS | CELLS), ({"dt", "dd"}, LISTS | CELLS), (CELLS, {"tr", "table"}), (
    {"tr"}, {"table"}), ({"thead", "tbody", "tfoot"}, {"table"})
ENDS = {tag: (alike, within) for alike, within in PARTS for tag in alike}
# Class, id and role words that mark page furniture.
FURNITURE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|"
    r"gdpr|notice|newsletter|subscribe|signup|popup|modal|overlay|sidebar|side-bar|menu|navbar|nav|navigation|"
    r"breadcrumbs?|pagination|pager|footer|masthead|site-header|page-header|topbar|toolbar|share|sharing|social|"
    r"related|recommended|comments?|commentlist|disqus|respond|replies|complementary|contentinfo|search|login)"
    r"(?![a-z])")
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(?P<hidden>" + "|".join(HIDDEN) + r")\b[^>]*(?<!/)>.*?(?:</(?P=hidden)\s*>|$)"
                    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>",
                    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

WINDOW = 3
# Summed length at which a window of lines surges, on pages without an article
# element.  If no window gets there, the longest one makes the surge.
SURGE = 80


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or tag in ("body", "html") or "=" not in attributes:
        return False
    names = ["".join(n).lower().replace("_", "-") for n in NAMES.findall(attributes)]
    return any(FURNITURE_NAMES.search(n) or "header" in n.split() and not in_article for n in names)


def leave(stack: list[tuple[str, bool, bool]], tags: set[str], within: set[str]) -> None:
    """Close the innermost open element of ``tags``, unless one of ``within`` is further in."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in tags:
            del stack[i:]
        elif stack[i][0] not in within:
            continue
        return


def text_lines(page: str) -> Iterator[tuple[str, int, bool]]:
    """(text, length without link text, whether inside an article) of each block."""
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, furniture, in article
    parts: list[str] = []
    linked, at, in_link = 0, 0, False

    def flush() -> Iterator[tuple[str, int, bool]]:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            yield line, max(0, len(line) - linked), stack[-1][2]

    for m in MARKUP.finditer(page):
        if not stack[-1][1]:
            parts.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at, tag = m.end(), (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        if tag == "br":
            parts.append(" ")
        if not tag or tag in EMPTY or tag in INLINE and (m["end"] or "=" not in m["rest"]) and tag != "span":
            if tag == "hr":
                yield from flush()
                parts, linked = [], 0
            continue
        if tag in HIDDEN:
            continue  # closed in itself, or the end of one that is
        if tag not in INLINE:
            yield from flush()
            parts, linked, in_link = [], 0, False
        if m["end"]:
            leave(stack, {tag}, ENDS[tag][1] if tag in ENDS else set() if tag == "table" else CELLS)
        elif tag not in INLINE or tag == "span":
            if tag != "span" and next(open_tag for open_tag, _, _ in reversed(stack) if open_tag != "span") == "p":
                leave(stack, {"p"}, set())
            if tag in ENDS:
                leave(stack, *ENDS[tag])
            _, skipped, in_article = stack[-1]
            stack.append((tag, skipped or is_furniture(tag, m["rest"], in_article),
                          in_article or tag in ARTICLE))
    if not stack[-1][1]:
        parts.append(page[at:])
    yield from flush()


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty for a page without any."""
    lines = list(text_lines(page or ""))
    if any(inside for _, _, inside in lines):
        # The page marks its article, so any text there is a surge.
        lines, surge = [(text, len(text)) for text, _, inside in lines if inside], 1
    else:
        lines, surge = [(text, length) for text, length, _ in lines], SURGE
    lengths = [length for _, length in lines]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lines))]
    surge = min(surge, max(sums, default=0))
    kept, i = [], 0
    while i < len(lines):
        if sums[i] < surge or not lengths[i]:
            i += 1
            continue
        dive = i
        while dive < len(lines) and sums[dive]:
            dive += 1
        kept += [text for text, _ in lines[i:dive]]
        i = dive
    return "\n".join(kept)


def page_text(page: Column) -> Column:
    """The main text of a column of whole html pages; empty for null."""
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text)

    return extract(page)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_text_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
