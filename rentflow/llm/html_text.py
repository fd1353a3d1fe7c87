"""Main text of web pages, found by what their tag paths hold.

A page's text is read as blocks (paragraphs, headings, list items, ...), each
with its path of tags from the root. Blocks with one path play one role in a
page, so text length and punctuation are added up per path: prose has long
blocks with much punctuation, menus and notices have short ones with little. The
two ratios are fused, smoothed over neighbouring blocks, and paths above the
spread of all values are taken as content. The element that holds the content is
the article; it is returned whole, but for parts that their tag or class names
as something else.
"""

from __future__ import annotations

import html
import re
from statistics import pstdev

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import once, small_batches
from rentflow.sources.tables import scan_table

#: Comments, elements whose content is no text of the page (unclosed ones reach to the end), and other tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|iframe|svg|select|object|canvas|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Marks that end or divide sentences.
PUNCTUATION = re.compile(r"[.,;:!?¿¡…،؛؟।。，、；：？！]")

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that an opening tag ends, as their closing tags may be left out.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
            "tbody": ("td", "th", "tr", "thead", "tbody"), "tfoot": ("td", "th", "tr", "thead", "tbody"), "body": ("head",)}
#: Elements that hold no part of an article.
ASIDE = frozenset("head nav footer aside form fieldset dialog menu".split())
#: Elements that may hold a site's name as a heading, but no article's.
NEVER_AROUND = ASIDE - {"form", "fieldset"} | {"header"}
#: Words in classes, ids and roles that name a part of a page beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "promoted recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


class Element:
    """An open or closed element: its place in the tree, its tag path, and the text in it."""

    __slots__ = ("above", "beside", "chars", "content", "holds_article", "path", "tag")

    def __init__(self, tag: str, above: Element | None, names: list[str]):
        self.tag, self.above = tag, above
        self.path = f"{above.path if above else ''}>{tag}{''.join('.' + n for n in names)}"
        in_article = above is not None and above.tag in ("article", "main")
        self.beside = tag in ASIDE or (tag == "header" and not in_article) or (tag not in ("html", "body", "article", "main") and not BESIDE.isdisjoint(names))
        self.chars = self.content = 0
        self.holds_article = False

    def line(self) -> list[Element]:
        """This element and all around it, from the inside out."""
        found, now = [], self
        while now is not None:
            found.append(now)
            now = now.above
        return found


class Block:
    __slots__ = ("element", "linked", "text")

    def __init__(self, element: Element, text: str, linked: int):
        self.element, self.text, self.linked = element, text, linked


def read_blocks(page: str) -> list[Block]:
    """The page's text blocks in order: references decoded, white space as single spaces, empty ones left out."""
    now = Element("", None, [])
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(now, text, linked))
        parts.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        if not found[3]:
            continue
        tag, closing = found[3].lower(), bool(found[2])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            if closing:
                inner = now
                while inner.above is not None and inner.tag != tag:
                    inner = inner.above
                now = inner.above or now  # a closing tag without its opening one changes nothing
                continue
            while now.above is not None and (now.tag == "p" or now.tag in ENDED_BY.get(tag, ())):
                now = now.above
            if tag == "hr":
                continue
            names = [word.lower() for values in NAMED.findall(found[4]) for word in CLASS_WORD.findall("".join(values))] if found[4] else []
            now = Element(tag, now, names)
            if tag in ("article", "main", "h1"):
                for element in now.line()[1:]:
                    element.holds_article |= tag != "h1" or element.tag not in NEVER_AROUND
    parts.append(page[at:])
    end_block()
    return blocks


def content_paths(blocks: list[Block]) -> set[str]:
    """Tag paths whose blocks read like prose."""
    totals: dict[str, list[int]] = {}
    for block in blocks:
        total = totals.setdefault(block.element.path, [0, 0, 0])
        total[0] += 1
        total[1] += max(len(block.text) - block.linked, 0)
        total[2] += len(PUNCTUATION.findall(block.text))
    fused = [chars / n * (1 + marks / n) for n, chars, marks in (totals[block.element.path] for block in blocks)]
    smooth = [(before + 2 * value + after) / 4 for before, value, after in zip([fused[0], *fused], fused, [*fused[1:], fused[-1]], strict=False)]
    sums: dict[str, float] = dict.fromkeys(totals, 0)
    for block, value in zip(blocks, smooth, strict=True):
        sums[block.element.path] += value
    spread = pstdev(smooth)
    return {path for path, value in sums.items() if value / totals[path][0] >= spread}


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by two line breaks; empty if there is none."""
    blocks = read_blocks(page or "")
    blocks = [b for b in blocks if not any(e.beside and not (e.holds_article and e.tag != "head") for e in b.element.line())]
    if not blocks:
        return ""
    content = content_paths(blocks)
    total = 0
    for block in blocks:
        if block.element.path in content:
            total += len(block.text)
            for element in block.element.line():
                element.content += len(block.text)
    # from the root down to the innermost element that still holds most of the content and more than one block
    inside: dict[int, int] = {}
    for block in blocks:
        for element in block.element.line():
            inside[id(element)] = inside.get(id(element), 0) + 1
    largest = max((b for b in blocks if b.element.path in content), key=lambda b: len(b.text)).element.line()
    marked = [e for e in largest if e.tag in ("article", "main")]
    held = [e for e in largest if 10 * e.content >= 8 * total and e.tag not in ("p", "li", "td", "blockquote", "pre") and inside[id(e)] > 1]
    article = marked[0] if marked else held[0] if held else largest[-1]
    chosen, title = [], None
    for block in blocks:
        if any(e is article for e in block.element.line()):
            if block.element.path in content or 2 * block.linked <= len(block.text) or block.element.tag != "li":
                chosen.append(block.text)
        elif not chosen and block.element.tag == "h1":
            title = block.text
    return "\n\n".join(([title] if title and not marked else []) + chosen)


def extract(text: Column) -> Column:
    @once("string")
    def read(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return read(text)


def extracted(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` (html, ...) with their main text in place of html.

    Null and empty pages, and those without an article, have an empty text.
    Repeated rows are treated like any other row; an empty table gives an empty one.
    """
    small_batches(pages.sparkSession)
    return pages.select(*[c for c in pages.columns if c not in ("html", "text")], extract(F.col("html").cast("string")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, text and its length in characters of every web page."""
    return extracted(scan_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
