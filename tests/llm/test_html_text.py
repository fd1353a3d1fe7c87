"""Main text of pages in several layouts. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from rentflow.llm.html_text import extracted, main_text

PROSE = "This is a longer sentence, with a comma, and an end. Another one follows; it is good."

PAGES = {
    "columns without names": (
        f"<html><body><div id=top><a href=/>Home</a> <a>News</a></div><div class=wrap><div><ul><li><a>One</a><li><a>Two</a></ul></div>"
        f"<div class='col text'><h1>Title &amp; more</h1><p>{PROSE}<p>Short.<h2>Part</h2><ul><li>item one<li>item  two</ul><p>{PROSE}</div></div>"
        f"<div id=cookie-notice><p>We use cookies. {PROSE}</div><div class=comments><p>{PROSE}{PROSE}</div><div>© Site</div></body></html>",
        ["Title & more", PROSE, "Short.", "Part", "item one", "item two", PROSE]),
    "one form around all": (
        f"<body class=has-sidebar><form><div class='with-sidebar'><h1>T</h1><p>{PROSE}</p><p>{PROSE}</p></div><label>Name</label></form></body>",
        ["T", PROSE, PROSE]),
    "main part": (
        f"<header><h1>Site</h1><nav><a>x</a></nav></header><main><h1>Story</h1><form><p>{PROSE}</p></form><section><p>{PROSE}</p><p>Ok</p></section>"
        f"<aside>{PROSE}</aside><section id='comments'><p>{PROSE}{PROSE}</p></section></main><footer>{PROSE}</footer>",
        ["Story", PROSE, "Ok"]),
    "short article, long advert": (
        f"<head><title>t</title><script>var t='</p>';</script></head><div class=ad>{PROSE}</div><article><h1>A</h1><p><b>B.<br><p>C</article><footer>{PROSE}</footer>",
        ["A", "B.", "C"]),
    "heading before the story": (
        f"<div class=top-menu><a>m</a></div><h1>Outside</h1><div class=story><p>{PROSE}</p><p>{PROSE}</p></div><div class=foot>All rights reserved.</div>",
        ["Outside", PROSE, PROSE]),
    "no tags, an open comment": ("a &lt; b &nbsp; c < d <!-- open <p>x", ["a < b c < d"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    page, blocks = PAGES[name]
    assert main_text(page) == "\n\n".join(blocks)


def test_table_of_odd_pages(spark):
    long = "<article>" + f"<p>{PROSE}</p>" * 20_000 + "</article>"
    rows = [(1, None), (2, ""), (3, "<nav>only a menu</nav>"), (4, PROSE), (4, PROSE), (None, "</p></div>x"), (5, long), (6, "<p" * 1000), (7, "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'clash' AS text", "1 AS element")
    found = {r.page_id: r.text for r in extracted(pages).collect()}
    assert found[1] == found[2] == found[3] == ""
    assert (found[4], found[None], found[7]) == (PROSE, "x", "deep")
    assert found[5] == "\n\n".join([PROSE] * 20_000)
    assert extracted(pages).count() == len(rows)
    assert extracted(pages.limit(0)).count() == 0
