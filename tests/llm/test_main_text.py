"""Main text of pages made up for the tests."""

import pytest

from wharf.llm.main_text import extract, main_text

LONG = "This is a long paragraph of running text that goes on for a while, with clauses and more words than any menu has."
MENU = "<ul><li><a href=x>Home</a><li><a href=y>More</a></ul>"

PAGES = {
    "form around the page": (f"<form>{MENU}<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div></form>", ["Title", LONG, LONG]),
    "form inside an article": (f"<article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><form><label>Name</label><input><p>We send mail to you.</p></form></article>",
                               ["Title", LONG, LONG]),
    "ids made of heading words": (f"<article><h2 id=search>Search</h2><p>{LONG}</p><h2 id=comments>Comments</h2><p id=notice>Short.</p>"
                                  f"<div id=comments><p>{LONG}</p></div></article>", ["Search", LONG, "Comments", "Short."]),
    "short lead beside the main block": (f"{MENU}<div><h4>Title</h4><p>Short lead.</p><div><p>{LONG}</p><p>{LONG}</p></div></div>",
                                         ["Title", "Short lead.", LONG, LONG]),
    "sibling entries": (f"{MENU}<div>{LONG * 5}</div><div>Short.</div><div>{LONG}</div><div class=footer>(c)</div>", [LONG * 5, "Short.", LONG]),
    "menus around unnamed content": (f"<div><a>Home</a> <a>News</a></div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>(c) 2020</div>",
                                     [LONG, "Short.", LONG]),
    "several articles": (f"<article><p>{LONG}</p></article><div>Between.</div><article><p>{LONG}</p></article>", [LONG, LONG]),
}


@pytest.mark.parametrize("name", PAGES)
def test_content_regions(name):
    body, expected = PAGES[name]
    assert main_text(f"<html><head><title>no</title></head><body>{body}</body></html>").split("\n\n") == expected


def test_table_of_pages(spark):
    rows = [(1, "u", None, "t"), (1, "u", None, "t"), (None, None, "", "t"), (2, "v", f"<p>{LONG} &amp; &eacute;", "t"), (3, "w", "a < b", "t")]
    got = [tuple(r) for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()]
    assert got == [(1, "u", "", 0), (1, "u", "", 0), (None, None, "", 0), (2, "v", f"{LONG} & é", len(LONG) + 4), (3, "w", "a < b", 5)]
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
