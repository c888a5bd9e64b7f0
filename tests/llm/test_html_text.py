"""Main text of pages with and without a marked article.  All pages here are made up for the tests."""

import html
import random

import pytest

from tillroll.llm.html_text import main_text, page_texts

LONG = "This paragraph says at some length what the page is about. " * 8
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6)) + "</ul>"


@pytest.mark.parametrize("page, lines", [
    ("<div><h1>Closed today</h1><p>The library is closed on Monday.</p></div>", ["Closed today", "The library is closed on Monday."]),
    ("<div>" + "".join(f"<p>Short line {i}</p>" for i in range(10)) + "</div>", [f"Short line {i}" for i in range(10)]),
    ('<div class="content-sidebar-wrap"><main><p>Text</p></main><div class="sidebar">Other</div></div>', ["Text"]),
    ('<div class="has-sidebar"><article><p>Text</p></article></div>', ["Text"]),
    (f"<article><h2>Our new story</h2><p>Read it</p></article><div><p>{LONG}</p></div>", [LONG.strip()]),
    (f"<h1>Title</h1><p>By a writer</p><p>Monday</p><p>{LONG}</p>", ["Title", "By a writer", "Monday", LONG.strip()]),
    (f"<div>A title</div><p>By a writer</p><p>Monday</p><p>Page 1</p><p>{LONG}</p>",
     ["A title", "By a writer", "Monday", "Page 1", LONG.strip()]),
    ('<article><p>One</p><span class="advert"><p>Buy now</p><p>Or later</p></span><p>Two</p></article>', ["One", "Two"]),
    (f'<div class="sidebar"><article>Recommended</article></div><div><p>{LONG}</p></div>', [LONG.strip()]),
    (f"{MENU}<h1>Title</h1><p>{LONG}</p>{MENU}<div>Imprint</div>", ["Title", LONG.strip()]),
    (MENU, []),
])
def test_pages(page, lines):
    assert main_text(page).split("\n\n") == (lines or [""])


@pytest.mark.parametrize("marked", [True, False])
def test_random_articles_come_back_whole(marked):
    draw = random.Random(7)
    letters = "abc déß &<>\"' 語"
    for _ in range(300):
        lines = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 60))).split()) for _ in range(draw.randint(1, 12))]
        lines = [line for line in lines if line] or ["a"]
        body = "".join(f"<{t}>\n {html.escape(line)}</{t}>" for line in lines for t in [draw.choice(["p", "div", "h2", "li"])])
        around = [MENU, '<div class="ad">Buy now</div>', "<footer>Imprint</footer>", '<form><label>Name</label></form>', "<script>1 < 2</script>"]
        tag = "article" if marked else "div"
        page = f"<html><body>{draw.choice(around)}<{tag}>{body}</{tag}>{draw.choice(around)}</body></html>"
        assert main_text(page) == "\n\n".join(lines), page


def test_every_row_gives_one(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, None, None, "x"), (2, "u", "", None), (3, "u", "<p>A &amp; b", None), (3, "u", "<p>A &amp; b", None)]
    found = page_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [(1, "", 0), (2, "", 0), (3, "A & b", 5), (3, "A & b", 5)]
    assert page_texts(spark.createDataFrame([], schema)).count() == 0
