"""Main text of made-up pages: marked and unmarked parts, broken markup, odd rows."""

import pytest

from tradeflow.llm import page_text

LONG = "The council met on Tuesday to discuss the new bridge and decided to ask two more engineers for their opinion before the summer ends."


@pytest.fixture(scope="module")
def tree(spark):
    return page_text.train_tree(spark)


MARKED = f"""<!DOCTYPE html><html><head><title>Site</title><style>p > a {{}}</style><script>document.write("<p>no</p>")</script></head>
<body class="has-sidebar"><header><a href="/">Site</a><p>All the news</p></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">World</a></ul></nav>
<div class="cookie-notice">{LONG} We use cookies.</div><!-- <article><p>old</p></article> -->
<article class=story><header class="entry-header"><h1>New  bridge &amp; road</h1></header>
<p>Short.<p>{LONG}<br>Next&nbsp;line, <a href="x>y">with a link</a> and a <b>bo</b>ld word.</p>
<div class="ad-banner">Buy a boat</div><ul><li>one<li>two</ul><form><label>Mail</label><button>Send</button></form><p>5 &lt; 6 &#8212; a < b</p></article>
<section id="comments"><article><p>{LONG} says a reader.</p></article></section>
<aside><p>{LONG} More stories.</p></aside><footer>&copy; 2020 Site</footer></body></html>"""


def test_marked_parts(tree):
    assert page_text.main_text(MARKED, tree).split("\n\n") == [
        "New bridge & road", "Short.", f"{LONG} Next line, with a link and a bold word.", "one", "two", "5 < 6 — a < b"]


def test_unmarked_parts(tree):
    menu = "".join(f"<div><a href='/{w}'>{w}</a></div>" for w in ("Home", "News", "Sport", "Contact"))
    page = f"<html><body>{menu}<h1>New bridge planned for the river</h1><div>{LONG}</div><div>{LONG} {LONG}</div><div>{LONG}</div>{menu}</body></html>"
    assert page_text.main_text(page, tree).split("\n\n") == ["New bridge planned for the river", LONG, f"{LONG} {LONG}", LONG]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), (" \n ", ""), ("plain words", "plain words"), ("<article><p>One", "One"), ("<article>cut off <b", "cut off"),
    ("<article><p>a</p><!-- open", "a"), ("<article>x<script>open", "x"), ("<article></p></div></b>a</article>", "a"), ("<article><p><a>a b</a><p>c</article>", "a b\n\nc"),
    ('<article><p title="open>a</p><p>b</p></article>', "a\n\nb"), ("<article><p>" + "w " * 200_000, " ".join(["w"] * 200_000)),
    ("<article>" + "<div>" * 50_000 + "deep", "deep"), ("<a " * 100_000 + "<!" + '<b "' * 50_000, None)])
def test_odd_pages(tree, page, text):
    made = page_text.main_text(page, tree)
    assert text is None or made == text


def test_extraction_keeps_every_row(spark):
    rows = [(1, "u", MARKED, 0), (2, None, None, 0), (3, "u", "", 0), (3, "u", "", 0), (None, "v", "<article>\U0001F600 é</article>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    made = {(r.page_id, r.url, r.n_chars) for r in page_text.extract(pages, ["page_id", "url"]).collect()}
    assert len(made) == 4 and {(2, None, 0), (3, "u", 0), (None, "v", 3)} < made
    assert page_text.extract(pages.limit(0), ["page_id"]).count() == 0
