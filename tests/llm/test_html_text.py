"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from bizlens.llm import html_text

TREE = html_text.grow_tree(*html_text.labelled_blocks())

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a> Site</header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav><!-- <p>old</p> -->
<div id="cookie-notice">We use cookies to make this site work for you.</div><div class="ad">Buy now, it has never been cheaper than today.</div>
<article><header><h1>Fish &amp; chips</h1></header><p>First <b>para</b>graph<br>with a&nbsp;break &#8212; here.<p>Second.
<aside>Read also this other story</aside><form><label>Mail</label><input><button>Go</button></form><ul><li>item</ul></article>
<section id="comments"><p>What a wonderful article, I have read it twice and told all my friends.</p></section>
<div class="sidebar">Weather today: rain in the morning and sun later on.</div><footer>&copy; Example</footer></body></html>"""


def test_article_without_its_surroundings():
    assert html_text.main_text(TREE, PAGE) == "Fish & chips\n\nFirst paragraph with a break — here.\n\nSecond.\n\nitem"


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("no markup at all", "no markup at all"), ("<p>cut off <b>here</p", "cut off here"), ("<!-- open", ""),
    ("<article><p>a</p><p></p><p> b\n c </p></article>", "a\n\nb c"), ("<nav>menu</nav>", ""), ("<article>1 < 2 &amp;amp; 3</article>", "1 < 2 &amp; 3"),
])
def test_odd_pages(page, text):
    assert html_text.main_text(TREE, page) == text


TEXT = "<h1>News of the day</h1><p>" + "Some words of the article. " * 9 + "</p><p>" + "More of them follow here. " * 7 + "</p>"
MENU = "<nav><a href=x>Home</a> <a href=y>News</a></nav>"
FOOTER = "<footer>Copyright 2020 by all of us</footer>"
SIDE = "<div class='side-bar sidebar'><h3>Other</h3><p>Text at the side that is long enough to look like an article, really.</p></div>"
COMMENTS = "<section class='comments'><h3>Comments</h3>" + "<article class='comment-body'><p>This is wrong and very long, said a reader of it today.</p></article>" * 15 + "</section>"


@pytest.mark.parametrize("page", [
    f"{MENU}{TEXT}{FOOTER}",
    f"{MENU}<main class='has-sidebar'>{TEXT}</main>{SIDE}{FOOTER}",
    f"{MENU}<div class='layout with-sidebar'><article>{TEXT}</article>{SIDE}</div>{FOOTER}",
    f"{MENU}<article class='post has-comments'>{TEXT}</article>{COMMENTS}{FOOTER}",
    f"<article class='post tag-search category-links'>{TEXT}</article>",
    f"<form action=x>{MENU}{TEXT}{SIDE}{FOOTER}</form>",
    f"<form action=x>{MENU}<main>{TEXT}</main></form>",
    f"<div class='links'>{MENU}<div>{TEXT}</div></div>",
    f"<div id='widgets'><main>{TEXT}</main></div>",
    f"{MENU}<div>{TEXT}</div>{COMMENTS}{FOOTER}",
    f"{MENU}<div>{TEXT}</div><form><h2>Sign up</h2><p>Get all our news by mail every day, for free.</p><input></form>",
    f"{MENU}<article>{TEXT}</article><aside class='related'><article><h2>Teaser</h2><p>Read this story about nothing at all.</p></article></aside>",
    f"<div class='site-header'>Our site</div>{MENU}<div class='entry-content'>{TEXT}</div><div class='site-footer'>Imprint</div>",
    f"<div class='no-sidebar'><div class='post-body'>{TEXT}</div></div>",
    f"<div role='banner'>Daily</div><div role='main'>{TEXT}</div><div role='contentinfo'>About us</div>",
    f"<table><tr><td>{MENU}</td><td>{TEXT}</td></tr></table>",
    f"<div id='cookie-notice'>We use cookies to make this site work.</div><section>{TEXT}</section>",
    f"<ul class='menu'><li><a>One</a><li><a>Two</a></ul>{TEXT}<ul class='tags'><li><a>red</a></ul>",
    f"{MENU}<article><header>{TEXT[:24]}</header>{TEXT[24:]}<div class='share-buttons share'>Send to a friend</div></article>",
    f"<body class='page search'>{TEXT}</body>",
])
def test_layouts(page):
    assert html_text.main_text(TREE, page) == html_text.main_text(TREE, f"<article>{TEXT}</article>")


@pytest.mark.parametrize(("page", "text"), [
    (f"{MENU}{FOOTER}{SIDE}", ""), (COMMENTS, ""), (f"<form>{MENU}<p>{'Words of the only paragraph. ' * 9}</p></form>", ("Words of the only paragraph. " * 9).strip()),
    ("<h1>Big</h1><p>One two three four.</p><p><a>Link alone</a></p>", "Big\n\nOne two three four."),
])
def test_pages_with_little_text(page, text):
    assert html_text.main_text(TREE, page) == text


def test_labelled_blocks_are_learned():
    rows, labels = html_text.labelled_blocks()
    assert (html_text.apply_tree(TREE, rows) == labels).all()


def test_column(spark):
    long = "<article>" + "<p>some words</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, long)], "page_id long, html string")
    found = {r.page_id: r.text for r in pages.select("page_id", html_text.extractor()("html").alias("text")).collect()}
    assert found[1].startswith("Fish") and found[2] == "" and found[3].count("some words") == 20_000
    assert pages.limit(0).select(html_text.extractor()("html")).count() == 0
