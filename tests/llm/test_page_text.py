"""Pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from shopstream.llm import page_text

LONG = "Shoppers came early and stayed late, and the queue at the door grew by the hour. " * 4


def test_article_without_page_furniture():
    html = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><h2>Site name</h2></header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
    <article><h1>Title &amp; more</h1><p><b>{LONG}<br>second &eacute;<p>Short.</p><div class="ad">Buy now</div>
    <pre>a   b</pre></article><div id="comments"><p>{LONG}</p></div><aside>{LONG}</aside><form>Name</form><footer>&copy; us</footer>"""
    assert page_text.main_text(html) == "\n\n".join(["Title & more", LONG + "second é", "Short.", "a b"])


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="site has-sidebar"', 'div id="no-sidebar"',
                                     'div class="post comments-open"', 'form action="/"', 'td class="no-sidebar"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrapper_with_a_misleading_name_keeps_its_article(wrapper, inner):
    comments = "".join(f'<div class="comment"><p>{LONG}</p></div>' for _ in range(9))
    html = f"""<body><div class="site has-sidebar"><{wrapper}><{inner}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>Short.</p></{inner}>
    </{wrapper.split()[0]}><div class="sidebar"><p>{LONG}</p></div><div id="comments">{comments}</div></div></body>"""
    assert page_text.main_text(html) == "\n\n".join(["Title", LONG.strip(), LONG.strip(), "Short."])


def test_long_comments_do_not_replace_a_short_article():
    article = f"<h1>Title</h1><p>{LONG}</p>"
    many = "".join(f'<li class="comment"><p>{LONG}</p></li>' for _ in range(20))
    for html in (f'<article>{article}</article><div id="comments"><p>{LONG * 20}</p></div>',
                 f'<div class="text">{article}</div><div id="comments"><ol>{many}</ol></div>'):
        assert page_text.main_text(f"<body>{html}</body>") == f"Title\n\n{LONG.strip()}"


def test_odd_pages():
    assert page_text.main_text("") == ""
    assert page_text.main_text("<nav>menu</nav>") == ""
    assert page_text.main_text("no markup &amp") == "no markup &"
    assert page_text.main_text(f"<body><article><p>{LONG}</p><p>cut he") == LONG.strip() + "\n\ncut he"
    assert page_text.main_text("<p>" + "word " * 200_000).count("word") == 200_000


def test_null_repeated_and_no_pages(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (None, "u", "<p>one</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(str, (r.text for r in page_text.extract_text(pages).collect()))) == ["", "", "one"]
    assert page_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["<div>", '<div class="comment">', '<div class="comment"><b id="share">'])
def test_deeply_nested_elements_cost_no_more_than_others(tag):
    started = time.process_time()
    assert page_text.main_text(tag * 50_000 + LONG + "</i></section>" * 50_000) == LONG.strip()
    assert time.process_time() - started < 30
