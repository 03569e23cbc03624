import pytest

from ledgerlens.llm.main_text import extract_main_text, main_text

# Invented page parts, made up for the tests.
LONG = "A paragraph of the story, with commas, and enough words to count for something."
MENU = '<ul><li><a href="/a">Home page</a></li><li><a href="/b">All news</a></li><li><a href="/c">Contact us</a></li></ul>'


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("just text &amp; more", "just text & more"),
    (f"<nav>{MENU}</nav><footer>&copy; someone</footer>", ""),
    # Marked articles: every part of them stays, however short, and nothing beside them.
    (f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Short.<p>Two<br>lines</article><div>{LONG}</div>", "Title\nShort.\nTwo lines"),
    (f"<article><p>Story</p><section class='post-comments'><article class=comment>{LONG}</article></section></article>", "Story"),
    (f"<form id=page><div id='cookieNotice'>{LONG}</div><main><p>Story</p><aside>{LONG}</aside></main></form>", "Story"),
    # Pages without such marks: the best container and what belongs to it.
    (f"<div id=top>{MENU}</div><div class='layout with-sidebar'><div><h1>Title</h1></div><div><p>{LONG}<p>{LONG}<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></div>"
     f"<div class=sidebar>{LONG}</div></div><div class=ad>{LONG}{LONG}</div>", f"Title\n{LONG}\n{LONG}\none\ntwo\na b\nc"),
    (f"<body>{MENU}<h1>Title</h1><p>Hello.</p><p>World, yes.</p></body>", "Title\nHello.\nWorld, yes."),
    # Scripts, comments, hidden parts and broken markup.
    ("<script>var t='</p><p>no';</script><!-- <p>no --><p hidden>no<p style='display: none'>no</p><p><b>yes<p>&eacute;&nbsp;\n é <img src=x>end &am", "yes\né é end &am"),
    ("<p>whole<p>cut <a href='/x", "whole\ncut"),
    ("<article><pre>a\n   b</pre><p> \n </p></article>", "a b"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_long_and_deep_pages():
    assert main_text("<div>" * 50_000 + "x") == "x"
    assert main_text("<a " * 100_000) == ""
    assert main_text("<article>" + f"<p>{LONG}" * 20_000).count("\n") == 19_999


def test_rows(spark):
    rows = [(1, "u", None, "mine", 5), (2, None, "<p>é x</p>", "mine", 5), (2, None, "<p>é x</p>", "mine", 5), (None, "u", " ", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "u", "", 0), (2, None, "é x", 3), (2, None, "é x", 3), (None, "u", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
