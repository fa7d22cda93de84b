"""Main text of small pages made up for the tests."""

from __future__ import annotations

import random
from functools import reduce

from tieout.llm.pages import align, embedded, extract, fold, read_page

SHOP = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li>One</li><li>Two</li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Big &amp; small</h1></header><p>First <b>bo</b>ld&nbsp; text<br>next<script>var t="</p>";</script></p>%s
<section id="comments"><article class="comment"><p>I disagree</p></article></section></article>
<aside>More</aside><form>Sign up <input name="a>b"></form><!-- <p>gone</p> --><footer>&copy; us</footer></body></html>"""


def test_article_without_everything_around_it(spark):
    rows = [(1, "http://shop.example/1", SHOP % "<p>Second"), (2, "http://shop.example/2", SHOP % "<p>A<p>B<p>1 < 2"), (3, "http://shop.example/3", SHOP % "")]
    rows += [(4, None, None), (5, "nonsense", ""), (6, "http://b.example", "plain\n text"), (7, "http://b.example", "<div class=menu>x</div><div>kept</div><div>too"), (6, "http://b.example", "<p")]
    found = extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = sorted((r["page_id"], r["text"]) for r in found)
    begin = "Big & small First bold text next"
    assert texts == [(1, f"{begin} Second"), (2, f"{begin} A B 1 < 2"), (3, begin), (4, ""), (5, ""), (6, ""), (6, "plain text"), (7, "kept too")]


def test_templates_mixed_on_one_host(spark):
    pages = [
        "<article><p>x</article>",
        "<div><p>Hi</div>",
        "<nav><div>Menu</div></nav><div>Long</div>",
        "<div class=content><div class=content>in</div>out</div><div>no</div>",
    ]
    rows = [(i, "http://mixed.example/", page) for i, page in enumerate(pages)]
    found = extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {0: "x", 1: "Hi", 2: "Long", 3: "in out"}


def test_names_that_only_mention_something_else(spark):
    pages = [
        '<div class="layout no-sidebar"><article>Text</article></div><div>around</div>',
        '<body class="with-header"><div class="with-header"><main>Text</main></div>',
        '<article class="post category-social">Text</article>',
        '<div class="sidebar-layout"><article>Text</article></div>',
        "<header>Site</header><div>Text<button>Click</button></div>",
        '<div>Text</div><section id="comments"><article class="comment">I disagree</article></section>',
    ]
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    found = extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["text"] for r in found} == {"Text"}


def test_text_that_recurs_in_a_slot_is_the_template(spark):
    page = '<div class="werbung">Jetzt kaufen</div><div class="x"><p>Artikel %s</p><p>%s</p></div>'
    rows = [(i, "http://de.example/", page % (i, "Schluss" if i == 3 else f"Ende {i}")) for i in range(4)]
    rows += [(i, "http://copy.example/", page % ("a", "b")) for i in range(10, 15)]
    found = extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[1] == "Artikel 1 Ende 1" and texts[3] == "Artikel 3 Schluss"
    assert {texts[i] for i in range(10, 15)} == {"Jetzt kaufen Artikel a b"}


def test_head_without_end_tag():
    page = "<html><head><meta charset=utf-8><title>no</title><style>p{}</style><script>1</script><body><p>Text</p></html>"
    assert read_page(page)[1] == read_page(page.replace("<body>", "</head><body>"))[1] == ["Text"]


def test_wrapper_fits_long_and_varied_pages():
    rng = random.Random(1)
    streams = [rng.choices("abcdefgh", k=size) for size in (500, 20, 450, 30, 3)]
    parts = [reduce(align, ([[t, False] for t in s] for s in own)) for own in (streams[:2], streams[2:])]
    wrapper = align(*parts)
    assert all(embedded([t for t, _ in wrapper], s) is not None for s in streams)
    for stream in streams:
        left = iter(stream)
        assert all(token in left for token, optional in wrapper if not optional)


def test_repeated_groups_fold():
    tokens = list("abcbcbcd")
    folded, places = fold(tokens)
    assert folded == list("abcd")
    assert [folded[p] for p in places] == tokens


def test_no_pages(spark):
    assert extract(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
