import json
import random
from functools import reduce

import pytest

from skytally.llm.html_text import align, extract_text, main_region, main_text, parse, wrapper_of

#: A made-up page with most kinds of furniture.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style></head><body>
<div class="cookie-notice">We use cookies</div><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
<{tag}><h1>Head {i} &lt;1&gt;</h1><p>First <b>bold</b>
 text {i}<p>Second&nbsp;one<br>goes on<script>var a = "</p>";</script><form>Mail <input></form>
<div class='ad'>Buy</div></{tag}><div id="comments"><p>Reader {i} says a lot of things about all this, more than the text</div>
<footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_without_furniture(spark, tag):
    odd = [(90, "http://h.test/a", None), (91, None, "plain &amp; simple"), (92, "http://h.test/b", ""), (93, "x", "<p>a<p>b"), (94, "http://h.test/c", "<p>unlike <i>the</i> others</p>")]
    pages = [(i, f"http://H.test/{i}", PAGE.format(i=i, tag=tag)) for i in range(12)] + odd
    found = extract_text(spark.createDataFrame([(*p, 1) for p in pages], "page_id int, url string, html string, text int").repartition(4))
    rows = {r.page_id: r for r in found.collect()}
    for i in range(12):
        assert rows[i].text == f"Head {i} <1>\nFirst bold text {i}\nSecond one goes on"
        assert rows[i].n_chars == len(rows[i].text)
    assert [rows[i].text for i in range(90, 95)] == ["", "plain & simple", "", "a\nb", "unlike the others"]


def test_a_page_alone_and_deep_nesting():
    assert main_text("<div>" * 300 + "deep" + "</div>" * 300, None) == "deep"


def test_ten_thousand_levels():
    inner = "<p>in</p>after<aside><div>Advert<div>more</div>end</div></aside>last"
    assert main_text("<div>a" * 10_000 + inner + "</div>b" * 10_000, None).split("\n") == ["a"] * 9_999 + ["a", "in", "after", "last"] + ["b"] * 10_000


@pytest.mark.parametrize("piece", ['<a href="x ', "<a href='x ", '<a b="c>', "<div class='\"' ", "<script ", "<!-", "</p", '<a "\'>', "<"])
@pytest.mark.parametrize("end", ["", ">", '">'])
def test_broken_tags_take_linear_time(piece, end):
    assert isinstance(main_text("Text <p>" + piece * (2_000_000 // len(piece)) + end, None), str)


def test_text_beside_the_largest_element_stays(spark):
    page = "<body><nav>Menu</nav><h1>Title {0}</h1><div><p>First {0}, much the longest of all</p><div><p>Second</p></div></div><p>Last {0}</p></body>"
    pages = spark.createDataFrame([(i, f"http://h.test/{i}", page.format(i)) for i in range(6)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        i: f"Title {i}\nFirst {i}, much the longest of all\nSecond\nLast {i}" for i in range(6)
    }


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div class="with-sidebar"><article><p>Text</article><div class="sidebar">Much longer than the text</div></div>', "Text"),
        ("<form><nav>Menu</nav><div><p>One text<p>Another</div><footer>End</footer></form>", "One text\nAnother"),
        ('<article><p>Text<section id="related-work"><h2 id="search-results">Head</h2>Work</section><div class="x ad">Buy</div></article>', "Text\nHead\nWork"),
        ('<div><p>The text of this page</div><aside><article>Teaser</article></aside>', "The text of this page"),
        ('<article>Post</article><div id="comments"><article>A comment longer than the post</article></div>', "Post"),
        ('<p>Short post</p><div class="comments"><p>A reader has a lot more to say about all this</div>', "Short post"),
        ('<article><p>Short</p><div class="ad">An advert that is far longer than the text</div></article>', "Short"),
        ("<p>Short</p><footer>A footer that is far longer than the text</footer>", "Short"),
        ('a < b <a title="x > y">link</a> <i', "a < b link <i"),
        ('<nav>A menu that is longer than the text</nav><p>Text', "Text"),
    ],
)
def test_furniture_does_not_take_the_text_along(page, text):
    assert main_text(page, None) == text


def test_a_wrapper_does_not_grow_with_the_pages():
    pick = random.Random(5)

    def page(i):
        parts = (f'<{t} id="part-{i}-{pick.random()}" class="tag-{i}">{"text " * 50}{i}</{t}>' for t in pick.choices(["h2", "p", "ul", "section"], k=20))
        return f"<body><article>{''.join(parts)}</article></body>"

    def wrapper(pages):
        return reduce(align, (wrapper_of(parse(page(i))) for i in range(pages)))

    assert len(json.dumps(wrapper(300))) < 1000
    assert main_region(wrapper(300)) == ["body", "article"]


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
