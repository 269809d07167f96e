"""Main text of made-up web pages."""

import pytest

from citypulse.llm.main_text import extract_text, read_page

ARTICLE = "Tom &amp; Ann&#39;s <b>b</b>ig\n day<p>Second &lt;line&gt;<br>goes on<p>Third"
FULL = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
<header class='site'><h1>The Daily</h1><form><input name=q>Search</form></header><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies</div><div id="top-ad-7">Buy now</div><script>var a = "</p><p>no";</script>
<main><article><header><h1>Title</h1></header><p>%s</p><aside>Read more</aside><footer>By me</footer></article></main>
<section id="comments"><article>First!</article></section><div class="sidebar">Links</div><footer>&copy; us</footer></body></html>"""


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    return [r.text for r in extract_text(pages.coalesce(1)).collect()]


def test_declared_parts_and_references(spark):
    assert texts(spark, [(1, "https://a.example/x", FULL % ARTICLE)]) == ["Title Tom & Ann's big day Second <line> goes on Third"]


def test_undeclared_parts_are_told_by_what_repeats(spark):
    """Nothing in these pages says what a part is for; two in three articles of the host are copies of one."""
    story = lambda i: "".join(f"<p>Story {i} part {j}</p>" for j in range(2 + i % 5))
    body = lambda i: f"<div class=b1><i>Start</i> About</div><div class=b2>{story(i if i % 3 == 0 else 1)}</div><div class=b3>All rights</div>"
    rows = [(i, f"http://h{i % 2}.example/{i}", f"<body>{body(i)}</body>") for i in range(60)]
    for i, text in enumerate(texts(spark, rows)):
        n = i if i % 3 == 0 else 1
        assert text == " ".join(f"Story {n} part {j}" for j in range(2 + n % 5))


def test_odd_pages(spark):
    long = "<article>" + "<div>" * 3000 + "deep" + "<p>word" * 20_000
    odd = [None, "", " \n", "plain text", "<article>cut off <b>he", "<article>a<!-- never closed", '<article>x</article><nav class="a', "<article>1 < 2 & 3</article></div></p>", long]
    got = texts(spark, [(i % 5, None if i % 2 else "not a url", h) for i, h in enumerate(odd)])
    assert got[:8] == ["", "", "", "plain text", "cut off he", "a", "x", "1 < 2 & 3"]
    assert got[8].count("word") == 20_000
    assert texts(spark, []) == []


@pytest.mark.parametrize("html", ['<p title="a > b">x', "<p title='\">'>x", '<P CLASS=a>x</P\n>', "<p a=\"'>\" b>x"])
def test_attributes(html):
    assert [b.text for b in read_page(html)] == ["x"]
