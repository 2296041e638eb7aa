"""Main text of web pages, on pages and reader comments made up for the test."""

from __future__ import annotations

import random

from foilwatch.llm.main_text import common_subsequence, page_blocks, with_main_text

PAGES = "page_id long, url string, html string, text string, site string"


def _longest(a: list[int], b: list[int]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for k, y in enumerate(b):
            last, row[k + 1] = row[k + 1], last + 1 if x == y else max(row[k], row[k + 1])
    return row[-1]


def test_common_subsequence_is_a_longest_one():
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.randint(0, 6) for _ in range(draw.randint(0, 25))] for _ in range(2))
        found = common_subsequence(a, b)
        assert found == sorted(set(found)) and len(found) == _longest(a, b)
        rest = iter(b)
        assert all(a[k] in rest for k in found)


def test_article_element_decides():
    html = """<html><head><title>Site | News</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <nav><ul><li><a href=/>Home</a><li>More</ul></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>A  &lt;new&gt; boat</h1></header><p>It is <b>fast</b>,<br>caf&eacute; said.<p>Second<script>var t="</p>";</script> part
      <div class="AdBox ad">Buy</div><form><label>Mail</label><button>Go</button></form><!-- a <p>comment --></div>
      <section id="comments"><p>Nice!</p></section></article><aside>Popular</aside><footer>&copy; Site</footer>"""
    assert page_blocks(html) == (["A <new> boat", "It is fast, café said.", "Second part"], True)
    assert page_blocks(None) == page_blocks("") == ([], False)
    assert page_blocks("<![odd[x]]> a < b &amp;amp; c") == (["a < b &amp; c"], False)


def test_blocks_shared_with_the_nearest_page_go(spark):
    def page(*lines: str) -> str:
        return "<body><div>Harbour news</div>" + "".join(f"<p>{x}</p>" for x in lines) + "<div>Call us: 555</div>"

    def story(number: int) -> str:
        return f"Report {number} tells at length what happened in bay number {number * 7}."

    site = "https://a.example/news"
    rows = [(k, f"{site}/{k}.html", page(story(k), "Same words."), "old", "x") for k in range(4)]
    rows += [
        (10, f"{site}/1.html?print", page(story(1), "Same words."), "old", "x"),  # a version of page 1
        (11, f"{site}/1.html", page(story(1), "Same words."), "old", "x"),
        (12, "https://b.example/", page(story(5)), None, None),  # alone on its site
        (13, None, page(story(6)), None, None),
        (14, site, None, None, None),
        (None, site, "", None, None),
        (15, "https://c.example/", "<article>" + "<p>long text" * 50_000 + "</article>", None, None),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    found = {r.page_id: r.text for r in with_main_text(pages).collect()}
    assert len(found) == len(rows) and with_main_text(pages).columns == pages.columns
    assert [found[k] for k in (0, 1, 2, 3, 10, 11)] == [story(k) for k in (0, 1, 2, 3, 1, 1)]
    assert found[12] == f"Harbour news\n{story(5)}\nCall us: 555" and found[13] == found[12].replace(story(5), story(6))
    assert found[14] == found[None] == "" and found[15].count("\n") == 49_999
    assert with_main_text(pages.limit(0)).collect() == []


def test_marked_articles_are_compared_too(spark):
    def page(number: int) -> str:
        own = f"<p>Boat {number} came in after {number * 3} hours at sea.</p>"
        return f"<article><h1>Race day</h1>{own}<p>All are well.</p><div><p>Get our letter.</p><ul><li>By mail</ul></div></article>"

    pages = spark.createDataFrame([(k, f"https://a.example/{k}", page(k), None, None) for k in range(3)], PAGES)
    found = {r.page_id: r.text for r in with_main_text(pages).collect()}
    assert found == {k: f"Race day\nBoat {k} came in after {k * 3} hours at sea.\nAll are well." for k in range(3)}
