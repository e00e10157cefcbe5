"""Main text of web pages: markup, page differencing and odd pages.

All pages here are made up for the tests.
"""

from __future__ import annotations

import random

from ledgerloom.llm.main_text import main_text, nearest_pages, shared_lines, text_lines
from ledgerloom.scratch import Scratch

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_marked_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu<li>More</ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
      <article><header><h1>A &amp; B &copy</h1></header><p><b>One
        two<br>three<p>Four<aside>Side<p>note</aside> five</b> <i>six</i></p><form>Name <input value=">"></form>
        <ul><li>x<li class='comment'>Reader<li>y</ul><div id=comments><p>Nice</div>z</article><p>Outside</p><footer>&copy; me"""
    lines, marks = text_lines(page)
    assert [x for x, m in zip(lines, marks) if m] == ["A & B ©", "One two three", "Four", "five six", "x", "y", "z"]
    assert [x for x, m in zip(lines, marks) if not m] == ["Outside"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(12))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = shared_lines(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_lines_of_the_nearest_page_go(spark):
    def page(*own):
        return "<body><div>Home</div><div>Prices</div>" + "".join(f"<p>{x}" for x in own) + "<div>Terms of use</div>"

    rows = [(1, "http://A.example/news/1?x=1", page("Storm", "Rain")), (2, "http://a.example/news/2", page("Sun", "Rain falls")),
            (3, "http://a.example/shop/1", "<div>Prices</div><p>Shoes"), (4, "http://b.example/news/1", page("Storm")),
            (5, None, page("No address")), (6, "http://a.example/news/3", "<article>Home</article>" + page("x")),
            (7, "http://c.example/a?x=1", page("Twice")), (8, "http://c.example/a?x=2", page("Twice"))]
    found = texts(spark, rows)
    assert found[1] == "Storm\n\nRain" and found[2] == "Sun\n\nRain falls"
    assert found[3] == "Shoes"
    assert found[4] == "Home\n\nPrices\n\nStorm\n\nTerms of use"  # the only page of its host
    assert found[5] == "Home\n\nPrices\n\nNo address\n\nTerms of use"
    assert found[6] == "Home"  # an article is kept whole
    assert found[7] == found[8] == "Home\n\nPrices\n\nTwice\n\nTerms of use"  # copies of each other
    assert texts(spark, rows + rows) == found  # a repeated row is no other page


def test_neighbours_do_not_depend_on_the_ranges(spark):
    rows = [(i, "a" if i % 3 else "b", f"/{i % 7}/{i % 11}/{i}") for i in range(300)]
    ordered = sorted((h, p, i) for i, h, p in rows)

    def close(x, y):
        if x[0] != y[0]:
            return 0
        x, y = x[1].split("/"), y[1].split("/")
        return next((k for k in range(len(x)) if x[k] != y[k]), len(x)) + 1

    want = {}
    for k, page in enumerate(ordered):
        beside = [ordered[j] for j in (k - 1, k + 1) if 0 <= j < len(ordered)]
        best = max(beside, key=lambda other: close(page, other))
        if close(page, best):
            want[page[2]] = best[2]
    table = spark.createDataFrame(rows, "row_id long, host string, path string")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for merge in ("false", "true"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
        with Scratch(spark) as scratch:
            assert dict(map(tuple, nearest_pages(table, scratch).collect())) == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def test_odd_pages(spark):
    long = "<article>" + "<p>word " * 30_000
    rows = [(1, "x", None), (2, "", ""), (3, "http://h/", "<"), (4, "http://h/", "a < b &am"), (5, "http://h/", long),
            (5, "http://h/", long), (None, "http://h/", "<script>x"), (7, "http://h/", "<!-- open")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "url as host", "page_id as row_id", "html as lines")
    found = main_text(table)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = found.collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == 8 and [got[i].text for i in (1, 2, 3, 4, None, 7)] == ["", "", "<", "a < b &am", "", ""]
    assert got[5].n_chars == 30_000 * 6 - 2
    assert main_text(table.limit(0)).count() == 0
