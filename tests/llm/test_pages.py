"""Main text and URL verdicts on small pages made up here."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from routewise.llm import html_text, url_filter
from routewise.plans import url_labels

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>
<div class="ad">Buy now</div><article><h1>Big &amp; small</h1><p>First  line,<br>with <b>bold</b> words.<p>Second one, with
more words in it.</article><div class="comments"><p>Nice read!</p></div><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in html_text.extract_main_text(pages).collect()}
    expected = "Big & small\nFirst line, with bold words.\nSecond one, with more words in it."
    assert (found[1].text, found[1].n_chars) == (expected, len(expected))
    assert found[2].text == found[3].text == ""


def test_odd_pages(spark):
    """Declarations that no standard knows, tags that never end, and pages of a hundred thousand of them."""

    def everything(html: str) -> str:
        page = html_text.PageTree(html)
        return page.text(np.ones(len(page.nodes), bool))

    assert everything("<p>a<![foo[bar]]>b<![ x ]>c<?php x?>d<!-- e --><p>f<![5") == "abcd\nf"
    assert everything("<p>a</p><a href='x") == everything("<p>a<!-- b") == "a"
    rng = random.Random(8)
    parts = ["<![", "]>", "<!", "<!--", "-->", "<", ">", "</", "&#", "&#x", ";", "'", '"', "=", "p", "1", " ", "<script>", "<!DOCTYPE "]
    for _ in range(5000):
        html_text.PageTree("".join(rng.choices(parts, k=12))).features()
    started = time.monotonic()
    many = ["<b>", "<b><p>", "</b>", "<a b='", "<!--", "</a", "<?", "<![x", "<a b", "<"]
    rows = [(i, part * 100_000, "x") for i, part in enumerate(many)] + [(10, PAGE, "y"), (10, PAGE, "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, n_chars string").withColumn("url", F.lit(None).cast("string"))
    found = html_text.extract_main_text(pages).collect()
    assert len(found) == 12 and [r.text[:11] for r in found if r.page_id == 10] == ["Big & small"] * 2
    assert time.monotonic() - started < 120
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_head_without_end_tag():
    trees = html_text.fit_nodes([])
    expected = html_text.main_texts(trees, [PAGE])
    open_head = PAGE.replace("</head>", "")
    assert html_text.main_texts(trees, [open_head, open_head.replace("<body>", "")]) == expected * 2
    loose = html_text.PageTree("<head><title>No</title> Plain words <b>here</b>")
    assert loose.text(loose.chosen(trees.log_odds(loose.features()) * 0 + 1)) == "Plain words here"


def test_siblings():
    page = html_text.PageTree("<ul><li>one</li><li>three</li><b></b></ul>")
    assert [n.order for n in page.nodes] == [0, 0, 0, 1, 2]
    shares = [[round(v, 3) for v in s[:3]] for s in page.siblings()[2:]]
    assert shares == [[3, 0.667, 0.375], [3, 0.667, 0.625], [3, 0.333, 0]]


def test_trees_agree_with_held_out_pages():
    pages = html_text.composed_pages(500)
    trees = html_text.fit_nodes([])
    right = 0
    for html in pages[html_text.COMPOSED_PAGES :]:
        page = html_text.PageTree(html)
        right += page.text(page.chosen(trees.log_odds(page.features()))) == page.text(html_text.labels(page) > 0)
    assert right >= 95


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?q=1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/x": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://a.example.com/de/x#y": ("a.example.com", "/de/x", "com/", "allow"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
        "x://b.org": ("b.org", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_url_trees_learn_from_all_suffixes(spark):
    """Every suffix here has one verdict only; the URL without a rule is like the blocked ones."""
    urls = [f"http://shop.com/{i}" for i in range(60)] + [f"http://a.b.c.spam.net/fr/{i}?a={i}&b=1&c=2#x" for i in range(60)]
    urls += ["http://a.b.c.spam.net/de/7?a=7&b=1&c=2#x", "http://shop.org/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert rows[120].rule is None and rows[120].verdict == "block" and rows[120].block_score > 0.5
    assert rows[121].rule is None and rows[0].block_score < 0.5


def test_url_trees_on_held_out_hosts(spark, data_root):
    """Trees that learned from people's verdicts on other hosts agree with most of those on held-out ones."""
    labels = url_labels.labelled_urls(spark, f"{data_root}/sf0.1")
    tests = labels.where("is_test").withColumnRenamed("url", "address")
    judged = url_filter.judge_urls(tests, url="address", key="address", rules=[("none.invalid/", "allow")], labels=labels.where("NOT is_test"))
    right, base = judged.join(tests.select("address", "label"), "address").agg(
        F.avg(((F.col("verdict") == "block") == (F.col("label") == 1)).cast("double")), F.avg("label")
    ).first()
    print("held-out accuracy", right, "most frequent verdict", max(base, 1 - base))
    assert right > 0.7 > max(base, 1 - base)


def test_odd_urls(spark):
    urls = [None, "", "x", "HTTP://A.org/" + "w/" * 30_000, "http://b.org/1", "http://b.org/1"]
    pages = spark.createDataFrame([(1, u, "x", "y") for u in urls], "page_id long, url string, host string, row string")
    labels = spark.createDataFrame([("http://b.org/2", 1), ("http://c.org/2", 0), (None, 1), ("http://c.org/", None)] * 5, "url string, label int")
    found = url_filter.judge_urls(pages, labels=labels).collect()
    assert len(found) == len(urls) and {r.host for r in found} == {"", "a.org", "b.org"}
    assert len({r.block_score for r in found if r.host == "b.org"}) == 1
    assert {r.verdict for r in url_filter.judge_urls(pages, labels=labels.limit(0)).collect()} == {"allow"}
