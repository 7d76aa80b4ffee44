import re
from html import unescape

import numpy as np

from pagelex.llm import html, plans


def test_blocks_of_markup():
    """Markup made up for the test, with unclosed, nested and hidden parts."""
    page = """<!DOCTYPE html><head><title>no</title><style>p{}</style></head><body class=home><p>A &amp;
      <b>b</b>old<br>line <p>next<ul><li>one<li id="x">two</ul><script>if (a<b) "</p>"</script><!-- <p>x --> tail <a title="a>b">link</a></div>
      <textarea><p>no</textarea>2 < 3<svg><text>no</text></svg><img src=x>!"""
    assert [t for _, t in html.blocks(page)] == ["A & bold line", "next", "one", "two", "tail link", "2 < 3!"]
    assert html.blocks(page)[3][0] == ("<body>", "home", "<ul>", "<li>", "x")
    assert html.blocks(None) == html.blocks("") == html.blocks("<p> </p>") == []
    assert len(html.blocks("<div>" * 3000 + "deep")) == 1


def test_head_without_end_tag():
    """Markup made up for the test."""
    for start in ("<body>", "", "<div>", "<b></b>"):
        found = html.blocks(f"<html><head><title>no</title><meta name=a>{start}Text<p>more")
        assert [t for _, t in found] == ["Text", "more"]
        assert not any("<head>" in path for path, _ in found)


def test_icons_and_formulas_stay_in_their_line():
    """Markup made up for the test."""
    page = """<p>See <svg><svg/><title>no</title><path d="M0"/></svg>here: <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>
      <annotation encoding="TeX">no</annotation></semantics></math> holds.<p>An <svg><path>open icon<p>ends"""
    assert [t for _, t in html.blocks(page)] == ["See here: x=2 holds.", "An", "ends"]


def article(page):
    """The article of a test page, read with plain patterns."""
    inner = re.sub(r"<br>", " ", re.sub(r"</?b>", "", re.search(r"<article>(.*?)</article>", page, re.S)[1]))
    found = (" ".join(unescape(x).split()) for x in re.split(r"</?(?:p|h1)>", inner))
    return "\n\n".join(x for x in found if x)


def test_query_returns_whole_articles(spark, tiny):
    pages = {r.page_id: r for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()}
    got = plans.page_texts(spark, tiny).collect()
    assert len(got) == len(pages)
    right = sum(r.text == article(pages[r.page_id].html) and r.n_chars == len(r.text) for r in got)
    assert right == len(got)


def test_unseen_layouts(data_dir):
    import pyarrow.parquet as pq
    pages = [html.blocks(x) for x in pq.read_table(f"{data_dir}/sf0.01/pages.parquet")["html"].to_pylist()]
    weights = html.train(pages[:120])
    made, labels = html.make_pages(pages[120:], 200, np.random.default_rng(5))
    found = html.label(html.Pages(made, {}), weights) >= 0.5
    assert (found == labels).mean() > 0.98


def test_odd_pages(spark):
    """Pages made up for the test."""
    rows = [(1, "u", None), (1, "u", ""), (None, None, "<main><p>Main text stands here.</main>"), (2, "v", "<article><p>" + "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as text")
    got = html.extract(pages).collect()
    assert sorted(r.n_chars for r in got)[:2] == [0, 0] and len(got) == 4
    assert html.extract(pages.where("false")).count() == 0
