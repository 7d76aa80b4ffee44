"""Links and ranks against a plain version."""

import re

import numpy as np
import pytest

from pagelex.operators import links as li
from pagelex.operators import pages as pg
from pagelex.plans import dump


def plain_rank(ids, links, damping=0.85):
    """Solve the definition for all articles together."""
    at = {d: i for i, d in enumerate(sorted(ids))}
    n = len(at)
    out = {s: sum(1 for x, _ in links if x == s) for s, _ in links}
    step = np.zeros((n, n))
    for s, t in links:
        step[at[t], at[s]] = 1 / out[s]
    step[:, [i for d, i in at.items() if d not in out]] = 1 / n
    return dict(zip(sorted(ids), np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))))


def normal(title):
    title = title.replace("_", " ")
    return title[:1].upper() + title[1:]


def test_ranks_of_a_dump(spark, tiny, odd):
    for folder in (tiny, odd):
        pages = dump.parsed_elements(spark, folder)
        articles = {r.doc_id: r for r in pg.unique_articles(pages)[0].collect()}
        final = {r.doc_id: r.final_id for r in dump.redirect_resolution(spark, folder).collect()}
        titles = {}
        for doc_id in sorted(articles, reverse=True):
            titles[normal(articles[doc_id].title)] = doc_id
        links = set()
        for doc_id, row in articles.items():
            for name in re.findall(r"(?<=\[\[)[^|#\[\]]+", row.raw_text) if doc_id not in final else ():
                target = titles.get(normal(name))
                target = final.get(target, target)
                if target not in (None, doc_id):
                    links.add((doc_id, target))
        ids = set(articles) - set(final)
        want = plain_rank(ids, links)
        got = {r.doc_id: r for r in dump.link_rank(spark, folder).collect()}
        assert got.keys() == ids and links
        assert sum(r.rank for r in got.values()) == pytest.approx(1)
        for doc_id, row in got.items():
            assert row.rank == pytest.approx(want[doc_id], rel=1e-8)
            assert (row.links_in, row.links_out) == (sum(t == doc_id for _, t in links), sum(s == doc_id for s, _ in links))


def test_links_of_odd_texts(spark):
    """Articles made up for the test."""
    rows = [(1, "A", "[[b]] [[B|label]] [[b#part]] [[A]] [[[C]]] [[]] [[missing]] [[old_name]]"), (2, "B", ""), (3, "C", "no links"),
            (4, "Old name", "[[A]]"), (5, "Lost", "[[A]]"), (6, "B", "[[lost]]")]
    articles = spark.createDataFrame(rows, "doc_id bigint, title string, raw_text string")
    redirects = spark.createDataFrame([(4, 3), (5, None)], "doc_id bigint, final_id bigint")
    assert {tuple(r) for r in li.article_links(articles, redirects).collect()} == {(1, 2), (1, 3)}
    nobody = articles.where("false")
    assert li.link_rank(nobody, li.article_links(nobody, redirects)).count() == 0
