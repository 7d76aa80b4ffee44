import hashlib
import re

import pytest

from pagelex.llm import decontaminate, plans

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size):
    grams = {}
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            grams.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = []
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if (g := tuple(w[i:i + n])) in grams:
                    hit |= set(range(i, i + n))
                    found |= {str(x) for x in grams[g] if x is not None}
        out.append((key, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_matches_plain_version(spark, monkeypatch, limit):
    """Texts made up for the test, with repeated, null and short items."""
    monkeypatch.setattr(decontaminate, "MAX_SENT_WINDOWS", limit)
    items = [(1, "The cat sat on THE mat, É today"), (10, "short one"), (2, "short ONE"), (3, None), (4, "..."), (None, "lost item"),
             (1, "The cat sat on THE mat, É today")]
    docs = [(1, "so the cat-sat on the mat é today short one"), (1, "the cat sat on the mat É today"), (2, None), (3, ""),
            (None, "a short one"), (4, "lost item short"), (5, "clean text " * 30_000), (1, "the cat sat on the mat É today")]
    d = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "'x' as window", "1 as n")
    b = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "1 as words")
    got = [tuple(r) for r in decontaminate.contamination(d, b, 4).collect()]
    assert sorted(got, key=str) == plain(docs, items, 4)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    b = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.contaminated for r in decontaminate.contamination(d, b).collect()] == [False]
    assert decontaminate.contamination(d.where("false"), b).count() == 0


def test_query_matches_plain_version(spark, tiny):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tiny}/benchmark.parquet").collect()]
    assert sorted((tuple(r) for r in plans.benchmark_leaks(spark, tiny).collect()), key=str) == plain(docs, items, 10)
