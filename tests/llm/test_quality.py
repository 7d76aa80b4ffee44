import random
import re
from collections import Counter
from math import ceil, comb

from pyspark.sql import functions as F

from pagelex.llm import plans, quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    seen, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_version(spark):
    texts = [None, "", " \n\t ", "a b", "a b c", "a a a a", "a b c d a b c", "x # y\nx # y\n \n\nx # y\n é|ü   z",
             "one two three " * 3000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:] for r in quality.measures(docs, "doc_id").collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 333, 5000) for k in (0, 1, 7, 60) if k <= n]
    tail = quality.binomial_tail(F.col("k"), F.col("n"), 0.02)
    for k, n, got in spark.createDataFrame(cases, "k int, n int").select("k", "n", tail).collect():
        want = 1.0 if k > n * 0.02 else sum(comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(k + 1))
        assert abs(got - want) < 1e-9 * want + 1e-15


def plain_cutoff(rows, limit, error):
    """The best proven step for (good, score) rows of one stratum."""
    steps = [(good, ceil(score * quality.STEPS)) for good, score in rows]
    n, all_bad = sum(g for g, _ in steps), sum(not g for g, _ in steps)
    best = None
    for step in reversed(range(quality.STEPS)):
        k = sum(g for g, s in steps if s > step)
        if not n or k > n * limit or sum(comb(n, i) * limit**i * (1 - limit)**(n - i) for i in range(k + 1)) > error:
            break
        gain = sum(not g for g, s in steps if s > step) / max(1, all_bad) - k / n
        if gain > 0 and (best is None or gain > best[0]):
            best = gain, step
    return best and best[1]


def test_cutoffs_match_plain_version(spark):
    """Measures made up for the test, of strata with few and many labels."""
    draw, rows = random.Random(5), []
    for stratum, count in [("a", 2000), ("b", 400), ("c", 180), ("d", 60), (None, 300)]:
        for _ in range(count):
            good = draw.random() < 0.85
            symbols = draw.choice([0, 0, 0, 2]) if good else draw.randrange(40)
            repeats = draw.randrange(90) if draw.random() < 0.03 else 0
            rows.append((stratum, good, symbols, 100, repeats // 9, 10, repeats, 100))
    names = "stratum string, good boolean, n_symbols int, word_chars int, n_dup_lines int, n_lines int, n_repeat_words int, n_words int"
    got = {r.stratum: r.step for r in quality.proven_cutoffs(spark.createDataFrame(rows, names), 0.03, 0.05).collect()}
    want = {}
    for stratum in {r[0] for r in rows}:
        scored = [(r[1], max(r[2] / r[3], r[4] / r[5] * 0.2, r[6] / r[7] * 0.2)) for r in rows if r[0] == stratum]
        step = plain_cutoff(scored, 0.03, 0.05 / 5)
        if step is not None:
            want[stratum] = step
    assert got == want and {"a", "b"} <= got.keys() and "d" not in got


def labelled(spark, good, bad, lang):
    """Made-up texts: good ones without symbols, bad ones full of them."""
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(i, words, lang) for i in range(good)] + [(good + i, words.replace("w", "#") + f" {i}", lang) for i in range(bad)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return docs, docs.selectExpr("doc_id", f"int(doc_id < {good}) as quality")


def test_cutoffs_need_enough_labels(spark):
    docs, labels = labelled(spark, 150, 30, "en")
    kept = quality.judge(docs, labels).where("kept").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(150))
    docs, labels = labelled(spark, 50, 30, None)
    assert quality.judge(docs, labels).where("kept").count() == 80


def test_odd_rows(spark):
    """Repeated, null and unlabelled rows, made up for the test."""
    docs = spark.createDataFrame([(1, None, None), (1, "a b " * 40, "en"), (None, "a", "en")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id bigint, quality int")
    assert [r.kept for r in quality.judge(docs, labels).collect()] == [False] * 3
    assert quality.judge(docs.where("false"), labels.where("false")).count() == 0


def test_query_on_tables(spark, tiny):
    got = plans.quality_verdicts(spark, tiny)
    assert got.count() == spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert got.where("kept and base_failed").count() == 0
