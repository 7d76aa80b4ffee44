"""Winnowed n-grams, word pairs and copied passages against plain versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pagelex.operators import ngrams as ng
from pagelex.plans import ngrams, tables


def terms(spark, folder):
    return {r.doc_id: r.terms for r in ng.term_arrays(tables.articles(spark, folder)).collect()}


def test_winnowed_ngrams(spark, tiny):
    want = set()
    for doc_id, words in terms(spark, tiny).items():
        hashes = [(hashlib.md5(" ".join(words[i:i + 5]).encode()).hexdigest(), -i) for i in range(len(words) - 4)]
        for i in range(max(1, len(hashes) - 5) if hashes else 0):
            least, back = min(hashes[i:i + 6])
            want.add((doc_id, -back, least))
    got = [tuple(r) for r in ngrams.winnowed_ngrams(spark, tiny).collect()]
    assert len(got) == len(want) and set(got) == want


def test_winnowing_of_repeated_and_short_texts(spark):
    """Texts made up for the test."""
    docs = spark.createDataFrame([(1, "a " * 20), (2, "a b c d"), (3, None), (4, "a b c d e"), (5, "")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.pos) for r in ng.winnowed(docs).collect())
    assert got == [(1, i) for i in range(5, 16)] + [(4, 0)]


def test_collocations(spark, tiny):
    pairs = Counter(p for words in terms(spark, tiny).values() for p in zip(words, words[1:]))
    first, second, m = Counter(), Counter(), pairs.total()
    for (x, y), n in pairs.items():
        first[x] += n
        second[y] += n
    want = {}
    for (x, y), n in pairs.items():
        a, b = first[x], second[y]
        table = [(n, a * b), (a - n, a * (m - b)), (b - n, (m - a) * b), (m - a - b + n, (m - a) * (m - b))]
        score = 2 * sum(o * math.log(o * m / e) for o, e in table if o)
        if n * m > a * b and score >= 10.83:
            want[x, y] = (n, score)
    got = {(r.first_term, r.second_term): r for r in ngrams.collocations(spark, tiny).collect()}
    assert got.keys() == want.keys()
    assert all(got[k].occurrences == n and got[k].score == pytest.approx(s, rel=1e-9, abs=1e-6) for k, (n, s) in want.items())


def spans(text):
    return [(m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text)]


def plain_passages(texts, articles, pairs):
    """(start_pos, doc_start_pos, terms, matched) of each pair's passages."""
    found = set()
    for text_id, doc_id in pairs:
        a, b = texts[text_id], articles[doc_id]
        places = defaultdict(list)
        for q in range(len(b) - 4):
            places[tuple(b[q:q + 5])].append(q)
        lines = defaultdict(list)
        for p in range(len(a) - 4):
            for q in places[tuple(a[p:p + 5])]:
                lines[q - p].append(p)
        for shift, starts in lines.items():
            chains = [[starts[0]]]
            for p in starts[1:]:
                if p - chains[-1][-1] > 10:
                    chains.append([])
                chains[-1].append(p)
            found |= {(text_id, doc_id, c[0], c[0] + shift, c[-1] + 5 - c[0], len({p + i for p in c for i in range(5)})) for c in chains}
    return found
