"""Differences of revisions against a plain longest common subsequence."""

import random
import re

from pagelex.functions import diff
from pagelex.operators import pages as pg
from pagelex.plans import dump


def plain_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


def applied(old, changes):
    """``old`` with the changes made, from the last to the first."""
    words = list(old)
    for pos, removed, added in reversed(changes):
        words[pos:pos + removed] = added
    return words


def test_smallest_difference(monkeypatch):
    """Word lists made up for the test, compared whole and cut into parts."""
    r = random.Random(13)
    for bits in (1 << 28, 40):
        monkeypatch.setattr(diff, "KEPT_BITS", bits)
        for _ in range(400):
            a, b = ([r.choice("abcd") for _ in range(r.randrange(30))] for _ in range(2))
            if r.random() < 0.3:
                b = a[:5] + b + a[5:]
            kept, changes = diff.word_changes(a, b)
            assert kept == plain_length(a, b) and applied(a, changes) == b
            assert sum(n for _, n, _ in changes) == len(a) - kept and sum(len(w) for *_, w in changes) == len(b) - kept
            assert [p for p, *_ in changes] == sorted({p for p, *_ in changes})


def test_revisions_of_a_dump(spark, data_dir, odd):
    for folder in (f"{data_dir}/sf0.01", odd):
        pages = dump.parsed_elements(spark, folder)
        ids = {r.doc_id for r in pg.unique_articles(pages)[0].collect()}
        texts = {}
        for r in pg.sound(pages).collect():
            if r.id in ids:
                texts[r.id] = [[w for w in re.split("[ \t\n]+", v.text or "") if w] for v in r.revision or []]
        got = {(r.doc_id, r.version): r for r in dump.revision_changes(spark, folder).collect()}
        assert got.keys() == {(d, v) for d, versions in texts.items() for v in range(2, len(versions) + 1)} != set()
        for (doc_id, version), r in got.items():
            old, new = texts[doc_id][version - 2:version]
            assert applied(old, [tuple(c) for c in r.changes]) == new
            assert (r.kept + r.removed, r.kept + r.added) == (len(old), len(new))
