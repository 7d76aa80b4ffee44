import hashlib
import random
from collections import Counter

import pytest

from pagelex.llm import exchange, plans, substrings


def plain(rows, length):
    """The rule itself, on a count of all strings of that length."""
    texts = [(k, (t or "").encode()) for k, t in rows]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for key, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((key, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_plain_version(spark, monkeypatch, seed):
    """Random texts made up for the test, with passages that are shared,
    changed in one place, overlapping and repeated within one text."""
    r = random.Random(seed)

    def noise(n):
        return "".join(r.choices("abcdefgé \n", k=n))

    long = noise(1500)
    rows = [(k, noise(r.randrange(90)) + long[(a := r.randrange(1400)):a + r.randrange(400)] + noise(r.randrange(60))) for k in range(60)]
    for k in range(60, 90):
        at = r.randrange(1500)
        rows.append((k, long[:at] + "#" + long[at + 1:]))
    rows += [(100, noise(150) * 3), (101, "x" * 500), (102, None), (103, ""), (None, rows[0][1]), (3, rows[3][1]), (104, long)]
    r.shuffle(rows)
    monkeypatch.setattr(exchange.write_chunks, "__defaults__", (4000,))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as lengths", "'x' as answer_0").repartition(3)
    got = substrings.remove_repeated_strings(docs, 100).collect()
    assert sorted((tuple(x) for x in got), key=str) == plain(rows, 100)


def test_kept_text_is_whole_characters(spark):
    text = "é" * 300
    got = substrings.remove_repeated_strings(spark.createDataFrame([(1, "ab" + text), (2, text + "c")], "doc_id bigint, text string"),
                                             401, with_text=True).collect()
    assert sorted(r.text for r in got) == ["ab", "c"]


def test_query_matches_plain_version(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    got = plans.repeated_strings(spark, tiny).collect()
    assert sorted((tuple(x) for x in got), key=str) == plain([(r.doc_id, r.text) for r in docs.collect()], 400)
    assert substrings.remove_repeated_strings(docs.where("false")).count() == 0
