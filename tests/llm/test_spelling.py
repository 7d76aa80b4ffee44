import random

from pagelex.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain(words):
    near = {w: [v for v in words if v and w and one_edit(v, w)] for w in words}  # an empty word has none
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, len(near[w]), words[forms[w]] if forms[w] else None) for w, n in words.items()}


def test_equals_plain_version(spark, monkeypatch):
    """Words made up for the test: chains of variants, anagrams, letters of many
    scripts and a very long word."""
    r = random.Random(7)
    words = {"": 5, "a": 3, "é": 900, "x" * 30_000: 2, "x" * 29_999 + "y": 50, "x" * 30_001: 500}
    for _ in range(150):
        word = "".join(r.choice("aeinrstäЖ\U0001f600") for _ in range(r.choice((5, 7, 8, 12))))
        for n in (50_000, 5_000, 400, 30, 2, 2):
            words.setdefault(word, n + r.randrange(3))
            i = r.randrange(len(word))
            word = word[:i] + r.choice(("", "e", word[i] + "s")) + word[i + 1:]
    words |= {"".join(r.sample("listens", 7)): r.choice((2, 20, 200)) for _ in range(60)}
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 40)
    table = spark.createDataFrame(list(words.items()), "word string, n bigint").selectExpr("*", "1 as part", "2 as block")
    got = [tuple(x) for x in spelling.group_variants(table).collect()]
    assert len(got) == len(words) and set(got) == plain(words)
    assert spelling.group_variants(table.where("false")).count() == 0


def test_words_of_texts(spark):
    """Texts made up for the test."""
    docs = spark.createDataFrame([(1, "Variante, VARIANTE\nshort Àbcdefg"), (2, None), (3, ""), (4, "variante1variante")], "doc_id bigint, text string")
    runs = spelling.letter_runs(docs)
    assert sorted(map(tuple, runs.collect())) == [(1, "variante"), (1, "variante"), (1, "Àbcdefg"), (4, "variante"), (4, "variante")]
    assert [tuple(x) for x in spelling.word_counts(runs.withColumnRenamed("run", "word")).collect()] == [("variante", 4)]
