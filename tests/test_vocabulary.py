"""Rough word lookups against comparing every word."""

import random
import re
from pagelex.operators import vocabulary


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_all_words_within_two_edits(spark):
    """Words made up for the test, some much longer than the part that makes keys."""
    r = random.Random(11)
    known = {"".join(r.choice("abc") for _ in range(r.choice((1, 2, 3, 5, 8, 9, 10, 11, 14, 40)))) for _ in range(300)}
    asked = {"", "zz"}
    for word in sorted(known):
        for _ in range(r.randrange(4)):
            i = r.randrange(len(word) + 1)
            word = word[:i] + r.choice(("", "a", "😀")) + word[i + r.randrange(2):]
        asked.add(word)
    terms = spark.createDataFrame([(w, len(w), 1) for w in known], "term string, df bigint, cf bigint")
    got = vocabulary.similar_terms(spark.createDataFrame([(w,) for w in [*asked, None, "zz"]], "term string"), terms).collect()
    want = {(a, t, d, len(t)) for a in asked - known if a for t in known if (d := distance(a, t)) <= 2}
    assert len(got) == len(want) and {tuple(x) for x in got} == want
