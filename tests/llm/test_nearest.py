import math
import random

from pagelex.llm import nearest


def plain(rows, query_ids, k=5, scale=256):
    whole = sorted({(i, tuple(math.floor(float(x) * scale) for x in v)) for i, v in rows
                    if i is not None and v and all(x is not None and math.isfinite(x) for x in v)})
    out = set()
    for q, a in whole:
        if q in query_ids:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_equals_plain_search(spark, monkeypatch):
    """Vectors made up for the test, many of them equal or tied."""
    r = random.Random(5)
    rows = [(i, [r.choice([0.5, -0.25, r.gauss(0, 1)]) for _ in range(6)]) for i in range(600)]
    rows += [(i, [0.5, 0.5, 0.25, 0.0, 0.0, 1.0]) for i in range(600, 900)] + [(i, [0.25] * 3) for i in range(900, 903)]
    rows += [(903, None), (904, []), (905, [None] * 6), (906, [math.nan] * 6), (907, [math.inf] * 6), (None, [1.0] * 6), (910, [1e9] * 6)]
    rows += rows[:40]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as number", "2 as score")
    monkeypatch.setattr(nearest, "SLICE", 100)
    monkeypatch.setattr(nearest, "BLOCK", 7)
    got = nearest.nearest(table, table.where("vec_id % 10 = 0")).collect()
    assert len(got) == len(set(got))
    assert {tuple(x) for x in got} == plain(rows, set(range(0, 1000, 10)))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    assert [tuple(x) for x in nearest.nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 128 + 512 * 128)]
    assert nearest.nearest(table, table.where("false")).count() == 0
    assert nearest.nearest(table.where("false"), table).count() == 0
