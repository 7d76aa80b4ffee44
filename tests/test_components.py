import random

from pagelex.operators.components import _large_star, _small_star, smallest_reachable


def brute_force(edges):
    label = {v: v for e in edges for v in e}
    while True:
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def found(spark, edges):
    rows = smallest_reachable(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(rows) == len({r.vertex for r in rows})
    return {r.vertex: r.component for r in rows}


def test_long_path_shuffled_ids(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    assert found(spark, list(zip(ids, ids[1:]))) == dict.fromkeys(ids, 0)


def test_random_graphs_match_brute_force(spark):
    for seed, n in ((1, 120), (2, 300)):
        r = random.Random(seed)
        edges = [(r.randrange(n), r.randrange(n)) for _ in range(n // 2)]
        assert found(spark, edges) == brute_force(edges)


def test_empty_and_odd_edges(spark):
    assert found(spark, []) == {}
    assert found(spark, [(4, 4), (None, 2), (7, 6), (6, 7), (7, 6)]) == {4: 4, 6: 6, 7: 6}


def test_no_vertices_pass_through_the_driver(spark):
    edges = spark.createDataFrame([(2, 1), (3, 2)], "v bigint, u bigint")
    for step in (_large_star, _small_star):
        assert "Broadcast" not in step(edges)._jdf.queryExecution().executedPlan().toString()
