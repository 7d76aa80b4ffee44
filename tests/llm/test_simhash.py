import random

import xxhash

from pagelex.llm import simhash


def plain_fingerprint(text):
    words = [w.lower() if w.isascii() else w for w in (text or "").split()]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_version():
    for text in (None, "", "one Two", "a b c d e f A B c d", "w%d " * 40 % tuple(range(40))):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_every_close_pair_is_found(spark):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for v in list(values):
        for n in (1, 2, 3, 4, 4, 5):
            values.add(v ^ sum(1 << b for b in r.sample(range(64), n)))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    got = {tuple(sorted(p)) for p in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "bits bigint")).collect()}
    want = {tuple(sorted((a, b))) for a in signed for b in signed if 1 <= ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert got == want


def test_close_pairs_stay_off_the_driver(spark):
    few = spark.createDataFrame([(1,), (3,), (-8,)], "bits bigint")
    plan = simhash.close_pairs(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_documents(spark):
    """Texts made up for the test: copies, a near copy, empty and null ones."""
    r = random.Random(9)
    long = " ".join("w%d" % r.randrange(5000) for _ in range(2000))
    rows = [(8, long), (3, long.upper()), (5, long + " end"), (9, ""), (4, None), (7, "something else entirely here now"),
            (8, long), (None, long), (2, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as component_id", "2 as bits")
    got = simhash.near_duplicates(docs).collect()
    marks = {k: plain_fingerprint(t) for k, t in rows}
    assert {(r.doc_id, r.fingerprint) for r in got} == {(k, f"{m:016x}") for k, m in marks.items()}
    labels = {k: min(j for j in marks if j is not None and (m ^ marks[j]).bit_count() <= 4) for k, m in marks.items()}
    assert {(r.doc_id, r.component_id) for r in got} == set(labels.items())
    assert len(got) == len(rows)
    assert simhash.near_duplicates(docs.where("false")).count() == 0
