import hashlib
import random

from pagelex.llm import exchange, passages


def plain(rows, window):
    """The rule itself, on a dictionary of all windows."""
    smallest = {}
    later = passages.NO_ID
    for key, text in rows:
        w = (text or "").encode().split()
        for i in range(len(w) - window + 1):
            run = tuple(w[i:i + window])
            smallest[run] = min(smallest.get(run, later), later if key is None else key)
    out = []
    for key, text in rows:
        w = (text or "").encode().split()
        gone = {j for i in range(len(w) - window + 1) if smallest[tuple(w[i:i + window])] < (later if key is None else key)
                for j in range(i, i + window)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((key, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_matches_plain_version(spark, monkeypatch):
    """Texts made up for the test from a small vocabulary and shared passages."""
    r = random.Random(4)
    words = [f"w{i}é" for i in range(400)]
    shared = [" ".join(r.choices(words, k=n)) for n in (9, 12, 13, 14, 30, 200)]
    rows = [(k, " \n".join(r.choice([" ".join(r.choices(words, k=r.randrange(20))), r.choice(shared)]) for _ in range(6))) for k in range(60)]
    rows += [(5, rows[3][1]), (70, None), (71, ""), (72, "\t \r"), (None, rows[0][1]), (-4, shared[5]), (80, "again " * 60_000)]
    r.shuffle(rows)
    monkeypatch.setattr(exchange.write_chunks, "__defaults__", (2000,))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as chunk", "'x' as texts").repartition(4)
    got = passages.remove_repeated_passages(docs, 13).collect()
    assert sorted((tuple(x) for x in got), key=str) == plain(rows, 13)


def test_query_matches_plain_version(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    from pagelex.llm import plans
    got = plans.new_passages(spark, tiny).collect()
    assert sorted((tuple(x) for x in got), key=str) == plain([(r.doc_id, r.text) for r in docs.collect()], 13)
    assert passages.remove_repeated_passages(docs.where("false")).count() == 0
