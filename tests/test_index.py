"""Upserts and merges of the inverted index (set semantics)."""

import json

from pyspark.sql import functions as F

from pagelex import schemas
from pagelex.operators import index as ix
from pagelex.plans import jobs

UPSERT_DDL = "batch_id bigint, term string, doc_id bigint, positions array<int>, sent_at timestamp"


def feed(spark, rows):
    return spark.createDataFrame([(i, t, d, p, None) for i, (t, d, p) in enumerate(rows)], UPSERT_DDL)


def entries(df):
    return {r["term"]: [(p["doc_id"], list(p["positions"])) for p in r["doc_list"]] for r in df.collect()}


def test_upsert_scenarios(spark):
    rows = [("menschmeier", 123400, [1, 2, 3, 4]),
            ("gleichung", 123401, []),
            ("artikel", 123402, list(range(2000))),
            ("testwort", 123403, [1, 2, 3, 4]),
            ("testwort", 123404, [1, 2, 3]),
            ("testwort", 123405, [10, 11])]
    got = entries(ix.upsert_index(feed(spark, rows)))
    assert got["menschmeier"] == [(123400, [1, 2, 3, 4])]
    assert got["gleichung"] == [(123401, [])]
    assert len(got["artikel"][0][1]) == 2000
    assert [len(p) for _, p in got["testwort"]] == [4, 3, 2]
    assert [d for d, _ in got["testwort"]] == [123403, 123404, 123405]


def test_replay_case_and_new_positions(spark):
    rows = [("testwort", 123403, [1, 2, 3, 4]), ("TestWort", 123403, [1, 2, 3, 4]),
            ("testwort", 123403, [9]), ("testwort", 123403, [1, 2, 3, 4]),
            (None, 1, [1]), ("x", None, [1]), ("y", 2, None)]
    got = entries(ix.upsert_index(feed(spark, rows)))
    assert got == {"testwort": [(123403, [1, 2, 3, 4]), (123403, [9])]}
    _, rejected = ix.normalize_upserts(feed(spark, rows))
    assert sorted(r["reason"] for r in rejected.collect()) == ["null_doc_id", "null_positions", "null_term"]


def test_unsorted_positions_keep_sent_order(spark):
    got = entries(ix.upsert_index(feed(spark, [("a", 1, [5, 2, 9])])))
    assert got == {"a": [(1, [5, 2, 9])]}


def test_merge_halves_equals_whole(spark, odd):
    up = spark.read.schema(schemas.UPSERTS).parquet(f"{odd}/posting_upserts.parquet")
    snap = ix.flatten_index(spark.read.schema(schemas.INDEX).parquet(f"{odd}/index_snapshot.parquet"))
    whole, _ = ix.normalize_upserts(up)
    a, _ = ix.normalize_upserts(up.where(F.col("batch_id") % 10 < 6))
    b, _ = ix.normalize_upserts(up.where(F.col("batch_id") % 10 >= 4))
    full = ix.merge_postings(snap, whole)
    halves = ix.merge_postings(ix.merge_postings(snap, a), b)
    assert full.exceptAll(halves).count() == 0 and halves.exceptAll(full).count() == 0
    assert full.count() == full.dropDuplicates().count()


def test_flatten_and_sizes_law(spark, odd):
    snap = spark.read.schema(schemas.INDEX).parquet(f"{odd}/index_snapshot.parquet")
    flat = ix.flatten_index(snap).groupBy("term").count()
    sizes = ix.posting_sizes(snap)
    assert sizes.join(flat, "term").where(F.col("postings") != F.col("count")).count() == 0
    assert flat.agg(F.sum("count")).first()[0] == snap.select(F.sum(F.size("doc_list"))).first()[0]


def test_merge_job_refuses_in_place(spark, odd, scratch):
    import pytest
    with pytest.raises(ValueError):
        jobs.index_merge_job(spark, f"{odd}/index_snapshot.parquet", f"{odd}/posting_upserts.parquet",
                             f"{odd}/index_snapshot.parquet", f"{scratch}/q")


def test_written_index_has_disjoint_sorted_files(spark, tiny, scratch):
    out = f"{scratch}/index"
    written = jobs.index_job(spark, f"{tiny}/article_store.parquet", out)
    files = written.select(F.col("_metadata.file_path").alias("f"), "term", "doc_id")
    ranges = files.groupBy("f").agg(F.min("term").alias("lo"), F.max("term").alias("hi")).toPandas()
    ranges = ranges.sort_values("lo").reset_index(drop=True)
    for i in range(1, len(ranges)):
        assert ranges.loc[i - 1, "hi"] <= ranges.loc[i, "lo"]
    # Rerunning overwrites instead of appending.
    first_count = written.count()
    again = jobs.index_job(spark, f"{tiny}/article_store.parquet", out)
    assert again.count() == first_count
    lookups = ix.lookup_term(again, "DER")
    assert lookups.count() == ix.lookup_term(again, "der").count() > 0


def test_json_round_trip(spark, odd):
    """Parsing a line gives back the entry: terms, order, empty lists and all."""
    stored = spark.read.schema(schemas.INDEX).parquet(f"{odd}/index_snapshot.parquet")
    want = {r.term: [[p.doc_id, p.positions] for p in r.doc_list] for r in stored.collect()}
    got = [json.loads(r.json) for r in ix.index_json(stored).collect()]
    assert len(got) == len(want) and {x["_id"]: x["doc_list"] for x in got} == want


def test_term_lookup_is_pushed_to_the_scan(spark, tiny, scratch):
    out = f"{scratch}/index"
    written = jobs.index_job(spark, f"{tiny}/article_store.parquet", out)
    plan = ix.lookup_term(written, "Der")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,der)]" in plan
    files = ix.lookup_term(written, "Der").select("_metadata.file_path").distinct().count()
    assert files <= 2


def python_index(texts):
    import regex
    out = {}
    for d, t in texts:
        for i, tok in enumerate(regex.findall(r"[\p{L}\p{M}\p{N}]+", t or "")):
            out.setdefault((tok.lower(), d), []).append(i)
    return out


def test_document_postings_brute_force(spark, odd):
    from pagelex.plans import corpus
    arts = spark.read.parquet(f"{odd}/article_store.parquet").select("doc_id", "text").toPandas()
    idx = python_index(zip(arts.doc_id, arts.text))
    want = {}
    for (t, d), p in idx.items():
        want.setdefault(d, []).append((t, p))
    want = {d: sorted(v) for d, v in want.items()}
    got = {r["doc_id"]: [(e["term"], list(e["positions"])) for e in r["entries"]]
           for r in corpus.document_postings(spark, odd).collect()}
    assert got == want


def test_reconcile_brute_force(spark, odd):
    from pagelex.plans import feed as feed_plans
    arts = spark.read.parquet(f"{odd}/article_store.parquet").select("doc_id", "text").toPandas()
    rebuilt = {(t, d, tuple(p)) for (t, d), p in python_index(zip(arts.doc_id, arts.text)).items()}
    snap = spark.read.schema(schemas.INDEX).parquet(f"{odd}/index_snapshot.parquet").collect()
    stored = {(r["term"], p["doc_id"], tuple(p["positions"])) for r in snap for p in r["doc_list"]}
    want = {}
    for key in stored | rebuilt:
        c = want.setdefault(key[0], [0, 0, 0])
        c[0 if key in stored and key in rebuilt else (1 if key in stored else 2)] += 1
    got = {r["term"]: [r["both"], r["only_snapshot"], r["only_rebuild"]]
           for r in feed_plans.index_reconcile(spark, odd).collect()}
    assert got == want
