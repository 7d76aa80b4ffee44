"""Stored tables: key checks, appends and per-size n-gram partitions."""

import glob
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from pagelex import schemas
from pagelex.plans import jobs
from pagelex.sources import store

DDL = "doc_id bigint, title string, text string"


def test_repeated_key_writes_nothing(spark, scratch):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], DDL)
    out = os.path.join(scratch, "docs")
    with pytest.raises(store.DuplicateKeyError):
        store.write_documents(df, out)
    assert not os.path.exists(out)


def test_append_never_duplicates_a_key(spark, scratch):
    out = os.path.join(scratch, "docs")
    store.write_documents(spark.createDataFrame([(1, "a", None), (2, "b", "")], DDL), out)
    batch = spark.createDataFrame([(2, "b2", "z"), (3, "c", "w")], DDL)
    store.write_documents(batch, out, mode="append")
    store.write_documents(batch, out, mode="append")
    rows = {r["doc_id"]: (r["title"], r["text"]) for r in store.scan_documents(spark, out).collect()}
    assert rows == {1: ("a", None), 2: ("b", ""), 3: ("c", "w")}
    store.write_documents(spark.createDataFrame([(1, "a", None)], DDL), out, mode="overwrite")
    assert store.scan_documents(spark, out).count() == 1


def test_size_rebuild_touches_only_its_partition(spark, tiny, scratch):
    articles = f"{tiny}/article_store.parquet"
    out = os.path.join(scratch, "ngrams")
    first = jobs.ngram_job(spark, articles, out, (5, 7, 10))
    assert first.columns == ["n", "doc_id", "hashes"]

    def files(n):
        return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(out, f"n={n}", "*.parquet"))}

    before5, before10, before7 = files(5), files(10), files(7)
    counts = {r["n"]: r["records"] for r in jobs.ngram_size_rebuild_job(spark, articles, out, 7).collect()}
    assert files(5) == before5 and files(10) == before10
    assert set(files(7)) != set(before7)
    assert set(counts) == {5, 7, 10}
    one = store.read_ngrams(spark, out).where("n = 5").select("_metadata.file_path").distinct()
    assert all("/n=5/" in r[0] for r in one.collect())


def test_rerun_drops_sizes_without_records(spark, scratch):
    """An article that shrank to six words keeps no record of longer n-grams."""
    articles, out = os.path.join(scratch, "articles"), os.path.join(scratch, "ngrams")
    for words, sizes in ((12, {5, 7, 10}), (6, {5})):
        text = " ".join(f"w{i}" for i in range(words))
        spark.createDataFrame([(1, "a", text)], DDL).write.mode("overwrite").parquet(articles)
        assert {r.n for r in jobs.ngram_job(spark, articles, out, (5, 7, 10)).collect()} == sizes


def test_merges_continue_from_their_own_output(spark, odd, scratch):
    snapshot, feed = f"{odd}/index_snapshot.parquet", f"{odd}/posting_upserts.parquet"
    once = jobs.index_merge_job(spark, snapshot, feed, f"{scratch}/once", f"{scratch}/q")
    log = jobs.index_continued_merge_job(spark, snapshot, feed, f"{scratch}/monthly").orderBy("month").collect()
    assert [str(r.month) for r in log] == ["2026-10-01", "2026-11-01", "2026-12-01"]
    last = store.read_postings(spark, f"{scratch}/monthly/2026-12")
    assert last.exceptAll(once).isEmpty() and once.exceptAll(last).isEmpty()
    start = store.read_postings(spark, f"{scratch}/monthly/start").count()
    assert start + sum(r.new_postings for r in log) == log[-1].postings == once.count()
    again = jobs.index_merge_job(spark, f"{scratch}/monthly/2026-12", feed, f"{scratch}/again", f"{scratch}/q")
    assert again.count() == once.count()


def test_compaction_changes_no_posting(spark, odd, scratch):
    merged = jobs.index_merge_job(spark, f"{odd}/index_snapshot.parquet", f"{odd}/posting_upserts.parquet", f"{scratch}/m", f"{scratch}/q")
    got = jobs.index_compaction_job(spark, f"{scratch}/m", f"{scratch}/c")
    rows = got.drop("file")
    assert rows.exceptAll(merged).isEmpty() and merged.exceptAll(rows).isEmpty()
    ranges = got.groupBy("file").agg({"term": "min", "doc_id": "count"}).toDF("file", "a", "b").orderBy("file").collect()
    files = len(glob.glob(f"{scratch}/m/part-*"))
    assert [r.file for r in ranges] == list(range(len(ranges))) and len(ranges) < files
    last = None
    for r in got.groupBy("file").agg({"term": "min"}).toDF("file", "low").join(
            got.groupBy("file").agg({"term": "max"}).toDF("file", "high"), "file").orderBy("file").collect():
        assert last is None or last.encode() <= r.low.encode()
        last = r.high


def test_failed_rebuild_keeps_old_ngrams(spark, scratch):
    """Records made up for the test; one of the new ones can't be computed."""
    def records(rows):
        return spark.createDataFrame(rows, schemas.NGRAMS)

    old = records([(5, 1, [("a", [0])]), (7, 1, [("b", [0])])])
    store.write_ngrams(old, scratch, (5, 7))
    broken = records([(5, 2, [("c", [0])])]).withColumn("doc_id", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        store.write_ngrams(broken, scratch, (5, 7))
    assert sorted(map(str, store.read_ngrams(spark, scratch).collect())) == sorted(map(str, old.collect()))
    store.write_ngrams(records([(5, 2, [("c", [0])])]), scratch, (5, 7))
    assert [(r.n, r.doc_id) for r in store.read_ngrams(spark, scratch).collect()] == [(5, 2)]


def test_ngram_records_are_packed_well(spark, scratch):
    records = spark.createDataFrame([(5, 1, [("a", [0])])], schemas.NGRAMS)
    store.write_ngrams(records, scratch, (5,))
    assert glob.glob(f"{scratch}/n=5/*.zstd.parquet")


def test_records_are_not_sorted_to_be_written(scratch):
    """Whole records, sorted by size, would spill once they outgrow a task's memory."""
    script = """
import sys
from pagelex.session import build_session
from pagelex.sources import store
spark = build_session("local[1]", 1, extra={"spark.eventLog.enabled": "true", "spark.eventLog.dir": sys.argv[1],
                                            "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
                                            # Anything that is sorted spills.
                                            "spark.shuffle.spill.numElementsForceSpillThreshold": "1"})
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
before = spark.conf.get(OPEN_FILES)
rows = [(n, d, [("a", [0])]) for d in range(3) for n in (5, 7)]
store.write_ngrams(spark.createDataFrame(rows, "n int, doc_id bigint, hashes array<struct<hash:string,occurs:array<int>>>"), sys.argv[1] + "/ngrams", (5, 7))
assert spark.conf.get(OPEN_FILES) == before
assert store.read_ngrams(spark, sys.argv[1] + "/ngrams").count() == 6
spark.stop()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(store.__file__)))
    subprocess.run([sys.executable, "-c", script, scratch], check=True, env=os.environ | {"PYTHONPATH": os.path.dirname(root)})
    (log,) = glob.glob(f"{scratch}/local-*")
    with open(log) as events:
        tasks = [e["Task Metrics"] for e in map(json.loads, events) if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Bytes Written"] for t in tasks) > 0
    assert sum(t["Memory Bytes Spilled"] for t in tasks) == 0
