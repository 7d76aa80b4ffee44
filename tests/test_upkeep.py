import os

import pytest
from pyspark.sql import functions as F

from pagelex.operators import index as ix
from pagelex.operators import ngrams as ng
from pagelex.plans import jobs, stored, tables, upkeep
from pagelex.sources import generations

ARTICLES = "doc_id bigint, title string, text string"


def rows(df):
    return sorted(map(str, df.collect()))


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}


def test_refreshed_corpus_equals_one_built_afresh(spark, scratch):
    """Articles made up for the test: one changed, one renamed, one the same, one
    emptied, one new and one that the newer dump lacks."""
    old = spark.createDataFrame([(1, "a", "eins zwei drei vier fünf sechs"), (2, "b", "der Hund bellt heute sehr laut"),
                                 (3, "c", "bleibt wie es ist und war"), (4, "d", "geht ganz weg aus dem Text"), (5, "e", None), (6, "f", "nur im Bestand")], ARTICLES)
    new = spark.createDataFrame([(1, "a", "eins zwei drei vier fünf sieben"), (2, "B", "der Hund bellt heute sehr laut"),
                                 (3, "c", "bleibt wie es ist und war"), (4, "d", ""), (5, "e", ""), (7, "g", "neu neu neu neu neu neu")], ARTICLES)
    upkeep.create_corpus(old, scratch)
    before = files(f"{scratch}/index/rows")
    assert upkeep.refresh_corpus(scratch, new) == 6
    assert before < files(f"{scratch}/index/rows")
    documents = generations.read(spark, f"{scratch}/documents")
    assert rows(documents.select("doc_id", "title", "text", "source")) == rows(
        new.withColumn("source", F.lit("dump")).unionByName(old.where("doc_id = 6").withColumn("source", F.lit("store"))))
    postings, records = generations.read(spark, f"{scratch}/index"), generations.read(spark, f"{scratch}/ngrams")
    assert rows(postings.select("term", "doc_id", "positions")) == rows(ix.build_postings(documents))
    assert rows(records.select("n", "doc_id", "hashes")) == rows(ng.ngram_records(documents, (5,)).select("n", "doc_id", "hashes"))
    # The same texts keep their postings: only changed and new ones were written.
    latest = spark.read.parquet(f"{scratch}/index/rows/generation=1")
    assert {r.doc_id for r in latest.select("doc_id").distinct().collect()} == {1, 7}
    everything = files(scratch)
    assert upkeep.refresh_corpus(scratch, new) == 0 and files(scratch) == everything
    sizes = {r.doc_id: (r.source, r.tokens, r.terms, r.ngrams) for r in upkeep.corpus_sizes(spark, scratch).collect()}
    assert sizes == {1: ("dump", 6, 6, 2), 2: ("dump", 6, 6, 2), 3: ("dump", 6, 6, 2), 4: ("dump", 0, 0, 0), 5: ("dump", 0, 0, 0),
                     6: ("store", 3, 3, 0), 7: ("dump", 6, 1, 2)}


def test_interrupted_change_is_not_seen(spark, scratch):
    table = spark.createDataFrame([(1, "x"), (2, "y")], "doc_id bigint, value string")
    generations.change(scratch, table)
    table.write.parquet(f"{scratch}/rows/generation=1")
    table.select("doc_id").write.parquet(f"{scratch}/deleted/generation=1")
    assert rows(generations.read(spark, scratch)) == rows(table)
    generations.change(scratch, table.where("doc_id = 1").withColumn("value", F.lit("z")), table)
    assert [tuple(r) for r in generations.read(spark, scratch).collect()] == [(1, "z")]
    with pytest.raises(ValueError):
        generations.compact(spark, scratch, scratch)
    with pytest.raises(ValueError):
        generations.read(spark, f"{scratch}/none")


def test_deleted_articles_leave_the_index(spark, tiny, odd, scratch):
    for number, folder in enumerate((tiny, odd)):
        last = {}
        for r in sorted(tables.deletion_log(spark, folder).where("doc_id is not null").collect()):
            last[r.doc_id] = r.action
        gone = [d for d, action in last.items() if action == "delete"]
        merged = stored.index_merge_job(spark, folder).persist()
        want = merged.where(~F.col("doc_id").isin(gone))
        assert 0 < want.count() < merged.count()
        path = f"{scratch}/{number}"
        generations.change(path, merged)
        before = files(f"{path}/rows/generation=0")
        for _ in range(2):
            upkeep.delete_from_index(path, tables.deletion_log(spark, folder))
            seen = generations.read(spark, path)
            assert seen.exceptAll(want).isEmpty() and want.exceptAll(seen).isEmpty()
        assert files(f"{path}/rows/generation=0") == before
        compacted = upkeep.index_tombstones(spark, folder)
        assert compacted.exceptAll(want).isEmpty() and want.exceptAll(compacted).isEmpty()


def test_records_of_a_corpus_are_small_to_write_and_read(spark, scratch):
    articles = spark.createDataFrame([(1, "a", "eins zwei drei vier fünf sechs")], ARTICLES)
    upkeep.create_corpus(articles, scratch)
    written = [f for f in files(f"{scratch}/ngrams/rows") if f.endswith(".parquet")]
    assert written and all(f.endswith(".zstd.parquet") for f in written)
    # Counting n-grams takes their positions, not their hashes.
    assert reads_positions_only(upkeep.corpus_sizes(spark, scratch))


def test_corpus_build_counts_ngrams_by_their_positions(spark, scratch):
    with open(f"{scratch}/dump.xml", "w") as dump:
        dump.write("<mediawiki><page><title>A</title><ns>0</ns><id>1</id><revision><id>1</id>"
                   "<text>eins zwei drei vier fünf sechs</text></revision></page></mediawiki>")
    built = jobs.corpus_build_job(spark, f"{scratch}/dump.xml", f"{scratch}/out")
    assert [tuple(r) for r in built.collect()] == [(1, 6, 6, 2)]
    assert reads_positions_only(built)


def reads_positions_only(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "array<struct<occurs:array<int>>>" in plan and "struct<hash:" not in plan
