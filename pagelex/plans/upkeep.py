"""Keeping a corpus current: newer dumps and deleted articles.

A corpus is a folder of three tables with generations (see
``sources.generations``): ``documents`` (doc_id, title, text, source), ``index``
(flat postings) and ``ngrams`` (records of one size). A change costs as much as
the articles it touches, however large the corpus is.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelex.operators import index as ix
from pagelex.operators import ngrams as ng
from pagelex.plans import jobs, tables
from pagelex.session import work_dir
from pagelex.sources import generations, store

STORE, DUMP = "store", "dump"


def create_corpus(articles: DataFrame, corpus_dir: str, n: int = 5) -> None:
    """Start a corpus with (doc_id, title, text) of stored articles."""
    _replace(articles.withColumn("source", F.lit(STORE)), articles, corpus_dir, n)


def _replace(documents: DataFrame, texts: DataFrame, corpus_dir: str, n: int) -> None:
    """Put ``documents`` in place of older ones with their ids. Postings and
    n-grams follow for ``texts``, the part of them with a new text. The documents
    come last: until they are written, a new run finds the same changes again."""
    texts = texts.select("doc_id", "text")
    generations.change(f"{corpus_dir}/index", ix.build_postings(texts), texts, store.write_sorted_postings)
    generations.change(f"{corpus_dir}/ngrams", ng.ngram_records(texts, (n,)), texts, store.write_records)
    generations.change(f"{corpus_dir}/documents", documents.select("doc_id", "title", "text", "source"), documents)


def refresh_corpus(corpus_dir: str, newer: DataFrame, n: int = 5) -> int:
    """Bring a corpus up to date with ``newer`` articles (doc_id, title, text,
    each doc_id once), and return how many of its documents changed.

    Articles that ``newer`` lacks stay. Texts are compared by digest, and a text
    that is the same keeps its postings and n-grams. Null texts equal empty ones.
    """
    spark = newer.sparkSession

    def digest(of: str) -> Column:
        return F.sha2(F.coalesce(F.col(of), F.lit("")), 256)

    known = generations.read(spark, f"{corpus_dir}/documents").select(
        "doc_id", F.struct("title", "source", digest("text").alias("digest")).alias("known"))
    same_text = F.coalesce(F.col("known.digest") == digest("text"), F.lit(False))
    same = same_text & F.col("known.title").eqNullSafe(F.col("title")) & (F.col("known.source") == DUMP)
    changed = (newer.select("doc_id", "title", "text").join(known, "doc_id", "left").where(~same)
               .select("doc_id", "title", "text", F.lit(DUMP).alias("source"), (~same_text).alias("new_text"))
               .persist(StorageLevel.DISK_ONLY))
    try:
        number = changed.count()
        if number:
            _replace(changed, changed.where("new_text"), corpus_dir, n)
    finally:
        changed.unpersist()
    return number


def corpus_sizes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """(doc_id, title, source, tokens, terms, ngrams) of every document: its
    index positions, postings and n-gram occurrences."""
    terms = generations.read(spark, f"{corpus_dir}/index").groupBy("doc_id").agg(
        F.sum(F.size("positions")).alias("tokens"), F.count(F.lit(1)).alias("terms"))
    # Only the positions are read, not the much longer hashes.
    occurrences = F.aggregate("hashes.occurs", F.lit(0), lambda total, occurs: total + F.size(occurs))
    grams = generations.read(spark, f"{corpus_dir}/ngrams", "doc_id bigint, hashes array<struct<occurs:array<int>>>").select("doc_id", occurrences.alias("ngrams"))
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("tokens", "terms", "ngrams")]
    return (generations.read(spark, f"{corpus_dir}/documents").select("doc_id", "title", "source")
            .join(terms, "doc_id", "left").join(grams, "doc_id", "left").select("doc_id", "title", "source", *counts))


def corpus_refresh_job(spark: SparkSession, articles_path: str, dump_path: str, out_dir: str, n: int = 5) -> DataFrame:
    """Stored articles made into a corpus below ``out_dir`` and brought up to
    date with a newer dump; returns its ``corpus_sizes``."""
    corpus_dir = f"{out_dir.rstrip('/')}/corpus"
    create_corpus(store.scan_documents(spark, articles_path), corpus_dir, n)
    newer = jobs.extract_job(spark, dump_path, f"{out_dir.rstrip('/')}/extracted")
    refresh_corpus(corpus_dir, newer, n)
    return corpus_sizes(spark, corpus_dir)


def deleted_articles(log: DataFrame) -> DataFrame:
    """(doc_id) of the articles whose last entry in a log (log_id, action,
    doc_id) is 'delete'. Entries without a doc_id are left out."""
    last = log.where("doc_id is not null").groupBy("doc_id").agg(F.max_by("action", "log_id").alias("action"))
    return last.where("action = 'delete'").select("doc_id")


def delete_from_index(index_path: str, log: DataFrame) -> None:
    """Note the deleted articles of a log beside an index with generations.
    Readers no longer see their postings; the index files stay as they are."""
    nothing = generations.read(log.sparkSession, index_path).where("false")
    generations.change(index_path, nothing, deleted_articles(log))


def index_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged index without the articles that the deletion log removes, read
    after compaction."""
    base = work_dir(spark, "deletions")
    merged = jobs.index_merge_job(spark, tables.table_path(tables_dir, "index_snapshot"), tables.table_path(tables_dir, "posting_upserts"),
                                  f"{base}/merged", f"{base}/quarantine")
    generations.change(f"{base}/index", merged, write=store.write_sorted_postings)
    delete_from_index(f"{base}/index", tables.deletion_log(spark, tables_dir))
    generations.compact(spark, f"{base}/index", f"{base}/compact", store.write_sorted_postings)
    return generations.read(spark, f"{base}/compact")
