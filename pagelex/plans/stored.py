"""Runs of the storing jobs over a folder of tables.

Each function runs one job on the tables in ``tables_dir``, writes into a
fresh folder below the session's checkpoint root (``spark.checkpoint.dir``,
shared by all executors on a cluster) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelex.operators import ngrams as ng
from pagelex.plans import corpus, jobs, tables
from pagelex.plans.corpus import POSTINGS_SQL
from pagelex.session import work_dir
from pagelex.sources import store


def write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles written to a new documents table and read back."""
    out = work_dir(spark, "documents")
    docs = tables.articles(spark, tables_dir)
    store.write_documents(docs, out, mode="overwrite")
    return store.scan_documents(spark, out)


def write_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat index written in disjoint, sorted term ranges and read back."""
    out = work_dir(spark, "index")
    store.write_sorted_postings(corpus.article_postings(spark, tables_dir), out)
    return store.read_postings(spark, out)


def write_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-gram records of sizes 5, 7 and 10 written by size and read back."""
    out = work_dir(spark, "ngrams")
    docs = store.project_document_text(tables.articles(spark, tables_dir))
    store.write_ngrams(ng.ngram_records(docs, ng.DEFAULT_SIZES), out, ng.DEFAULT_SIZES)
    return store.read_ngrams(spark, out)


def index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional inverted index of all stored articles."""
    return jobs.index_job(spark, tables.table_path(tables_dir, "article_store"), work_dir(spark, "index"))


def ngram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed 5-, 7- and 10-gram records of all stored articles."""
    return jobs.ngram_job(spark, tables.table_path(tables_dir, "article_store"), work_dir(spark, "ngrams"))


def index_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upsert feed merged into the stored index snapshot."""
    base = work_dir(spark, "merge")
    return jobs.index_merge_job(
        spark, tables.table_path(tables_dir, "index_snapshot"),
        tables.table_path(tables_dir, "posting_upserts"),
        f"{base}/index", f"{base}/quarantine")


def index_continued_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month of the upsert feed added to the index snapshot."""
    return jobs.index_continued_merge_job(
        spark, tables.table_path(tables_dir, "index_snapshot"),
        tables.table_path(tables_dir, "posting_upserts"), work_dir(spark, "monthly-merge"))


def index_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged index rewritten into fewer files, with each posting's file."""
    base = work_dir(spark, "compaction")
    jobs.index_merge_job(
        spark, tables.table_path(tables_dir, "index_snapshot"),
        tables.table_path(tables_dir, "posting_upserts"), f"{base}/merged", f"{base}/quarantine")
    return jobs.index_compaction_job(spark, f"{base}/merged", f"{base}/compact")


def index_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the stored articles as JSON lines."""
    return jobs.index_export_job(spark, tables.table_path(tables_dir, "article_store"),
                                 work_dir(spark, "export"))


__all__ = ["write_documents", "write_index", "write_ngrams", "index_job", "ngram_job",
           "index_merge_job", "index_continued_merge_job", "index_compaction_job", "index_export_job"]


# SQL for DuckDB stating what the storing runs read back.

INDEX_JOB_SQL = f"SELECT term, doc_id, positions FROM ({POSTINGS_SQL})"
WRITE_INDEX_SQL = INDEX_JOB_SQL
WRITE_DOCUMENTS_SQL = "SELECT doc_id, title, text FROM article_store"
