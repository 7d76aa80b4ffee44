"""Where the jobs find their input tables inside one folder of tables.

A folder of tables holds one Parquet file (or folder) per table, named
after the table: ``article_store.parquet``, ``posting_upserts.parquet`` and
so on. Every reader goes through an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelex.sources import store


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.scan_documents(spark, table_path(tables_dir, "article_store"))


def upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_upserts(spark, table_path(tables_dir, "posting_upserts"))


def index_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_index_snapshot(spark, table_path(tables_dir, "index_snapshot"))


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_lookup_requests(spark, table_path(tables_dir, "lookup_requests"))


def suspect_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_suspect_texts(spark, table_path(tables_dir, "suspect_texts"))


def dump_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw page elements as kept in a table: (seq, dump_file, xml)."""
    return spark.read.schema("seq BIGINT, dump_file STRING, xml STRING").parquet(
        table_path(tables_dir, "dump_pages"))


def deletion_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles deleted and restored: (log_id, logged_at, action, doc_id)."""
    return spark.read.schema("log_id BIGINT, logged_at TIMESTAMP, action STRING, doc_id BIGINT").parquet(
        table_path(tables_dir, "deletion_log"))
