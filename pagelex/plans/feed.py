"""Queries over the posting upsert feed and the stored index snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelex.operators import feed as fd
from pagelex.operators import index as ix
from pagelex.plans import corpus, jobs, tables
from pagelex.session import work_dir


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw spelling of the feed with its lowercase term and row count."""
    return fd.normalize_terms(tables.upserts(spark, tables_dir))


def upsert_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch counts of null fields, repeats, replays and late rows."""
    return fd.feed_quality(tables.upserts(spark, tables_dir))


def orphan_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserted postings pointing at articles the store does not hold."""
    return fd.orphan_postings(tables.upserts(spark, tables_dir), tables.articles(spark, tables_dir))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words of the feed per day."""
    return fd.distinct_terms_per_day(tables.upserts(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heaviest words of the feed by row count, from small summaries."""
    return fd.heavy_terms(tables.upserts(spark, tables_dir))


def upsert_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed applied to an empty index, as nested entries."""
    return ix.upsert_index(tables.upserts(spark, tables_dir))


def flatten_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored nested index as one row per word and posting."""
    return ix.flatten_index(tables.index_snapshot(spark, tables_dir))


def posting_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and positions per stored index entry."""
    return ix.posting_sizes(tables.index_snapshot(spark, tables_dir))


def export_index_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index written as JSON lines, order as stored, and read back."""
    return jobs.export_json_lines(tables.index_snapshot(spark, tables_dir), work_dir(spark, "snapshot-json"))


def index_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshot against an index rebuilt from the stored articles."""
    snap = ix.flatten_index(tables.index_snapshot(spark, tables_dir))
    return ix.reconcile(snap, corpus.article_postings(spark, tables_dir))


# SQL for DuckDB over the same tables, stating what the queries return.
NORMALIZE_TERMS_SQL = r"""
  SELECT term AS raw,
         lower(regexp_replace(replace(term, 'İ', 'i' || chr(775)), '(\p{L}\p{M}*)Σ(\p{M}*)$', '\1ς\2')) AS term,
         count(*) AS rows
  FROM posting_upserts WHERE term IS NOT NULL GROUP BY term
"""
FLATTEN_POSTINGS_SQL = """
  SELECT term, p.doc_id AS doc_id, p.positions AS positions
  FROM (SELECT term, unnest(doc_list) AS p FROM index_snapshot)
"""
POSTING_SIZES_SQL = """
  SELECT term, CAST(len(doc_list) AS INTEGER) AS postings,
         CAST(coalesce(list_sum([len(p.positions) FOR p IN doc_list]), 0) AS BIGINT) AS positions,
         CAST(coalesce(list_max([len(p.positions) FOR p IN doc_list]), 0) AS INTEGER) AS max_positions,
         CAST(len([p FOR p IN doc_list IF len(p.positions) = 0]) AS INTEGER) AS empty_postings
  FROM index_snapshot
"""
ORPHAN_POSTINGS_SQL = r"""
  SELECT doc_id, count(*) AS rows,
         count(DISTINCT lower(regexp_replace(replace(term, 'İ', 'i' || chr(775)), '(\p{L}\p{M}*)Σ(\p{M}*)$', '\1ς\2'))) AS terms
  FROM posting_upserts
  WHERE doc_id IS NOT NULL AND doc_id NOT IN (SELECT doc_id FROM article_store)
  GROUP BY doc_id
"""
UPSERT_FEED_QUALITY_SQL = """
  WITH r AS (
    SELECT batch_id, term, doc_id, positions, sent_at,
           min(batch_id) OVER (PARTITION BY term, doc_id, positions, sent_at) AS first
    FROM posting_upserts),
  d AS (SELECT DISTINCT batch_id, term, doc_id, positions, sent_at, first FROM r)
  SELECT b.batch_id, b.rows, b.null_rows, b.rows - d.n AS repeats, d.replays, b.late
  FROM (SELECT batch_id, count(*) AS rows,
               count(*) FILTER (WHERE term IS NULL OR doc_id IS NULL OR positions IS NULL) AS null_rows,
               count(*) FILTER (WHERE sent_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
                                                 + to_hours(batch_id - 1)) AS late
        FROM posting_upserts GROUP BY batch_id) b
  JOIN (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE first < batch_id) AS replays
        FROM d GROUP BY batch_id) d ON b.batch_id = d.batch_id
"""
