"""Queries over the hashed word n-grams of the stored articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelex.operators import ngrams as ng
from pagelex.plans import tables
from pagelex.plans.corpus import TERM_OF_TOKEN_SQL
from pagelex.sources import store

FINGERPRINT_SIZE = 5


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.project_document_text(tables.articles(spark, tables_dir))


def ngram_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5-gram occurrence of each stored article with its hash."""
    return ng.ngram_rows(ng.term_arrays(_docs(spark, tables_dir)), FINGERPRINT_SIZE)


def forward_reference_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 5-gram hash of an article with the positions where it occurs."""
    sized = ng.with_sizes(ng.term_arrays(_docs(spark, tables_dir)), (FINGERPRINT_SIZE,))
    return ng.forward_reference(ng.hash_occurrences(sized)).drop("n")


def ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's 5-gram table nested as one record for storage."""
    return ng.ngram_records(_docs(spark, tables_dir), (FINGERPRINT_SIZE,)).drop("n")


def winnowed_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few 5-grams per article that still catch every copied run of ten words."""
    return ng.winnowed(_docs(spark, tables_dir), n=5, window=6)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that stand side by side far more often than chance would have it."""
    return ng.collocations(_docs(spark, tables_dir))



def multi_size_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-gram counts of sizes 5, 7 and 10 per article, one tokenization."""
    return ng.size_counts(_docs(spark, tables_dir))


def skip_short_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which articles are too short for an n-gram record, per size."""
    return ng.short_documents(_docs(spark, tables_dir))


# SQL for DuckDB over the same tables, stating what the queries return.

TERM_ARRAYS_SQL = rf"""
  SELECT doc_id, [{TERM_OF_TOKEN_SQL.format(t='x')} FOR x IN
                  regexp_extract_all(coalesce(text, ''), '[\p{{L}}\p{{M}}\p{{N}}]+')] AS t
  FROM article_store
"""
NGRAM_HASHES_SQL = f"""
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, array_to_string(t[i:i + 4], ' ') AS ngram,
         md5(array_to_string(t[i:i + 4], ' ')) AS hash
  FROM (SELECT doc_id, t, unnest(range(1, len(t) - 3)) AS i FROM ({TERM_ARRAYS_SQL}) WHERE len(t) >= 5)
"""
SKIP_SHORT_DOCUMENTS_SQL = f"""
  SELECT CAST(n AS INTEGER) AS n, doc_id, CAST(len(t) AS INTEGER) AS terms, len(t) >= n AS has_record
  FROM ({TERM_ARRAYS_SQL}), (SELECT unnest([5, 7, 10]) AS n)
"""
MULTI_SIZE_NGRAMS_SQL = f"""
  SELECT CAST(n AS INTEGER) AS n, doc_id, CAST(len(t) - n + 1 AS INTEGER) AS ngrams,
         CAST(len(list_distinct([array_to_string(t[i:i + n - 1], ' ') FOR i IN range(1, len(t) - n + 2)]))
              AS INTEGER) AS distinct_hashes
  FROM ({TERM_ARRAYS_SQL}), (SELECT unnest([5, 7, 10]) AS n) WHERE len(t) >= n
"""
