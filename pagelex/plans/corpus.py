"""Queries over the stored articles: tokens, the index and its statistics.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected. The index these queries read is the one
``index_job`` builds: flat postings of every stored article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelex.functions import text as tx
from pagelex.operators import index as ix
from pagelex.operators import tokens as tk
from pagelex.plans import tables
from pagelex.sources import store

# Stop words used by the index-key query: the three most common German
# articles and conjunctions.
EXAMPLE_STOP_WORDS = ("der", "die", "und")
# Parameters of the single-word, several-word and prefix lookups.
LOOKUP_WORD = "Der"
LOOKUP_WORDS = ("Der", "und", "ÜBER", "UND", "nichtvorhanden")
LOOKUP_PREFIX = "Sch"


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.project_document_text(tables.articles(spark, tables_dir))


def article_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat positional index of all stored articles."""
    return ix.build_postings(_texts(spark, tables_dir))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored articles, read with an explicit schema."""
    return tables.articles(spark, tables_dir)


def project_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored article reduced to (doc_id, text); titles are not indexed."""
    return store.project_document_text(tables.articles(spark, tables_dir))


def display_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible words of each stored text, case kept, numbered by position."""
    return tk.display_tokens(_texts(spark, tables_dir))


def view_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored text's tokens with their character ranges."""
    return tk.view_index(tk.by_document(_texts(spark, tables_dir)))


def index_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to index, with stop words dropped after numbering."""
    return tk.index_keys(_texts(spark, tables_dir), EXAMPLE_STOP_WORDS)


def document_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored article, every term with its positions, sorted by term."""
    return ix.postings_per_document(article_postings(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested entry per term across all stored articles."""
    return ix.nest_postings(article_postings(spark, tables_dir), distinct=False)


def lookup_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings of one word."""
    return ix.document_postings(ix.lookup_term(tk.index_keys(_texts(spark, tables_dir)), LOOKUP_WORD))


def lookup_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries found for a set of words, with their sizes."""
    return ix.lookup_terms(ix.document_postings(ix.having_terms(tk.index_keys(_texts(spark, tables_dir)), LOOKUP_WORDS)), LOOKUP_WORDS)


def prefix_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose word starts with a prefix (type-ahead)."""
    return ix.prefix_lookup(ix.document_postings(ix.having_prefix(tk.index_keys(_texts(spark, tables_dir)), LOOKUP_PREFIX)), LOOKUP_PREFIX)


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and collection frequency of every indexed word."""
    return ix.text_term_statistics(_texts(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` words that occur in the most articles.

    ``orderBy(...).limit(k)`` plans as a top-k per task and a merge of
    those, so no task sorts the whole vocabulary.
    """
    stats = ix.text_term_statistics(_texts(spark, tables_dir))
    order = [F.col("df").desc(), F.col("cf").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "term", "df", "cf")


def stopword_candidates(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Words held by at least ``min_share`` of the articles with a token."""
    texts = _texts(spark, tables_dir)
    n_docs = texts.where(F.col("text").rlike(tx.TOKEN_PATTERN)).count()
    stats = ix.text_term_statistics(texts)
    return (stats.where(F.col("df") >= F.lit(min_share) * n_docs)
            .select("term", "df", (F.col("df") / n_docs).cast("double").alias("share")))


def document_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every stored article in characters, tokens and distinct words."""
    return tk.document_statistics(tables.articles(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of article token counts."""
    return tk.token_count_quantiles(tables.articles(spark, tables_dir))


def markup_residue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles whose text still carries wiki markup."""
    return tk.markup_residue(tables.articles(spark, tables_dir))


def exact_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored articles whose texts are exactly identical."""
    from pagelex.operators import duplicates
    return duplicates.exact_duplicate_texts(tables.articles(spark, tables_dir))


# SQL for DuckDB over the same tables (views named after them), stating
# what the queries above return. DuckDB's lower() maps İ to a bare i and
# never produces a final sigma, so the term expression spells out the
# Unicode default full mapping for those two letters.
TERM_OF_TOKEN_SQL = (r"lower(regexp_replace(replace({t}, 'İ', 'i' || chr(775)), "
                     r"'(\p{{L}}\p{{M}}*)Σ(\p{{M}}*)$', '\1ς\2'))")
TOKENS_SQL = r"""
  SELECT doc_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+') AS t FROM article_store)
"""
POSTINGS_SQL = f"""
  SELECT term, doc_id, list_sort(list(pos)) AS positions
  FROM (SELECT doc_id, pos, {TERM_OF_TOKEN_SQL.format(t='token')} AS term FROM ({TOKENS_SQL}))
  GROUP BY term, doc_id
"""
TERM_STATISTICS_SQL = f"""
  SELECT term, count(*) AS df, sum(len(positions)) AS cf FROM ({POSTINGS_SQL}) GROUP BY term
"""
SCAN_DOCUMENTS_SQL = "SELECT doc_id, title, text FROM article_store"
PROJECT_DOCUMENT_TEXT_SQL = "SELECT doc_id, text FROM article_store"
DISPLAY_TOKENS_SQL = f"SELECT doc_id, pos, token FROM ({TOKENS_SQL})"
INDEX_KEYS_SQL = f"""
  SELECT doc_id, pos, term FROM (
    SELECT doc_id, pos, {TERM_OF_TOKEN_SQL.format(t='token')} AS term FROM ({TOKENS_SQL}))
  WHERE term NOT IN ('der', 'die', 'und')
"""
TOP_TERMS_SQL = f"""
  SELECT CAST(row_number() OVER (ORDER BY df DESC, cf DESC, term) AS INTEGER) AS rank, term, df, cf
  FROM ({TERM_STATISTICS_SQL}) ORDER BY df DESC, cf DESC, term LIMIT 100
"""
STOPWORD_CANDIDATES_SQL = f"""
  WITH s AS ({TERM_STATISTICS_SQL}),
       n AS (SELECT count(DISTINCT doc_id) AS n FROM ({POSTINGS_SQL}))
  SELECT term, df, df / n AS share FROM s, n WHERE df * 2 >= n
"""
LOOKUP_TERM_SQL = f"SELECT term, doc_id, positions FROM ({POSTINGS_SQL}) WHERE term = 'der'"
LOOKUP_TERMS_SQL = f"""
  SELECT term, count(*) AS documents, sum(len(positions)) AS occurrences FROM ({POSTINGS_SQL})
  WHERE term IN ('der', 'und', 'über', 'nichtvorhanden') GROUP BY term
"""
PREFIX_LOOKUP_SQL = f"""
  SELECT term, count(*) AS documents, sum(len(positions)) AS occurrences FROM ({POSTINGS_SQL})
  WHERE starts_with(term, 'sch') GROUP BY term
"""
DOCUMENT_STATISTICS_SQL = f"""
  SELECT a.doc_id, CAST(coalesce(length(a.text), 0) AS BIGINT) AS chars,
         CAST(coalesce(t.tokens, 0) AS INTEGER) AS tokens,
         CAST(coalesce(t.distinct_terms, 0) AS INTEGER) AS distinct_terms,
         CAST(coalesce(t.longest, 0) AS INTEGER) AS longest_token
  FROM article_store a LEFT JOIN (
    SELECT doc_id, count(*) AS tokens,
           count(DISTINCT {TERM_OF_TOKEN_SQL.format(t='token')}) AS distinct_terms,
           max(length(token)) AS longest
    FROM ({TOKENS_SQL}) GROUP BY doc_id) t ON a.doc_id = t.doc_id
"""
EXACT_DUPLICATE_TEXTS_SQL = """
  SELECT min(doc_id) AS first_doc, list_sort(list(doc_id)) AS doc_ids, CAST(count(*) AS INTEGER) AS copies
  FROM article_store WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING count(*) >= 2
"""
