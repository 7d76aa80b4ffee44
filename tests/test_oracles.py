"""Queries compared with SQL stating their results, run by DuckDB."""

import datetime
import math

import duckdb
import pytest

from pagelex.plans import corpus, feed, ngrams, stored

TABLES = ("article_store", "posting_upserts", "index_snapshot", "lookup_requests", "suspect_texts")

CASES = [
    ("scan_documents", corpus.scan_documents, corpus.SCAN_DOCUMENTS_SQL),
    ("project_document_text", corpus.project_document_text, corpus.PROJECT_DOCUMENT_TEXT_SQL),
    ("display_tokens", corpus.display_tokens, corpus.DISPLAY_TOKENS_SQL),
    ("index_keys", corpus.index_keys, corpus.INDEX_KEYS_SQL),
    ("term_statistics", corpus.term_statistics, corpus.TERM_STATISTICS_SQL),
    ("top_terms", corpus.top_terms, corpus.TOP_TERMS_SQL),
    ("stopword_candidates", corpus.stopword_candidates, corpus.STOPWORD_CANDIDATES_SQL),
    ("lookup_term", corpus.lookup_term, corpus.LOOKUP_TERM_SQL),
    ("lookup_terms", corpus.lookup_terms, corpus.LOOKUP_TERMS_SQL),
    ("prefix_lookup", corpus.prefix_lookup, corpus.PREFIX_LOOKUP_SQL),
    ("document_statistics", corpus.document_statistics, corpus.DOCUMENT_STATISTICS_SQL),
    ("exact_duplicate_texts", corpus.exact_duplicate_texts, corpus.EXACT_DUPLICATE_TEXTS_SQL),
    ("index_job", stored.index_job, stored.INDEX_JOB_SQL),
    ("normalize_terms", feed.normalize_terms, feed.NORMALIZE_TERMS_SQL),
    ("flatten_postings", feed.flatten_postings, feed.FLATTEN_POSTINGS_SQL),
    ("posting_sizes", feed.posting_sizes, feed.POSTING_SIZES_SQL),
    ("orphan_postings", feed.orphan_postings, feed.ORPHAN_POSTINGS_SQL),
    ("upsert_feed_quality", feed.upsert_feed_quality, feed.UPSERT_FEED_QUALITY_SQL),
    ("ngram_hashes", ngrams.ngram_hashes, ngrams.NGRAM_HASHES_SQL),
    ("skip_short_documents", ngrams.skip_short_documents, ngrams.SKIP_SHORT_DOCUMENTS_SQL),
    ("multi_size_ngrams", ngrams.multi_size_ngrams, ngrams.MULTI_SIZE_NGRAMS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, odd, which, name, query, sql):
    folder = odd if which == "odd" else f"{data_dir}/{which}"
    got = query(spark, folder)
    con = duck(folder)
    expected = con.execute(sql)
    cols = [d[0] for d in expected.description]
    assert got.columns == cols
    want = sorted((tuple(norm(x) for x in r) for r in expected.fetchall()), key=repr)
    have = sorted((tuple(norm(x) for x in r) for r in got.collect()), key=repr)
    assert len(have) == len(want)
    assert have == want
