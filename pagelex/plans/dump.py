"""Checks on a dump whose page elements are kept in a table.

A table of page elements (``seq, dump_file, xml``: each ``<page>`` element
exactly as it stands in its dump file) can be checked without assembling
the files: every element is parsed on its own, with the same parser the
dump reader uses. These queries validate a dump before extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelex.functions import text as tx
from pagelex.operators import index as ix
from pagelex.operators import links as li
from pagelex.operators import pages as pg
from pagelex.plans import tables
from pagelex.session import work_dir
from pagelex.sources import dump


def parsed_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.parse_pages(tables.dump_elements(spark, tables_dir))


def quarantine(pages: DataFrame, path: str) -> DataFrame:
    """Write the corrupt elements (with their text and reason) to ``path``
    and return (seq, dump_file, reason) read back from it."""
    (pg.corrupt(pages).select("seq", "dump_file", "reason", F.col("xml").alias("text"))
     .write.mode("overwrite").parquet(path))
    return pages.sparkSession.read.parquet(path).select("seq", "dump_file", "reason")


def corrupt_pages_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable page elements set aside with a reason."""
    return quarantine(parsed_elements(spark, tables_dir), work_dir(spark, "quarantine"))


def conflicting_page_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ids that occur with different content."""
    return pg.conflicting_ids(parsed_elements(spark, tables_dir))


def dump_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file counts of corrupt, off-namespace, redirect, empty,
    repeated and conflicting elements."""
    return pg.validation_report(parsed_elements(spark, tables_dir), order_col="seq")


def filter_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-namespace pages of the dump, redirects included."""
    return pg.filter_namespace(parsed_elements(spark, tables_dir)).select("id", "title", "redirect")


def project_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, title and last revision text of each main-namespace page."""
    return pg.project_articles(parsed_elements(spark, tables_dir))


def clean_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw wikitext of each main-namespace page with its cleaned text."""
    arts = pg.project_articles(parsed_elements(spark, tables_dir))
    return arts.select("doc_id", "raw_text", tx.clean_markup("raw_text").alias("text"))


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each redirect article with the article its redirect names."""
    pages = parsed_elements(spark, tables_dir)
    # Titles are all that is needed, so no text goes through the shuffle.
    articles, _ = pg.unique_articles(pg.slim_pages(pages).withColumn("raw_text", F.lit("")))
    return pg.redirect_targets(pages, articles)


def redirect_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect chains followed to their final article."""
    return pg.resolve_redirects(redirect_targets(spark, tables_dir))


def redirect_alias_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of redirect titles as postings of the articles they lead to."""
    targets = redirect_targets(spark, tables_dir).checkpoint()
    final = pg.resolve_redirects(targets).where("final_id is not null").select(F.col("doc_id").alias("alias_id"), F.col("final_id").alias("doc_id"))
    words = ix.build_postings(targets.select("doc_id", F.col("title").alias("text"))).withColumnRenamed("doc_id", "alias_id")
    return words.join(final, "alias_id").select("term", "alias_id", "doc_id", "positions")


def link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles ranked by the links between them."""
    path = work_dir(spark, "linked-texts")
    pages = parsed_elements(spark, tables_dir)
    pg.unique_articles(pages)[0].write.parquet(path)
    articles = spark.read.parquet(path)
    targets = pg.redirect_targets(pages, articles)
    links = li.article_links(articles, pg.resolve_redirects(targets).select("doc_id", "final_id")).checkpoint()
    return li.link_rank(articles.join(targets, "doc_id", "left_anti"), links)


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each revision of an article changed, word by word."""
    pages = parsed_elements(spark, tables_dir)
    articles, _ = pg.unique_articles(pg.slim_pages(pages).withColumn("raw_text", F.lit("")))
    return pg.revision_changes(pages, articles)
