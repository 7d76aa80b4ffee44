"""Checks and summaries of the posting upsert feed.

A feed row is (batch_id, term, doc_id, positions, sent_at). Batch ``b``
covers the hour starting at ``FEED_EPOCH`` plus ``b - 1`` hours.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelex.functions import text as tx

# Start of the hour of batch 1 (UTC).
FEED_EPOCH = datetime(2026, 10, 1, tzinfo=UTC)
ROW_FIELDS = ("term", "doc_id", "positions", "sent_at")


def batch_start(batch_id: str = "batch_id", epoch: datetime = FEED_EPOCH):
    """Timestamp at which batch ``batch_id`` begins. It is counted in seconds,
    so the session's time zone has no part in it."""
    return F.timestamp_seconds(F.lit(int(epoch.timestamp())) + (F.col(batch_id) - 1) * 3600)


def batch_day(batch_id: str = "batch_id", epoch: datetime = FEED_EPOCH):
    """UTC date of the hour of batch ``batch_id``; the epoch is a midnight."""
    return F.date_add(F.lit(epoch.date()), F.floor((F.col(batch_id) - 1) / 24).cast("int"))


def normalize_terms(upserts: DataFrame) -> DataFrame:
    """(raw, term, rows): every distinct raw spelling with its lowercase
    term and how many feed rows carry it."""
    return (upserts.where(F.col("term").isNotNull())
            .groupBy(F.col("term").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", tx.term("raw").alias("term"), "rows"))


def feed_quality(upserts: DataFrame) -> DataFrame:
    """Per batch: rows, rows with a null field, in-batch repeats, replays of
    rows seen in an earlier batch, and rows sent before the batch's hour.

    Rows compare on all fields but batch_id, nulls equal. The feed is
    hash-partitioned once on those fields; counting per (row, batch) and the
    first batch of each row then run in place, and only per-batch partial
    sums cross the second shuffle.
    """
    fields = list(ROW_FIELDS)
    per = (upserts.repartition(*fields)
           .groupBy(*fields, "batch_id").agg(F.count(F.lit(1)).alias("c")))
    per = per.withColumn("first", F.min("batch_id").over(Window.partitionBy(*fields)))
    null_row = F.col("term").isNull() | F.col("doc_id").isNull() | F.col("positions").isNull()
    late = F.col("sent_at") < batch_start()
    return per.groupBy("batch_id").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.sum(F.when(null_row, F.col("c")).otherwise(0)).cast("bigint").alias("null_rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.sum(F.when(F.col("first") < F.col("batch_id"), 1).otherwise(0)).cast("bigint").alias("replays"),
        F.sum(F.when(late, F.col("c")).otherwise(0)).cast("bigint").alias("late"),
    )


def orphan_postings(upserts: DataFrame, articles: DataFrame) -> DataFrame:
    """Feed doc_ids that no stored article has: rows and distinct terms.

    The anti join keeps only orphan rows before grouping; adaptive
    execution broadcasts the id side when it is small enough and splits a
    skewed doc_id otherwise.
    """
    ids = articles.select("doc_id")
    orphans = upserts.where(F.col("doc_id").isNotNull()).join(ids, "doc_id", "left_anti")
    return orphans.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(tx.term("term")).cast("bigint").alias("terms"))


def distinct_terms_per_day(upserts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, distinct_terms): HyperLogLog++ estimate of distinct lowercase
    terms per UTC day of the batch hour. Relative standard deviation
    ``rsd``; partial sketches merge across tasks, so no term is shuffled."""
    return (upserts.where(F.col("term").isNotNull())
            .groupBy(batch_day().alias("day"))
            .agg(F.approx_count_distinct(tx.term("term"), rsd).cast("double").alias("distinct_terms")))


def heavy_terms(upserts: DataFrame, k: int = 100, report_share: float = 0.006, tracked: int = 20_000) -> DataFrame:
    """(term, estimate): the heaviest lowercase terms by row count.

    Every task sums its rows up in a sketch that tracks ``tracked`` terms, and
    the sketches merge; no term is shuffled. An estimate is off by less than
    four rows in ``tracked``. At most ``k`` terms are reported, each with an
    estimated share of ``report_share`` or more.
    """
    found = upserts.where(F.col("term").isNotNull()).agg(
        F.expr(f"approx_top_k(lower(term), {int(k)}, {int(tracked)})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= report_share * F.col("n"))
            .select(F.col("item").alias("term"), F.col("count").alias("estimate")))
