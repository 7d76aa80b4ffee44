"""Streaming jobs over the posting upsert feed and lookup requests.

Every job reads a folder of Parquet files as a stream (one file or folder
per arriving batch, taken in name order), keeps its progress and state in a
checkpoint folder and writes through ``foreachBatch`` into one sub-folder
per micro-batch id (``epoch=N``). A micro-batch that is run again after a
failure overwrites its own sub-folder, so the sink is idempotent and a
restart neither loses nor duplicates rows. ``read_*`` functions return the
current result from those folders.

Run a job with ``trigger="available"`` to process everything that has
arrived and stop (what a scheduled run does), or with a processing-time
trigger to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelex import schemas
from pagelex.functions import text as tx
from pagelex.operators import search as se
from pagelex.sources.store import table_exists


def _epoch_writer(out_dir: str, order=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{out_dir.rstrip('/')}/epoch={epoch_id}"
        df = batch.sortWithinPartitions(*order) if order else batch
        df.write.mode("overwrite").parquet(path)
    return write


def _run(writer, checkpoint_dir: str, trigger: str = "available", name: str | None = None):
    w = writer.option("checkpointLocation", checkpoint_dir)
    if name:
        w = w.queryName(name)
    if trigger == "available":
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return w.trigger(processingTime=trigger).start()


def _read_epochs(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("basePath", out_dir)
            .parquet(f"{out_dir.rstrip('/')}/epoch=*"))


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 20) -> DataFrame:
    return (spark.readStream.schema(schemas.UPSERTS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


# ---------------------------------------------------------------- index upserts

def index_upserts(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str,
                  checkpoint_dir: str, files_per_trigger: int = 20, trigger: str = "available"):
    """Keep a flat index current from the feed: rows with a null field go
    to ``quarantine_dir``; the others are lowercased and deduplicated on
    (term, doc_id, positions) with Spark's streaming deduplication state, so
    a replayed row adds nothing however the stream is cut."""
    feed = read_feed_stream(spark, source_dir, files_per_trigger)
    bad = F.col("term").isNull() | F.col("doc_id").isNull() | F.col("positions").isNull()
    postings = (feed.where(~bad)
                .select(tx.term("term").alias("term"), "doc_id", "positions")
                .dropDuplicates(["term", "doc_id", "positions"]))
    q1 = _run(postings.writeStream.foreachBatch(_epoch_writer(out_dir)),
              f"{checkpoint_dir.rstrip('/')}/postings", trigger)
    q2 = _run(feed.where(bad).writeStream.foreachBatch(_epoch_writer(quarantine_dir)),
              f"{checkpoint_dir.rstrip('/')}/quarantine", trigger)
    return q1, q2


def read_index_upserts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_epochs(spark, out_dir, schemas.POSTINGS).select("term", "doc_id", "positions")


# ------------------------------------------------------------------- dedup rows

DEDUP_KEY = ["term", "doc_id", "positions", "sent_at"]
DEDUP_OUT = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("sent_at", T.TimestampType()), T.StructField("first_batch", T.LongType()),
])


def upsert_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_trigger: int = 20, trigger: str = "available"):
    """Drop redelivered feed rows: each distinct (term, doc_id, positions,
    sent_at) row, nulls equal and values raw, with the first batch it came in.

    A micro-batch writes its own distinct rows and never reads what others
    wrote; ``read_upsert_dedup`` keeps the smallest batch of each row. So it
    makes no difference in which files or in which order the feed arrives.
    """
    feed = read_feed_stream(spark, source_dir, files_per_trigger)

    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.groupBy(*DEDUP_KEY).agg(F.min("batch_id").alias("first_batch"))
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={epoch_id}"))

    return _run(feed.writeStream.foreachBatch(write), checkpoint_dir, trigger)


DEDUP_OUT_EPOCH = T.StructType(DEDUP_OUT.fields + [T.StructField("epoch", T.LongType())])


def read_upsert_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_epochs(spark, out_dir, DEDUP_OUT_EPOCH).groupBy(*DEDUP_KEY).agg(F.min("first_batch").alias("first_batch"))


# -------------------------------------------------------------------- new terms

NEW_TERM_OUT = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("first_batch", T.LongType()),
    T.StructField("first_rows", T.LongType()), T.StructField("epoch", T.LongType()),
])


def new_terms(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
              files_per_trigger: int = 20, trigger: str = "available"):
    """Report each lowercase term with the first batch that brings it and the
    term's rows in that batch.

    A micro-batch counts the rows of each of its terms in the first batch that
    has it there; ``read_new_terms`` puts the micro-batches together. A batch
    may be split over files and micro-batches, and files may come in any order.
    """
    feed = read_feed_stream(spark, source_dir, files_per_trigger)

    def write(batch: DataFrame, epoch_id: int) -> None:
        terms = batch.where(F.col("term").isNotNull()).select(tx.term("term").alias("term"), "batch_id")
        per = terms.groupBy("term", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
        (_first_batches(per, "batch_id", "rows")
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={epoch_id}"))

    return _run(feed.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def _first_batches(counts: DataFrame, batch: str, rows: str) -> DataFrame:
    """(term, first_batch, first_rows) from one row per term and batch."""
    return (counts.groupBy("term").agg(F.min_by(F.struct(batch, rows), batch).alias("f"))
            .select("term", F.col(f"f.{batch}").alias("first_batch"), F.col(f"f.{rows}").alias("first_rows")))


def read_new_terms(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_epochs(spark, out_dir, NEW_TERM_OUT)
    return _first_batches(parts.groupBy("term", "first_batch").agg(F.sum("first_rows").alias("first_rows")), "first_batch", "first_rows")


# ---------------------------------------------------------------- window counts

def _earlier_epochs(spark: SparkSession, out_dir: str, epoch_id: int, schema) -> DataFrame | None:
    """Rows written by micro-batches before ``epoch_id`` (None if none).
    Reading only earlier epochs keeps a rerun of a micro-batch idempotent."""
    if not table_exists(spark, out_dir):
        return None
    return _read_epochs(spark, out_dir, schema).where(F.col("epoch") < epoch_id)


WINDOW_STATE = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("rows", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("closed", T.BooleanType()),
    T.StructField("max_sent", T.TimestampType()),
])


def window_counts(spark: SparkSession, source_dir: str, out_dir: str, late_dir: str,
                  checkpoint_dir: str, delay_hours: int = 2, files_per_trigger: int = 20,
                  trigger: str = "available"):
    """Upserts per hour of send time, with a watermark ``delay_hours`` behind.

    Watermark rule, batch by batch: for batch ``b`` it is the largest send
    time of all earlier batches minus the delay (none for the first batch),
    and a row of ``b`` whose hour window ends at or before it is late. This
    is the rule Spark's own watermark applies with one micro-batch per
    batch; here it is applied to every batch inside a micro-batch, so
    micro-batches may hold many batches and the result stays the same.

    Late rows go to ``late_dir``. Window state (rows, distinct doc ids) is
    kept per micro-batch in ``out_dir/epoch=N``: windows that closed
    (ended at or before the watermark) are marked closed and emitted once;
    open ones carry over to the next micro-batch.
    """
    feed = read_feed_stream(spark, source_dir, files_per_trigger)
    delay = F.expr(f"INTERVAL {int(delay_hours)} HOURS")

    def write(batch: DataFrame, epoch_id: int) -> None:
        sp = batch.sparkSession
        prev = _earlier_epochs(sp, out_dir, epoch_id, WINDOW_STATE_EPOCH)
        if prev is not None:
            last = prev.agg(F.max("epoch")).first()[0]
            prev = prev.where(F.col("epoch") == last)
        prior_max = prev.agg(F.max("max_sent")).first()[0] if prev is not None else None
        # Watermark of each batch of this micro-batch: one row per batch.
        per_batch = batch.groupBy("batch_id").agg(F.max("sent_at").alias("m"))
        w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        before = F.max("m").over(w)
        if prior_max is not None:
            before = F.greatest(before, F.lit(prior_max))
        marks = per_batch.select("batch_id", (before - delay).alias("wm"))
        rows = batch.join(F.broadcast(marks), "batch_id")
        win = F.window("sent_at", "1 hour")
        late = F.col("wm").isNotNull() & (win["end"] <= F.col("wm"))
        rows = rows.withColumn("late", late).withColumn("window_start", win["start"])
        rows.where("late").drop("late", "wm", "window_start") \
            .write.mode("overwrite").parquet(f"{late_dir.rstrip('/')}/epoch={epoch_id}")
        kept = rows.where(~F.col("late")).groupBy("window_start").agg(
            F.count(F.lit(1)).alias("rows"), F.collect_set("doc_id").alias("doc_ids"))
        if prev is not None:
            still_open = prev.where(~F.col("closed")).select("window_start", "rows", "doc_ids")
            kept = (kept.unionByName(still_open).groupBy("window_start")
                    .agg(F.sum("rows").alias("rows"),
                         F.array_distinct(F.flatten(F.collect_list("doc_ids"))).alias("doc_ids")))
        new_max = batch.agg(F.max("sent_at")).first()[0]
        overall = max([m for m in (prior_max, new_max) if m is not None], default=None)
        closed = (F.lit(False) if overall is None else
                  (F.col("window_start") + F.expr("INTERVAL 1 HOUR")) <= (F.lit(overall) - delay))
        (kept.select("window_start", F.col("rows").cast("bigint").alias("rows"), "doc_ids",
                     closed.alias("closed"), F.lit(overall).cast("timestamp").alias("max_sent"))
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={epoch_id}"))

    return _run(feed.writeStream.foreachBatch(write), checkpoint_dir, trigger)


WINDOW_STATE_EPOCH = T.StructType(WINDOW_STATE.fields + [T.StructField("epoch", T.LongType())])


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window emitted as closed, plus the windows still open after the
    latest micro-batch, with their counts."""
    st = _read_epochs(spark, out_dir, WINDOW_STATE_EPOCH)
    last = st.agg(F.max("epoch")).scalar()
    final = st.where(F.col("closed") | (F.col("epoch") == last))
    return final.select("window_start", "rows", F.size("doc_ids").cast("bigint").alias("docs"))


# ---------------------------------------------------------------- lookup stream

def lookup_hits(spark: SparkSession, source_dir: str, postings: DataFrame, out_dir: str,
                checkpoint_dir: str, files_per_trigger: int = 30, trigger: str = "available"):
    """Answer lookup requests as they arrive: each micro-batch of requests
    is joined to the static index (fixed for the run)."""
    numbered = se.with_numbers(postings)
    requests = (spark.readStream.schema(schemas.LOOKUP_REQUESTS)
                .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))

    def answer(batch: DataFrame, epoch_id: int) -> None:
        result = se.lookup_batch(se.request_phrases(batch), numbered)
        result.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={epoch_id}")

    return _run(requests.writeStream.foreachBatch(answer), checkpoint_dir, trigger)


LOOKUP_OUT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("found", T.IntegerType()), T.StructField("documents", T.LongType()),
])


def read_lookup_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_epochs(spark, out_dir, LOOKUP_OUT).select("request_id", "terms", "found", "documents")


__all__ = ["index_upserts", "read_index_upserts", "upsert_dedup", "read_upsert_dedup",
           "new_terms", "read_new_terms", "window_counts", "read_window_counts",
           "lookup_hits", "read_lookup_hits"]
