"""Extracting articles continuously from dump files arriving in a folder.

The folder is read with Spark's file stream source, which records every
file it has taken in the checkpoint, so each file is processed exactly
once, also across restarts. Each micro-batch parses its files' page
elements and appends the sound elements (as a digest plus the fields the
documents need) to an element table, one sub-folder per micro-batch, and
corrupt elements to a quarantine; a rerun of a micro-batch overwrites its
own sub-folders. The documents are derived from the element table, so
conflicts between copies of a page in different files are found however
the files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelex.operators import pages as pg
from pagelex.sources import dump


def extract_stream(spark: SparkSession, watch_dir: str, elements_dir: str, quarantine_dir: str,
                   checkpoint_dir: str, files_per_trigger: int = 1, trigger: str = "available"):
    """Watch ``watch_dir`` for dump files and record their page elements."""
    chunks = (spark.readStream.option("lineSep", dump.PAGE_CLOSE)
              .option("maxFilesPerTrigger", files_per_trigger).text(watch_dir)
              .select(F.col("_metadata.file_path").alias("dump_file"), F.col("value").alias("chunk")))

    def record(batch: DataFrame, epoch_id: int) -> None:
        pages = dump.parse_pages(dump.elements_from_chunks(batch), complete_col="complete")
        pages = pages.persist()
        (pg.corrupt(pages).select("dump_file", "reason", F.col("xml").alias("text"))
         .write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/epoch={epoch_id}"))
        (pg.sound(pages).select(
            "id", "ns", "title", pg.last_revision_text().alias("raw_text"),
            pg.element_digest().alias("digest"))
         .write.mode("overwrite").parquet(f"{elements_dir.rstrip('/')}/epoch={epoch_id}"))
        pages.unpersist()

    writer = chunks.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint_dir)
    if trigger == "available":
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.trigger(processingTime=trigger).start()


def documents_from_elements(spark: SparkSession, elements_dir: str) -> DataFrame:
    """Documents of every element recorded so far: one per page id of a
    sound main-namespace element, exact copies once, conflicting ids
    rejected; cleaned text with its view index."""
    el = spark.read.option("basePath", elements_dir).parquet(f"{elements_dir.rstrip('/')}/epoch=*")
    grouped = el.groupBy(F.col("id").alias("doc_id")).agg(
        F.min("digest").alias("d_min"), F.max("digest").alias("d_max"),
        F.min(F.col("ns") == pg.MAIN_NAMESPACE).alias("all_main"),
        F.any_value("title").alias("title"), F.any_value("raw_text").alias("raw_text"))
    articles = (grouped.where((F.col("d_min") == F.col("d_max")) & F.col("all_main"))
                .select("doc_id", "title", "raw_text"))
    return pg.documents_from_articles(articles)
