"""End-to-end jobs: dump to documents, documents to index and n-grams.

Each job takes explicit input and output paths, writes its tables and
returns the written table read back. Reruns replace their output (or, for
the append job, add nothing), so a failed or repeated run is safe to
restart. Outputs of one job are the inputs of the next; no job reads
another job's in-memory plan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelex import schemas
from pagelex.operators import feed
from pagelex.operators import index as ix
from pagelex.operators import ngrams as ng
from pagelex.operators import pages as pg
from pagelex.sources import dump, store


def extract_job(spark: SparkSession, dump_path: str, out_path: str,
                quarantine_path: str | None = None, rejected_path: str | None = None) -> DataFrame:
    """XML dump (plain or bzip2) -> stored documents keyed by page id.

    Reads the dump with an explicit page schema; sets corrupt and
    cut-off elements aside (written to ``quarantine_path`` with their text
    and reason); rejects page ids whose elements conflict (written to
    ``rejected_path``); keeps namespace-0 pages, redirects included, with
    the last revision's cleaned text and its view index. A rerun overwrites
    ``out_path``.
    """
    # The dump is parsed once: what the three outputs need of each element
    # is kept on the executors' disks while they are written (rebuilt from
    # the plan if an executor is lost).
    pages = pg.slim_pages(dump.read_dump(spark, dump_path)).persist(StorageLevel.DISK_ONLY)
    try:
        if quarantine_path:
            (pg.corrupt(pages).select("dump_file", "reason", F.col("xml").alias("text"))
             .write.mode("overwrite").parquet(quarantine_path))
        documents, rejected = pg.extract_documents(pages)
        if rejected_path:
            rejected.write.mode("overwrite").parquet(rejected_path)
        # Grouping by page id made doc_id unique; no further check is needed.
        documents.write.mode("overwrite").parquet(out_path)
    finally:
        pages.unpersist()
    return spark.read.schema(schemas.DOCUMENTS).parquet(out_path)


def documents_append_job(spark: SparkSession, store_path: str, dump_path: str,
                         rejected_path: str) -> DataFrame:
    """Append newly extracted articles to an existing article store.

    New articles whose doc_id the store already holds are not written; they
    go to ``rejected_path`` with reason ``'exists'``. The check runs before
    anything is written; new rows are appended as new files and existing
    files are not rewritten, so a rerun adds nothing. Returns (doc_id,
    title, source) for the table after the append; ``source`` is
    ``'appended'`` for rows in the files this run wrote, else ``'existing'``.
    """
    pages = dump.read_dump(spark, dump_path)
    documents, _ = pg.extract_documents(pages)
    new = documents.select("doc_id", "title", "text")
    existing = spark.read.parquet(store_path)
    files_before = set(existing.inputFiles())
    existing_ids = existing.select("doc_id")
    clash = new.join(existing_ids, "doc_id", "left_semi")
    (clash.select("doc_id", "title", F.lit("exists").alias("reason"))
     .write.mode("overwrite").parquet(rejected_path))
    fresh = new.join(existing_ids, "doc_id", "left_anti")
    store.check_unique(fresh, "doc_id")
    columns = [f.name for f in existing.schema.fields]
    stamped = fresh.withColumn("stored_at", F.current_timestamp())
    stamped.select(*[c if c in stamped.columns else F.lit(None).alias(c) for c in columns]) \
           .write.mode("append").parquet(store_path)
    after = spark.read.parquet(store_path)
    # Part-file names carry the writing job's id, so they tell this run's
    # files apart; names are compared because path spellings of one file
    # differ between the file listing and the scan metadata.
    written = sorted({f.rsplit("/", 1)[-1] for f in set(after.inputFiles()) - files_before})
    source = F.when(F.col("_metadata.file_name").isin(written), "appended").otherwise("existing")
    return after.select("doc_id", "title", source.alias("source"))


def index_job(spark: SparkSession, articles_path: str, out_path: str, stop_words=()) -> DataFrame:
    """Stored articles -> flat positional index, written sorted by term.

    Reads (doc_id, text) with an explicit schema (titles are not indexed),
    writes one row per (term, doc_id) with ascending positions, in files of
    disjoint term ranges. A rerun overwrites the index.
    """
    docs = store.project_document_text(store.scan_documents(spark, articles_path))
    postings = ix.build_postings(docs, stop_words)
    store.write_sorted_postings(postings, out_path)
    return store.read_postings(spark, out_path)


def ngram_job(spark: SparkSession, articles_path: str, out_path: str,
              sizes=ng.DEFAULT_SIZES) -> DataFrame:
    """Stored articles -> hashed n-gram records, one partition per size.

    All sizes come from one tokenization of each document. A rerun replaces
    the partitions of the sizes it builds and leaves other sizes untouched.
    """
    docs = store.project_document_text(store.scan_documents(spark, articles_path))
    records = ng.ngram_records(docs, sizes)
    store.write_ngrams(records, out_path, sizes)
    return store.read_ngrams(spark, out_path).where(F.col("n").isin([int(n) for n in sizes]))


def ngram_size_rebuild_job(spark: SparkSession, articles_path: str, ngrams_path: str,
                           n: int) -> DataFrame:
    """Recompute the n-grams of size ``n`` and replace only that partition.

    Returns (n, records) for every size present after the rebuild.
    """
    ngram_job(spark, articles_path, ngrams_path, (n,))
    return (store.read_ngrams(spark, ngrams_path).groupBy("n")
            .agg(F.count(F.lit(1)).alias("records")))


def merge_into_index(index: DataFrame, upserts: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write the set union of flat postings and an upsert feed to ``out_path``,
    and the feed's rows with a null field to ``quarantine_path``."""
    feed, rejected = ix.normalize_upserts(upserts)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    store.write_sorted_postings(ix.merge_postings(index, feed), out_path)


def index_merge_job(spark: SparkSession, index_path: str, upserts_path: str,
                    out_path: str, quarantine_path: str) -> DataFrame:
    """Merge an upsert feed into a stored index.

    The index may be a nested snapshot or the flat output of an earlier merge;
    its postings are taken as stored. Feed rows with a null field are
    quarantined; the rest are lowercased and merged with set semantics
    (repeats and replays add nothing; the same doc_id with other positions
    is another posting; nothing is removed). The merged flat index is
    written to ``out_path``, which must differ from the inputs: Parquet
    cannot be overwritten while it is read.
    """
    if out_path.rstrip("/") in (index_path.rstrip("/"), upserts_path.rstrip("/")):
        raise ValueError("the merged index must be written to a new location")
    merge_into_index(store.read_index(spark, index_path), store.read_upserts(spark, upserts_path), out_path, quarantine_path)
    return store.read_postings(spark, out_path)


def index_continued_merge_job(spark: SparkSession, index_path: str, upserts_path: str, out_dir: str) -> DataFrame:
    """Merge an upsert feed month by month, each month into the index that the
    merge before it wrote, below ``out_dir``.

    Months are the UTC calendar months of the batches' hours. Returns a log
    with one row per month: (month, new_terms, new_postings, postings). A
    rerun gives the same log; the driver holds one row per month.
    """
    base, log = out_dir.rstrip("/"), []
    upserts = store.read_upserts(spark, upserts_path).withColumn("month", F.trunc(feed.batch_day(), "month"))
    current = f"{base}/start"
    store.write_sorted_postings(store.read_index(spark, index_path).dropDuplicates(), current)

    def size(path: str):
        return store.read_postings(spark, path).agg(F.count(F.lit(1)), F.count_distinct("term")).first()

    before = size(current)
    for (month,) in upserts.select("month").distinct().orderBy("month").collect():
        merged = f"{base}/{month:%Y-%m}"
        merge_into_index(store.read_postings(spark, current), upserts.where(F.col("month") == month).drop("month"),
                         merged, f"{base}/quarantine/{month:%Y-%m}")
        after = size(merged)
        log.append((month, after[1] - before[1], after[0] - before[0], after[0]))
        current, before = merged, after
    return spark.createDataFrame(log, "month date, new_terms bigint, new_postings bigint, postings bigint")


def index_compaction_job(spark: SparkSession, index_path: str, out_path: str, shrink: int = 4) -> DataFrame:
    """Rewrite a flat index into a ``shrink``-th of its files, sorted by term.

    No posting changes, and the input stays as it is. Returns (term, doc_id,
    positions, file), where ``file`` numbers the new files in term order.
    """
    if out_path.rstrip("/") == index_path.rstrip("/"):
        raise ValueError("the compacted index must be written to a new location")
    index = store.read_postings(spark, index_path)
    files = index.select(F.col("_metadata.file_path")).distinct().count()
    store.write_sorted_postings(index, out_path, partitions=max(1, files // shrink))
    # Spark names each file by the number of its range.
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    written = store.read_postings(spark, out_path).select("term", "doc_id", "positions", part.alias("part"))
    # One row per new file: fewer than the input had.
    ordinals = written.select("part").distinct().withColumn("file", (F.row_number().over(Window.orderBy("part")) - 1).cast("int"))
    return written.join(F.broadcast(ordinals), "part").select("term", "doc_id", "positions", "file")


def export_json_lines(index: DataFrame, out_path: str) -> DataFrame:
    """Write a nested index as one JSON line per word and read it back as
    (term, json)."""
    ix.index_json(index).select("json").write.mode("overwrite").text(out_path)
    return index.sparkSession.read.text(out_path).select(
        F.get_json_object("value", "$._id").alias("term"), F.col("value").alias("json"))


def index_export_job(spark: SparkSession, articles_path: str, out_path: str) -> DataFrame:
    """Index of the stored articles exported as JSON lines, one per word:
    ``{"_id":TERM,"doc_list":[[DOC_ID,[POS,...]],...]}``, postings by doc_id.
    Returns (term, json) read back from the written lines."""
    docs = store.project_document_text(store.scan_documents(spark, articles_path))
    nested = ix.nest_postings(ix.build_postings(docs), distinct=False)
    return export_json_lines(nested, out_path)


def corpus_build_job(spark: SparkSession, dump_path: str, out_dir: str, n: int = 5) -> DataFrame:
    """Dump -> documents -> index and n-gram records, each stage reading the
    previous stage's stored output. A rerun replaces all three outputs.

    Returns per extracted document: tokens (size of its view index), terms
    (its index postings) and ngrams (its n-gram occurrences).
    """
    base = out_dir.rstrip("/")
    docs_path, index_path, ngrams_path = f"{base}/documents", f"{base}/index", f"{base}/ngrams"
    extract_job(spark, dump_path, docs_path, f"{base}/quarantine", f"{base}/rejected")
    index_job(spark, docs_path, index_path)
    ngram_job(spark, docs_path, ngrams_path, (n,))
    documents = spark.read.schema(schemas.DOCUMENTS).parquet(docs_path)
    postings = store.read_postings(spark, index_path)
    records = store.read_ngrams(spark, ngrams_path).where(F.col("n") == n)
    terms = postings.groupBy("doc_id").agg(F.count(F.lit(1)).alias("terms"))
    # Only the positions are read, not the much longer hashes.
    grams = records.select(
        "doc_id", F.aggregate("hashes.occurs", F.lit(0), lambda total, occurs: total + F.size(occurs)).alias("ngrams"))
    return (documents.select("doc_id", F.size("view_index").alias("tokens"))
            .join(terms, "doc_id", "left").join(grams, "doc_id", "left")
            .select("doc_id", F.col("tokens").cast("int").alias("tokens"),
                    F.coalesce("terms", F.lit(0)).cast("int").alias("terms"),
                    F.coalesce("ngrams", F.lit(0)).cast("int").alias("ngrams")))
