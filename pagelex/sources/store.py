"""Readers and writers of the stored tables (articles, index, n-grams).

Tables are Parquet by default; ``fmt`` and ``options`` pass through to
Spark's reader and writer so another connector can be used instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagelex import schemas

REPORTS_SCHEMA = "number bigint, name string"
# How many files a task may write to at once.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class DuplicateKeyError(ValueError):
    """A batch to be written holds a key twice."""


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_documents(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """All stored articles (doc_id, title, text), with an explicit schema.

    Other stored columns are not read; values come back unchanged.
    """
    return read_table(spark, path, schemas.STORED_ARTICLES, fmt, options)


def project_document_text(articles: DataFrame) -> DataFrame:
    """(doc_id, text) of each stored article: titles are not indexed."""
    return articles.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def read_index_snapshot(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    return read_table(spark, path, schemas.INDEX, fmt, options)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Flat postings of a stored index, be it nested (one row per word) or
    flat (one row per posting, as ``write_sorted_postings`` leaves it)."""
    if "doc_list" in spark.read.parquet(path).columns:
        return read_index_snapshot(spark, path).select("term", F.inline("doc_list"))
    return read_postings(spark, path)


def read_postings(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    return read_table(spark, path, schemas.POSTINGS, fmt, options)


def read_upserts(spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    return read_table(spark, path, schemas.UPSERTS, fmt, options)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOOKUP_REQUESTS)


def read_suspect_texts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SUSPECT_TEXTS)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def check_unique(df: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` when ``key`` repeats in ``df``.

    Only one repeated key is fetched to the driver for the message.
    """
    dup = repeated_keys(df, key).limit(1).collect()
    if dup:
        raise DuplicateKeyError(
            f"{key} {dup[0][key]!r} occurs {dup[0]['count']} times; nothing was written")


def write_documents(docs: DataFrame, path: str, mode: str = "error", key: str = "doc_id",
                    fmt: str = "parquet", options: dict | None = None) -> None:
    """Write articles keyed by ``key``.

    The batch is checked for a repeated key first; a repeat fails the write
    before anything is written. ``mode='overwrite'`` replaces the table.
    ``mode='append'`` adds only rows whose key the table does not hold yet,
    so a plain append never duplicates a key (and rerunning it adds nothing);
    existing files are not rewritten.
    """
    check_unique(docs, key)
    spark = docs.sparkSession
    if mode == "append" and table_exists(spark, path, fmt):
        existing = read_table(spark, path, None, fmt, options).select(key)
        docs = docs.join(existing, key, "left_anti")
    docs.write.format(fmt).options(**(options or {})).mode(mode).save(path)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_sorted_postings(postings: DataFrame, path: str, mode: str = "overwrite",
                          partitions: int | None = None) -> None:
    """Write flat postings so a word lookup reads few files.

    Rows are range-partitioned on (term, doc_id) and sorted within each
    file, so the files hold disjoint, ascending term ranges and Parquet's
    min/max statistics let a lookup skip all but the file(s) holding the
    word. Ranging on doc_id too lets one very frequent term spread over
    several files instead of overloading one task.
    """
    spark = postings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning first samples its input to find the bounds; kept
    # on the executors' disks, the postings are not built twice for that.
    # A lost executor's blocks are rebuilt from the plan.
    kept = postings.persist(StorageLevel.DISK_ONLY)
    try:
        (kept.repartitionByRange(n, "term", "doc_id")
         .sortWithinPartitions("term", "doc_id")
         .write.mode(mode).parquet(path))
    finally:
        kept.unpersist()


def write_ngrams(ngrams: DataFrame, path: str, sizes) -> None:
    """Write n-gram records partitioned by size ``n``.

    The partitions of ``sizes`` are replaced, also those that get no record
    any more; other sizes stay as they are, file for file. A reader that
    filters on ``n`` reads only that partition.
    """
    records = Observation()
    counted = ngrams.observe(records, *[F.count_if(F.col("n") == int(n)).alias(f"n{int(n)}") for n in sizes])
    # Records stay in the partitions they were built in (by doc_id); each
    # task writes one file per size it holds, with no shuffle. Spark puts the new
    # files in place once all are written, so a failed run loses no record.
    # Hashes in hexadecimal digits take half the space with zstd.
    spark = ngrams.sparkSession
    # With a file open for each size, Spark need not sort the records by size,
    # which spills them once they outgrow a task's memory. It sorts the rest as
    # soon as the last allowed file is open, so one more is allowed.
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(len(sizes) + 1))
    try:
        (counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("n").parquet(path))
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    none = spark.createDataFrame([], schemas.NGRAMS).drop("n")
    for n in sizes:
        if not records.get[f"n{int(n)}"]:
            none.write.mode("overwrite").parquet(f"{path.rstrip('/')}/n={int(n)}")


def write_records(ngrams: DataFrame, path: str) -> None:
    """Write n-gram records of one size to a folder of their own, compressed as
    ``write_ngrams`` does it."""
    ngrams.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_ngrams(spark: SparkSession, path: str) -> DataFrame:
    """N-gram records (n, doc_id, hashes); ``n`` comes from the partition
    folders, so a filter on it reads only that size's files."""
    return spark.read.schema(schemas.NGRAMS).parquet(path).select("n", "doc_id", "hashes")


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the newest report in the folder ``path`` and read them
    back. From then on ``read_report`` gives this one. Nothing is deleted: older
    reports stay in the folder, and so does anything else there."""
    spark, name = rows.sparkSession, f"report-{uuid.uuid4().hex[:12]}"
    listed, number = f"{path.rstrip('/')}/written", 0
    if table_exists(spark, listed):
        number = spark.read.schema(REPORTS_SCHEMA).parquet(listed).agg(F.max("number")).first()[0] + 1
    rows.write.parquet(f"{path.rstrip('/')}/{name}")
    spark.createDataFrame([(number, name)], REPORTS_SCHEMA).coalesce(1).write.mode("append").parquet(listed)
    return read_report(spark, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete report in a folder."""
    listed = spark.read.schema(REPORTS_SCHEMA).parquet(f"{path.rstrip('/')}/written")
    return spark.read.parquet(f"{path.rstrip('/')}/{listed.agg(F.max_by('name', 'number')).first()[0]}")
