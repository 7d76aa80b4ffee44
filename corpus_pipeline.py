"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. Each takes (spark, docs, tables_dir) and works on
all rows of ``docs``, which has doc_id, text and any other columns. ``run``
writes what a stage returns and reads it back for the next, so a lost executor
never costs more than one stage. All stages but the last return the columns they
got; ``n_chars``, where present, follows the text.

Rows are documents of their own, also where they share a doc_id or lack one: a
row is known by a 64-bit hash of its doc_id and text, so stages need no copy of
the documents to tell them apart. Rows alike in both are repeats of one another.
Null texts count as empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelex.llm import decontaminate, packing, quality, shards, simhash, substrings
from pagelex.plans.tables import table_path
from pagelex.session import released_work, work_dir


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _by_key(docs: DataFrame) -> DataFrame:
    """The same rows with their keys as doc_id."""
    return docs.withColumn("doc_id", _key(docs))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written and read back. Spark then knows their size, and sends
    them to the documents if they are few instead of shuffling all texts."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _chosen(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is a doc_id of ``keys``."""
    return docs.join(keys, _key(docs) == keys["doc_id"], "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep; labels prove the cutoffs."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    labels = labels.join(docs.select("doc_id", _key(docs).alias("key")), "doc_id").select(F.col("key").alias("doc_id"), "quality")
    return _chosen(docs, _written(quality.judge(_by_key(docs), labels).where("kept").select("doc_id"), "good"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = (simhash.near_duplicates(_by_key(docs), shingle=4, max_bits=4)
              .groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("copies")))
    ids = docs.groupBy(_key(docs).alias("key")).agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", F.col("key").alias("doc_id"), "copies")).alias("first")
    chosen = _written(groups.join(ids, "key").groupBy("component").agg(first).select("first.doc_id", "first.copies"), "firsts")
    repeated = _chosen(docs, chosen.where("copies > 1")).dropDuplicates(["doc_id", "text"])
    return _chosen(docs, chosen.where("copies = 1")).unionByName(repeated)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the 400-byte strings that occur more than once."""
    # The other columns travel with the text, so no join has to bring them together again.
    others = F.struct(F.col("text").isNull().alias("no_text"), *[c for c in docs.columns if c != "text"]).alias("others")
    cleaned = substrings.remove_repeated_strings(docs.select(F.lit(0).alias("doc_id"), "text", others), length=400, with_text=True)
    columns = {"text": F.when(~F.col("others.no_text"), F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("others.no_text"), F.lit(None)).otherwise(F.length("text")).cast("bigint")
    return cleaned.select([columns.get(c, F.col(f"others.{c}")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    clean = decontaminate.contamination(_by_key(docs), items, size=10).where("not contaminated")
    return _chosen(docs, _written(clean.select("doc_id"), "clean"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack(docs, shards.default_tokenizer(), capacity=4096)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated strings", remove_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents. The work folders of a stage
    are deleted once its output is written; in the end only the result stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    result = work_dir(spark, "packed")
    with released_work(spark):
        for number, (_, stage) in enumerate(STAGES, 1):
            path = result if number == len(STAGES) else work_dir(spark, f"stage-{number}")
            with released_work(spark):
                stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
