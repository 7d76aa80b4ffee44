"""The operators of this subpackage, applied to a folder of tables.

Each function takes (spark, tables_dir), reads whole tables and returns a
DataFrame. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelex.llm import alignment, decontaminate, html, licences, nearest, packing, passages, quality, shards, simhash, substrings, toxicity
from pagelex.plans.tables import table_path
from pagelex.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), shards.default_tokenizer())


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token ids with a key index, then read back."""
    path = work_dir(spark, "token-store")
    shards.write_store(_table(spark, tables_dir, "documents"), path, shards.default_tokenizer())
    return shards.stored_documents(spark, path)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word SimHash fingerprints differ by 4 bits or fewer."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def licence_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licences.licences(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a 10-word window of a test item."""
    return decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), size=10)


def new_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document has."""
    return passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), window=13)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur anywhere else."""
    return substrings.remove_repeated_strings(_table(spark, tables_dir, "documents"), length=400)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled ones."""
    return toxicity.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html.extract(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors for each whose id 50 divides."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece vocabulary meet in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
