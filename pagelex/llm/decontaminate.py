"""Finding test items of benchmarks inside training documents.

Test items are cut into windows of consecutive normalised words; an item
shorter than a window is one window as a whole. The distinct windows form a
hash table that every task gets. Each document is scanned once, window by
window, and the words of the windows are compared in full, so a hit is exact.

If the benchmark is so large that its table would not fit in every task, the
same join shuffles the windows instead.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows up to which the table of them is sent to every task: about 200 MB.
MAX_SENT_WINDOWS = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NO_WORD), "")


def _lower(text: str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _windows(size: Column | int) -> Column:
    """(at, window) of every run of ``size`` words in the column ``words``."""
    places = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.array_join(F.slice("words", i + 1, size), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(window, words, item_id) of all items; those without words give none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(_lower("text")).alias("words"))
    return (items.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(size)))
            .select("item_id", F.col("n"), F.inline(_windows(F.col("n")))).select("window", "n", "item_id").distinct())


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every
    row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window; ``n_items``
    the items with such windows, whose ids, sorted and joined by commas,
    ``items_sha256`` digests. Null and empty texts have no words. Items
    without an id hit words but are not counted. Repeated rows all get the
    same result.
    """
    windows = benchmark_windows(benchmark, size)
    # At most ``size`` different lengths, and one count.
    sizes = {r["n"]: r["c"] for r in windows.groupBy("n").agg(F.count(F.lit(1)).alias("c")).collect()}
    if sum(sizes.values()) <= MAX_SENT_WINDOWS:
        windows = F.broadcast(windows)
    text_key = F.xxhash64("text").alias("text_key")
    worded = docs.select("doc_id", text_key, _words(_lower("text")).alias("words"))
    found = F.flatten(F.array(*[_windows(n) for n in sorted(sizes)])) if len(sizes) > 1 else _windows(next(iter(sizes), size))
    hits = (worded.select("doc_id", "text_key", F.inline(found)).join(windows, "window")
            .select("doc_id", "text_key", "item_id", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("word")))
    per_doc = hits.groupBy(F.col("doc_id").alias("hit_doc"), F.col("text_key").alias("hit_text")).agg(
        F.count_distinct("word").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    counted = docs.select("doc_id", text_key, F.size(_words(F.col("text"))).cast("bigint").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (counted.join(per_doc, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_key") == F.col("hit_text")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated")))
