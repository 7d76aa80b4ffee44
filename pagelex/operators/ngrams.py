"""Hashed word n-grams and their forward reference tables.

An n-gram is ``n`` consecutive terms of one document joined by single
spaces, at stride 1, crossing sentences and lines but never documents. Its
hash is the lower-case hex MD5 of its UTF-8 bytes, and it occurs at the
position of its first term.

Each document is tokenized once into a term array; the sizes are exploded
on that array, so all sizes share one tokenization. Documents are
partitioned by ``doc_id`` first, so gathering each hash's positions runs
without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelex.functions import text as tx
from pagelex.operators import tokens as tk

DEFAULT_SIZES = (5, 7, 10)


def term_arrays(docs: DataFrame, text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """(doc_id, terms): each document's terms, partitioned by doc_id."""
    local = tk.by_document(docs.select("doc_id", text_col), partitions)
    return local.select("doc_id", tx.terms(text_col).alias("terms"))


def checked_sizes(sizes) -> list[int]:
    for n in sizes:
        if int(n) < 1:
            raise ValueError(f"n-gram size must be at least 1, got {n}")
    return [int(n) for n in sizes]


def with_sizes(arrays: DataFrame, sizes=DEFAULT_SIZES) -> DataFrame:
    """One row per (size, document) with at least ``n`` terms."""
    return (arrays.select(F.explode(F.array(*[F.lit(int(n)) for n in checked_sizes(sizes)])).alias("n"),
                          "doc_id", "terms")
            .where(F.size("terms") >= F.col("n")))


def ngram_rows(arrays: DataFrame, n: int = 5) -> DataFrame:
    """(doc_id, pos, ngram, hash): every n-gram occurrence."""
    grams = tx.ngram_strings("terms", n)
    return (arrays.select("doc_id", F.posexplode(grams).alias("pos", "ngram"))
            .select("doc_id", F.col("pos").cast("int").alias("pos"), "ngram",
                    F.md5("ngram").alias("hash")))


def hash_occurrences(sized: DataFrame) -> DataFrame:
    """(n, doc_id, pos, hash) from rows of (n, doc_id, terms)."""
    return (sized.select("n", "doc_id", F.posexplode(tx.ngram_hashes("terms", F.col("n")))
                         .alias("pos", "hash"))
            .select("n", "doc_id", F.col("pos").cast("int").alias("pos"), "hash"))


def forward_reference(occurrences: DataFrame) -> DataFrame:
    """(n, doc_id, hash, occurs): each hash's start positions, ascending."""
    return (occurrences.groupBy("n", "doc_id", "hash")
            .agg(F.sort_array(F.collect_list("pos")).alias("occurs")))


def ngram_records(docs: DataFrame, sizes=DEFAULT_SIZES, text_col: str = "text") -> DataFrame:
    """All n-gram records of ``docs`` for the given sizes; documents with
    fewer than ``n`` terms get no record of that size.

    The n-grams of a document are sorted and grouped within its row, so no row
    is made for each of them."""
    texts = docs.groupBy("doc_id").agg(F.collect_list(text_col).alias("texts"))
    arrays = texts.select("doc_id", F.transform("texts", lambda t: tx.terms(t)).alias("texts"))
    # All sizes share the terms; those of one size make a row of their own.
    sized = arrays.select("doc_id", "texts", F.explode(F.array(*[F.lit(int(n)) for n in checked_sizes(sizes)])).alias("n"))
    # A filter on the n-grams themselves would be pushed below them and hash them twice.
    sized = sized.where(F.exists("texts", lambda terms: F.size(terms) >= F.col("n")))
    grams = F.flatten(F.transform("texts", lambda terms: F.transform(
        tx.ngram_hashes(terms, F.col("n")), lambda h, i: F.struct(h.alias("hash"), i.alias("pos")))))
    ordered = sized.select("n", "doc_id", F.sort_array(grams).alias("grams"))
    # Where each distinct hash begins among the sorted n-grams.
    begins = F.filter(F.sequence(F.lit(0), F.size("grams") - 1),
                      lambda i: (i == 0) | (F.get("grams", i)["hash"] != F.get("grams", i - 1)["hash"]))

    def entry(begin: Column, i: Column) -> Column:
        end = F.coalesce(F.get("begins", i + 1), F.size("grams"))
        return F.struct(F.get("grams", begin)["hash"].alias("hash"),
                        F.transform(F.slice("grams", begin + 1, end - begin), lambda g: g["pos"]).alias("occurs"))

    return (ordered.withColumn("begins", begins)
            .select("n", "doc_id", F.transform("begins", entry).alias("hashes")))


def size_counts(docs: DataFrame, sizes=DEFAULT_SIZES, text_col: str = "text") -> DataFrame:
    """(n, doc_id, ngrams, distinct_hashes) per size and document with at
    least ``n`` terms; computed per row from one tokenization, no shuffle."""
    arrays = docs.select("doc_id", tx.terms(text_col).alias("terms"))
    sized = with_sizes(arrays, sizes)
    return sized.select(
        "n", "doc_id",
        (F.size("terms") - F.col("n") + 1).cast("int").alias("ngrams"),
        F.size(F.array_distinct(tx.ngram_hashes("terms", F.col("n")))).cast("int").alias("distinct_hashes"))


def short_documents(docs: DataFrame, sizes=DEFAULT_SIZES, text_col: str = "text") -> DataFrame:
    """(n, doc_id, terms, has_record) for every size and document."""
    counted = docs.select("doc_id", F.size(tx.tokens(text_col)).cast("int").alias("terms"))
    return (counted.select(F.explode(F.array(*[F.lit(int(n)) for n in sizes])).alias("n"),
                           "doc_id", "terms")
            .withColumn("has_record", F.col("terms") >= F.col("n")))


def winnowed(docs: DataFrame, n: int = 5, window: int = 6, text_col: str = "text") -> DataFrame:
    """(doc_id, pos, hash): the n-grams that winnowing keeps.

    Of every ``window`` consecutive n-grams the one with the smallest hash stays,
    of equal ones the last. Two texts that share ``n + window - 1`` terms in a row
    then keep a common hash within them. A text with fewer n-grams is one window.
    Everything happens within the row of a text, without a shuffle.
    """
    arrays = docs.select("doc_id", tx.terms(text_col).alias("terms")).where(F.size("terms") >= n)
    # The last of equal hashes has the smallest negated position.
    hashed = arrays.select("doc_id", F.transform(tx.ngram_hashes("terms", n), lambda h, i: F.struct(h.alias("hash"), (-i).alias("back"))).alias("grams"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("grams") - window + 1, F.lit(1)))
    # Positions are plain numbers, which Spark tells apart by hashing; structs it would compare in pairs.
    kept = hashed.select("doc_id", "grams", F.array_distinct(F.transform(starts, lambda i: -F.array_min(F.slice("grams", i, window))["back"])).alias("kept"))
    return kept.select("doc_id", F.inline(F.transform("kept", lambda p: F.struct(p.alias("pos"), F.get("grams", p)["hash"].alias("hash")))))


def collocations(docs: DataFrame, min_score: float = 10.83, text_col: str = "text") -> DataFrame:
    """(first_term, second_term, occurrences, score): neighbouring terms that
    stand side by side more often than chance would have it.

    ``score`` is the log-likelihood ratio of the pair's four counts: with and
    without its first and second term. The default cutoff leaves chance 0.1 %.
    Pairs are counted where texts are read, so frequent words spread over all tasks.
    """
    arrays = docs.select(tx.terms(text_col).alias("terms"))
    neighbours = F.transform(F.slice("terms", 2, F.greatest(F.size("terms") - 1, F.lit(0))),
                             lambda t, i: F.struct(F.get("terms", i).alias("first_term"), t.alias("second_term")))
    pairs = arrays.select(F.inline(neighbours)).groupBy("first_term", "second_term").agg(F.count(F.lit(1)).alias("n"))
    first = pairs.groupBy("first_term").agg(F.sum("n").alias("a"))
    second = pairs.groupBy("second_term").agg(F.sum("n").alias("b"))
    total = pairs.agg(F.sum("n").alias("m"))
    n, a, b, m = (F.col(c).cast("double") for c in "nabm")

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * m / (row * column))).otherwise(0.0)

    score = 2 * (part(n, a, b) + part(a - n, a, m - b) + part(b - n, m - a, b) + part(m - a - b + n, m - a, m - b))
    return (pairs.join(first, "first_term").join(second, "second_term").join(F.broadcast(total))
            .where(n * m > a * b).select("first_term", "second_term", F.col("n").alias("occurrences"), score.alias("score"))
            .where(F.col("score") >= min_score))
