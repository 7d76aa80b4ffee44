"""Grouping spelling variants of the words of a corpus.

Two words are *near* if one inserted, deleted or replaced character turns one
into the other. Such an edit changes the letter counts of a word very little:
the squared distance between the counts is at most two. One matrix product of
two blocks of letter counts gives the distances of all their words, and only
the few pairs within two are compared letter by letter.

Words are blocked by length, and within a length by how many letters they have
of each of a few sets of letters. One edit leads to the same block or to one of
a few around it, so a block meets only those. Blocks with many words are dealt
over several rows, and no task holds more than one of these at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelex.llm.workers import prepare
from pagelex.session import work_dir

#: Letters from frequent to rare in European languages. Dealt out in turn, they make
#: sets that hold similar shares of the letters of a text.
LETTERS = "enisratdhulcgmobwfkzpvjyxq"
SETS = 6
#: Letters up to which the words of a block share a row.
BLOCK_LETTERS = 20_000
#: Columns of the count matrices. Characters that share one only add pairs to compare.
COLUMNS = 64
#: Links from rare to frequent words that one round of pointer doubling can't exceed:
#: every link multiplies the number of occurrences, which a bigint limits.
DOUBLINGS = 6

PAIR_SCHEMA = "word string, near string, near_n bigint"


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """(doc_id, run): every run of Latin letters of ``min_length`` or more, with
    A-Z in lower case. Null texts have none."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(r"[a-zÀ-ÿ]{%d,}" % min_length), 0)
    return docs.select("doc_id", runs.alias("runs")).select("doc_id", F.explode("runs").alias("run"))


def word_counts(occurrences: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the words in the column ``word``, without short and rare ones."""
    return (occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _counts(word: str) -> list[Column]:
    """How many letters of each set a word has; the last set takes all others."""
    own = [F.regexp_count(word, F.lit(f"[{LETTERS[i::SETS]}]")) for i in range(SETS - 1)]
    return own + [F.length(word) - sum(own[1:], own[0])]


def _around(block: str) -> Column:
    """The block itself and the blocks to which one edit can lead. Of two blocks
    only one lists the other: the shorter one, or that with more letters of an
    earlier set."""
    def moved(more: int, less: int | None = None) -> Column:
        return F.array(*[F.get(block, F.lit(i)) + int(i == more) - int(i == less) for i in range(SETS)])

    return F.array(F.col(block), *[moved(i) for i in range(SETS)], *[moved(j, i) for i, j in combinations(range(SETS), 2)])


def _codes(words: str, length: int) -> np.ndarray:
    return np.frombuffer(words.encode("utf-32-le"), "<u4").reshape(-1, length)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    cells = (codes % COLUMNS + np.arange(len(codes), dtype=np.uint32)[:, None] * np.uint32(COLUMNS)).ravel()
    counts = np.bincount(cells, minlength=len(codes) * COLUMNS).reshape(-1, COLUMNS)
    # Products of 32-bit floats are exact for words of up to 2,000 letters.
    return counts.astype("f4" if codes.shape[1] <= 2_000 else "f8")


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b``, of the same length or one longer, are one edit from
    the same row of ``a``."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= size


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that are one edit apart. Both hold code points,
    one word per row; those of ``b`` are as long or one longer."""
    x, y = _letter_counts(a), _letter_counts(b)
    one = np.ones((1, 1), x.dtype)
    # Two more columns turn the product into minus half the squared distance.
    left = np.hstack([x, -(x * x).sum(1, keepdims=True) / 2, one.repeat(len(x), 0)])
    right = np.hstack([y, one.repeat(len(y), 0), -(y * y).sum(1, keepdims=True) / 2])
    i, j = np.divmod(np.flatnonzero((left @ right.T).ravel() >= -1), len(b))
    edited = _one_edit(a[i], b[j])
    return i[edited], j[edited]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(own, own_n, others, others_n): the code points and numbers of each row
    of a block, which comes first, with the words that came to meet it. Those of
    one length are put together up to a number of letters. A row also meets itself."""
    own, own_n, waiting = None, None, {}

    def gathered(length: int) -> tuple:
        texts, numbers = waiting.pop(length)
        return own, own_n, _codes("".join(texts), length), np.concatenate(numbers)

    for batch in batches:
        numbers = batch.column("ns")
        for row, (first, length, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("own", "length", "words")))):
            n = numbers[row].values.to_numpy()
            if first:
                yield from map(gathered, list(waiting))
                own, own_n = _codes(words, length), n
                yield own, own_n, own, own_n
            else:
                texts, ns = waiting.setdefault(length, ([], []))
                texts.append(words)
                ns.append(n)
                if len(words) * len(texts) > 2 * BLOCK_LETTERS:
                    yield gathered(length)
    yield from map(gathered, list(waiting))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``PAIR_SCHEMA`` for all near words that meet, both ways round."""
    words, near, near_n = [], [], []

    def rows() -> pa.RecordBatch:
        out = [pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(np.concatenate(near_n), pa.int64())]
        return pa.RecordBatch.from_arrays(out, ["word", "near", "near_n"])

    for own, own_n, others, others_n in _meetings(batches):
        # Words come to blocks of their own length or one more.
        j, i = near_pairs(others, own)
        if others is own:
            i, j = i[i < j], j[i < j]
        if not len(i):
            continue
        a, b = _texts(own, i), _texts(others, j)
        words += a + b
        near += b + a
        near_n += [others_n[j], own_n[i]]
        if len(words) > 50_000:
            yield rows()
            words, near, near_n = [], [], []
    if words:
        yield rows()


def _texts(codes: np.ndarray, rows: np.ndarray) -> list[str]:
    size = codes.shape[1]
    joined = codes[rows].tobytes().decode("utf-32-le")
    return [joined[k:k + size] for k in range(0, len(joined), size)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all near words of each of the distinct ``words``
    (word, n), in both directions. Empty words have none."""
    spark = words.sparkSession
    prepare(spark)
    keyed = words.where(F.length("word") > 0).select("word", "n", F.array(*_counts("word")).alias("block"))
    letters = F.sum(F.length("word"))
    sizes = keyed.groupBy("block").agg(F.ceil(letters / BLOCK_LETTERS).cast("int").alias("parts"))
    path = work_dir(spark, "word-blocks")
    (keyed.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
     .groupBy("block", "part").agg(F.collect_list(F.struct("word", "n")).alias("rows"), F.first("parts").alias("parts"))
     .select("block", "part", "parts", F.length(F.col("rows")[0]["word"]).alias("length"),
             F.array_join(F.col("rows")["word"], "").alias("words"), F.col("rows")["n"].alias("ns")).write.parquet(path))
    packed = spark.read.parquet(path)
    targets = packed.select("block", F.col("part").alias("target_part"))
    # Rows of one block meet once: the later part comes to the earlier one.
    sent = (packed.withColumnRenamed("block", "home").select("*", F.explode(_around("home")).alias("block")).join(targets, "block")
            .where((F.col("home") != F.col("block")) | (F.col("part") >= F.col("target_part")))
            .select(F.xxhash64("block", "target_part").alias("target"), "length", "words", "ns",
                    ((F.col("home") == F.col("block")) & (F.col("part") == F.col("target_part"))).alias("own")))
    return (sent.repartition("target").sortWithinPartitions("target", F.desc("own")).mapInArrow(_compare, PAIR_SCHEMA))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct ``words``
    (word, n).

    ``n_near`` counts the near words. The form of a word is its most frequent
    near word (of equals, the first in code point order), if that occurs
    ``ratio`` times as often or more; else null. ``root`` follows forms to the
    last, and is the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    spark = words.sparkSession
    counted, grouped = work_dir(spark, "words"), work_dir(spark, "near-words")
    words.select("word", "n").write.parquet(counted)
    words = spark.read.parquet(counted)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    fits = -F.col("best.minus_n") >= ratio * F.col("n")
    (words.join(near, "word", "left")
     .select("word", F.when(fits, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(fits, -F.col("best.minus_n")).alias("form_n")).write.parquet(grouped))
    result = spark.read.parquet(grouped)
    # Each doubling follows twice as many forms as the one before.
    roots = result.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = work_dir(spark, "roots")
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(path)
        roots = spark.read.parquet(path)
    return (result.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
