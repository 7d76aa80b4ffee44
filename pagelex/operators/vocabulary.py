"""Finding words of the index that a request names only roughly.

Input is the vocabulary of an index: (term, df, cf), one row per term. Both
searches look up keys made from the words, so neither compares each request with
the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters at the start of a word whose deletions are its keys.
PREFIX = 9
#: Length of the letter sequences by which patterns are looked up.
GRAM = 3
#: Marks of the start and end of a word; no term has them.
START, END = "^", "$"


def _without_one(word: Column) -> Column:
    """The distinct words that lack one letter of ``word``."""
    length = F.length(word)
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, length))))


def deletion_keys(word: Column) -> Column:
    """Keys of which two words share one whenever two edits or fewer (a letter
    inserted, deleted or replaced) turn one into the other.

    They are the word's first letters, and what is left of these without any one
    or two. Aligning the two beginnings, what both keep is a key of either.
    """
    start = F.substring(word, 1, PREFIX)
    once = _without_one(start)
    return F.array_distinct(F.concat(F.array(start), once, F.flatten(F.transform(once, _without_one))))


def similar_terms(asked: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(asked, term, distance, df): for each distinct ``term`` of ``asked`` that
    the vocabulary lacks, all its terms one or two edits away. Null and empty
    terms have none."""
    unknown = (asked.where(F.length("term") > 0).select("term").distinct().join(vocabulary, "term", "left_anti")
               .select(F.col("term").alias("asked")))
    wanted = unknown.select("asked", F.explode(deletion_keys(F.col("asked"))).alias("key"))
    offered = vocabulary.select("term", "df", F.explode(deletion_keys(F.col("term"))).alias("key"))
    distance = F.levenshtein("asked", "term", 2)
    return (wanted.join(offered, "key").where(F.abs(F.length("asked") - F.length("term")) <= 2)
            .select("asked", "term", "df").distinct().withColumn("distance", distance)
            .where("distance between 1 and 2").select("asked", "term", "distance", "df"))


def gram_index(vocabulary: DataFrame) -> DataFrame:
    """(gram, term, df, cf): each term under every sequence of ``GRAM`` letters
    in it, with its start and end marked."""
    marked = F.concat(F.lit(START), F.col("term"), F.lit(END))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - GRAM + 1, F.lit(1))), lambda i: F.substring(marked, i, F.lit(GRAM)))
    return vocabulary.select(F.explode(F.array_distinct(grams)).alias("gram"), "term", "df", "cf")


def pattern_grams(pattern: str) -> list[str]:
    """The letter sequences that every match of a pattern must have."""
    parts = f"{START}{pattern}{END}".split("*")
    return sorted({part[i:i + GRAM] for part in parts for i in range(len(part) - GRAM + 1)})


def matching_terms(grams: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """(pattern, term, df, cf): the terms that match each pattern (lowercased) as
    a whole, where ``*`` stands for any letters or none.

    ``grams`` is a ``gram_index``, best stored sorted by gram: a pattern reads
    only the terms under its rarest sequence. A pattern without any, such as
    ``*a*``, reads each term once, under the sequence that starts it.
    """
    needed = {p.lower(): pattern_grams(p.lower()) for p in patterns}
    if not needed:
        raise ValueError("no pattern given")
    # One count for each sequence in the patterns.
    asked = sorted({g for of in needed.values() for g in of})
    sizes = {r["gram"]: r["count"] for r in grams.where(F.col("gram").isin(asked)).groupBy("gram").count().collect()} if asked else {}

    def matches(pattern: str) -> DataFrame:
        of = needed[pattern]
        chosen = F.col("gram") == min(of, key=lambda g: sizes.get(g, 0)) if of else F.col("gram").startswith(START)
        like = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_").replace("*", "%")
        return grams.where(chosen & F.col("term").like(like)).select(F.lit(pattern).alias("pattern"), "term", "df", "cf")

    return reduce(DataFrame.unionByName, map(matches, sorted(needed)))
