"""Which article each copied word of a text most likely came from.

Many articles can hold the same passage. Word for word, a text's copied parts are
given to as few articles as possible: the one that explains most of what is still
open takes all of it, again and again.

A text may match any number of articles. Each round therefore looks only at the
most promising ones of every text. What an article could still take never grows,
so turns are final as long as they beat the best article left out of the round.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelex.functions import text as tx
from pagelex.operators.duplicates import distinct_fingerprints, fingerprint_occurrences
from pagelex.session import ship_package, work_dir

TURNS_SCHEMA = "text_id bigint, turn int, doc_id bigint, positions array<int>"


def covered_positions(suspects: DataFrame, articles: DataFrame, pairs: DataFrame, n: int = 5) -> DataFrame:
    """(text_id, doc_id, positions): the term positions of a text that lie in an
    n-gram which the article has too, for the given pairs."""
    sources = articles.select("doc_id", "text").join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    # Texts and articles meet at the n-grams they share. Pairs come in after that:
    # before, every n-gram of a text would have to move once for each of its articles.
    starts = (fingerprint_occurrences(suspects, "text_id", n).join(distinct_fingerprints(sources, "doc_id", n).hint("merge"), "hash")
              .join(pairs.select("text_id", "doc_id").distinct(), ["text_id", "doc_id"], "left_semi")
              .groupBy("text_id", "doc_id").agg(F.collect_list("pos").alias("starts")))
    return starts.select("text_id", "doc_id", F.array_distinct(F.flatten(
        F.transform("starts", lambda p: F.sequence(p, p + n - 1)))).alias("positions"))


def turns(batch: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that lets the best ``batch`` articles of one text take their
    turns. One more article may follow them, as the best of all others."""
    def take(rows: pd.DataFrame) -> pd.DataFrame:
        still = {int(d): set(p) for d, p in zip(rows["doc_id"], rows["positions"])}

        def worth(doc_id: int) -> tuple[int, int]:
            return len(still[doc_id]), -doc_id

        others = (0, 0)
        if len(still) > batch:
            last = min(still, key=worth)
            others = worth(last)
            del still[last]
        taken = []
        while still:
            best = max(still, key=worth)
            if not still[best] or worth(best) < others:
                break
            positions = still.pop(best)
            taken.append((rows["text_id"].iloc[0], len(taken), best, sorted(positions)))
            for left in still.values():
                left -= positions
        return pd.DataFrame(taken, columns=["text_id", "turn", "doc_id", "positions"])

    return take


def sources(suspects: DataFrame, articles: DataFrame, pairs: DataFrame, n: int = 5, batch: int = 50) -> DataFrame:
    """(text_id, rank, doc_id, terms, share): the articles that each text's copied
    terms are attributed to, in the order of their turns.

    ``terms`` counts the positions an article took, ``share`` is their part of all
    terms of the text. Of equally good articles the one with the smallest doc_id
    takes them. Texts without ``pairs`` (text_id, doc_id) have no rows.
    """
    spark = suspects.sparkSession
    ship_package(spark)

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    still = written(covered_positions(suspects, articles, pairs, n), "covered")
    order = Window.partitionBy("text_id").orderBy(F.desc(F.size("positions")), "doc_id")
    rounds = []
    while not still.isEmpty():
        best = still.withColumn("place", F.row_number().over(order)).where(F.col("place") <= batch + 1).drop("place")
        taken = written(best.groupBy("text_id").applyInPandas(turns(batch), TURNS_SCHEMA), "turns")
        rounds.append(taken.select("text_id", F.lit(len(rounds)).alias("round"), "turn", "doc_id", F.size("positions").alias("terms")))
        gone = taken.groupBy("text_id").agg(F.flatten(F.collect_list("positions")).alias("gone"))
        still = written(still.join(gone, "text_id").select("text_id", "doc_id", F.array_except("positions", "gone").alias("positions"))
                        .where(F.size("positions") > 0), "covered")
    if not rounds:
        return spark.createDataFrame([], "text_id bigint, rank int, doc_id bigint, terms int, share double")
    every = rounds[0]
    for more in rounds[1:]:
        every = every.unionByName(more)
    lengths = suspects.select("text_id", F.size(tx.terms("text")).alias("length"))
    rank = F.row_number().over(Window.partitionBy("text_id").orderBy("round", "turn"))
    return every.join(lengths, "text_id").select("text_id", rank.alias("rank"), "doc_id", "terms", (F.col("terms") / F.col("length")).alias("share"))
