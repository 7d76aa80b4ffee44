"""Articles that resemble each other most in their vocabulary.

Every article is a vector of its terms' weights, and the similarity of two is the
cosine between them. Articles with the same words in the same numbers form one
class, which is compared with others once.

Frequent words relate everything to everything, so pairs are never made into rows.
The classes are dealt into blocks of some thousands. For each two blocks, a task
multiplies their weights as matrices and keeps the best of each class. The work grows
with the square of the classes; the memory of a task doesn't grow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelex.session import work_dir

#: Most classes of a block, but for chance; few classes still make several blocks.
BLOCK = 4096
#: Terms that are multiplied at once.
TERMS = 256


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def classes(postings: DataFrame) -> DataFrame:
    """(doc_id, class): articles with the same terms in the same numbers have the
    smallest doc_id among them as their class."""
    word = F.concat_ws(" ", "term", F.size("positions"))
    keyed = postings.groupBy("doc_id").agg(F.sha2(F.array_join(F.sort_array(F.collect_list(word)), "\n"), 256).alias("words"))
    return keyed.join(keyed.groupBy("words").agg(F.min("doc_id").alias("class")), "words").select("doc_id", "class")


def class_weights(postings: DataFrame, members: DataFrame) -> DataFrame:
    """(class, term, weight): tf * ln(N / df) of each term, divided by the
    length of the class's vector. Terms that every article has weigh nothing and are
    left out."""
    articles = members.agg(F.count(F.lit(1)).alias("n"))
    firsts = members.where("doc_id = class").select("doc_id")
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = (postings.join(firsts, "doc_id", "left_semi").join(counts, "term").join(F.broadcast(articles)).where("df < n")
           .select(F.col("doc_id").alias("class"), "term", (F.size("positions") * F.log(F.col("n") / F.col("df"))).alias("raw")))
    lengths = raw.groupBy("class").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    return raw.join(lengths, "class").select("class", "term", (F.col("raw") / F.col("length")).alias("weight"))


def _similarities(one: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """The summed products of two blocks: a row for each class of ``one``, a column
    for each of ``other``."""
    rows, columns = (1 + max(int(p.max()) for p in block["places"]) for block in (one, other))
    found = np.zeros((rows, columns))
    shared = one.merge(other, on="term", suffixes=("", "_other"))
    frequent = []
    for ours, weights, theirs, others in zip(shared["places"], shared["weights"], shared["places_other"], shared["weights_other"]):
        if len(ours) * len(theirs) * 100 > rows * columns:
            frequent.append((ours, weights, theirs, others))
        else:
            found[np.ix_(ours, theirs)] += np.outer(weights, others)
    for start in range(0, len(frequent), TERMS):
        some = frequent[start:start + TERMS]
        left, right = np.zeros((rows, len(some))), np.zeros((len(some), columns))
        for i, (ours, weights, theirs, others) in enumerate(some):
            left[ours, i], right[i, theirs] = weights, others
        found += left @ right
    return np.round(found, 9)


def _best(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest numbers above 0 in each row, the first of equal ones."""
    least = np.partition(found, -k, axis=1)[:, -k] if found.shape[1] > k else np.zeros(len(found))
    row, column = np.nonzero((found > 0) & (found >= least[:, None]))
    order = np.lexsort((column, -found[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def similar_classes(weights: DataFrame, k: int = 10) -> DataFrame:
    """(class, other, similarity): the ``k`` most similar classes of each, and
    possibly more."""
    classes = weights.select("class").distinct()
    n = classes.count()
    blocks = max(n // BLOCK, min(n // 256, 7)) + 1
    place = F.row_number().over(Window.partitionBy("block").orderBy("class")) - 1
    placed = _written(classes.withColumn("block", F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int")).withColumn("place", place), "related-places")
    packed = _written(weights.join(placed, "class").groupBy("block", "term").agg(F.collect_list(F.struct("place", "weight")).alias("found"))
                      .select("block", "term", F.col("found.place").alias("places"), F.col("found.weight").alias("weights")), "related-blocks")
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = packed.withColumn("partner", partner).select(F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"), "*")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = int(rows["first"].iloc[0]), int(rows["second"].iloc[0])
        one, other = (rows.loc[rows["block"] == b, ["term", "places", "weights"]] for b in (first, second))
        out = []
        if len(one) and len(other):
            found = _similarities(one, other)
            if first == second:
                np.fill_diagonal(found, 0)
            for a, b, scores in ((first, second, found), (second, first, found.T))[:1 + (first != second)]:
                row, column = _best(scores, k)
                out.append(pd.DataFrame({"block": a, "place": row, "other_block": b, "other_place": column, "similarity": scores[row, column]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["block", "place", "other_block", "other_place", "similarity"])

    near = paired.groupBy("first", "second").applyInPandas(compare, "block int, place int, other_block int, other_place int, similarity double")
    others = placed.select(F.col("class").alias("other"), F.col("block").alias("other_block"), F.col("place").alias("other_place"))
    return near.join(placed, ["block", "place"]).join(others, ["other_block", "other_place"]).select("class", "other", "similarity")


def related_articles(postings: DataFrame, k: int = 10) -> DataFrame:
    """(doc_id, rank, related_id, similarity): the ``k`` articles most similar to
    each, equal ones by ascending id.

    ``postings`` is a flat index (term, doc_id, positions). Articles without
    terms, or with terms that all articles have, are related to none.
    """
    members = _written(classes(postings), "related-classes")
    weights = _written(class_weights(postings, members), "related-weights")
    order = Window.partitionBy("class").orderBy(F.desc("similarity"), "other")
    near = similar_classes(weights, k).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("class", "other", "similarity")
    itself = weights.select("class").distinct().select("class", F.col("class").alias("other"), F.lit(1.0).alias("similarity"))
    # One more than k of each class, as an article isn't related to itself.
    first = (members.withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("doc_id"))).where(F.col("place") <= k + 1)
             .select(F.col("class").alias("other"), F.col("doc_id").alias("related_id")))
    offered = (near.unionByName(itself).join(first, "other")
               .withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy(F.desc("similarity"), "related_id"))).where(F.col("place") <= k + 1))
    best = Window.partitionBy("doc_id").orderBy("place")
    return (members.join(offered, "class").where(F.col("doc_id") != F.col("related_id")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("doc_id", "rank", "related_id", "similarity"))
