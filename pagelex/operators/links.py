"""Links between the articles of a dump, and the rank they give each article."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelex.operators.pages import normalize_title
from pagelex.session import work_dir

#: What directly follows two opening brackets, up to a label, section or bracket.
LINK_TARGET = r"(?<=\[\[)[^|#\[\]]+"
#: Steps along links that are combined into one better guess.
STEPS = 6


def article_links(articles: DataFrame, redirects: DataFrame) -> DataFrame:
    """(source, target): which article links to which, each pair once.

    ``articles`` has doc_id, title and raw_text; ``redirects`` has (doc_id,
    final_id), null where a chain leads nowhere. Links to a redirect count for
    its final article. Links of redirects, to unknown titles and of an article to
    itself are left out. Of articles with one title, the smallest doc_id counts.
    """
    named = F.array_distinct(F.transform(F.regexp_extract_all("raw_text", F.lit(LINK_TARGET), 0), normalize_title))
    links = (articles.join(redirects, "doc_id", "left_anti").select(F.col("doc_id").alias("source"), F.explode(named).alias("title")))
    by_title = articles.groupBy(normalize_title(F.col("title")).alias("title")).agg(F.min("doc_id").alias("doc_id"))
    leads = (by_title.join(redirects.withColumn("redirect", F.lit(True)), "doc_id", "left")
             .select("title", F.when(F.col("redirect"), F.col("final_id")).otherwise(F.col("doc_id")).alias("target")).where("target is not null"))
    return links.join(leads, "title").where("source != target").select("source", "target").distinct()


def link_rank(articles: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 1e-11) -> DataFrame:
    """(doc_id, links_in, links_out, rank) of each of the ``articles`` (doc_id).

    A reader follows a random link of an article with probability ``damping``,
    and else, or where there is none, turns to any article. ``rank`` is the share
    of time spent at an article; ranks sum to 1.

    Those who turn anywhere reach all articles alike, so they only scale the
    result. It is enough to start one reader at every article, add those that
    come along links, and divide by the total in the end. Every few steps the sums
    so far are written and weighted such that they would change least in a next
    step (reduced rank extrapolation), until a step changes less than
    ``precision`` of the total. The driver reads a few numbers each time, however
    many articles there are.
    """
    spark = articles.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    out = links.groupBy(F.col("source").alias("doc_id")).agg(F.count(F.lit(1)).cast("int").alias("links_out"))
    into = links.groupBy(F.col("target").alias("doc_id")).agg(F.count(F.lit(1)).cast("int").alias("links_in"))
    nodes = written(articles.select("doc_id").join(into, "doc_id", "left").join(out, "doc_id", "left").fillna(0, ["links_in", "links_out"]), "nodes")
    share = (damping / F.col("links_out")).alias("share")
    followed = written(links.join(out.withColumnRenamed("doc_id", "source"), "source").select("source", "target", share), "links")
    readers = nodes.select("doc_id", F.lit(1.0).alias("y0"))
    while True:
        for i in range(STEPS):
            arriving = (followed.join(readers.select(F.col("doc_id").alias("source"), f"y{i}"), "source")
                        .groupBy(F.col("target").alias("doc_id")).agg(F.sum(F.col("share") * F.col(f"y{i}")).alias("arriving")))
            readers = readers.join(arriving, "doc_id", "left").withColumn(f"y{i + 1}", 1 + F.coalesce("arriving", F.lit(0.0))).drop("arriving")
        readers = written(readers, "readers")
        changes = [F.col(f"y{i + 1}") - F.col(f"y{i}") for i in range(STEPS)]
        total, change, *products = (x or 0.0 for x in readers.agg(
            F.sum(f"y{STEPS}"), F.sum(F.abs(changes[-1])), *[F.sum(a * b) for a in changes for b in changes]).first())
        if change <= precision * total:
            break
        weights = np.linalg.pinv(np.reshape(products, (STEPS, STEPS)), rcond=1e-14, hermitian=True).sum(1)
        weights /= weights.sum()
        guess = sum(float(w) * F.col(f"y{i + 1}") for i, w in enumerate(weights))
        readers = readers.select("doc_id", guess.alias("y0"))
    readers = readers.select("doc_id", F.col(f"y{STEPS}").alias("readers"))
    return nodes.join(readers, "doc_id").select("doc_id", "links_in", "links_out", (F.col("readers") / F.lit(float(total or 1))).alias("rank"))
