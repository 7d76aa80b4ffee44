"""Connected components of graphs too large for one machine.

Two steps alternate until every component is a star around its smallest
vertex. Each moves edges towards smaller vertices and keeps the components
as they are:

* the *large star* of a vertex ties its larger neighbours to the smallest
  vertex around it;
* the *small star* of a vertex ties it and its smaller neighbours to the
  smallest of them.

The number of rounds grows with the logarithm of the longest path, and no
neighbourhood is ever gathered in one row. Joins merge sorted edges, so no
table of vertices is sent through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelex.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy("v").agg(F.min("u").alias("m"))
    return (both.where(F.col("u") > F.col("v")).join(least.hint("merge"), "v")
            .select(F.col("u").alias("v"), F.least("v", "m").alias("u")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("v").agg(F.min("u").alias("m"))
    ties = edges.join(least.hint("merge"), "v").where(F.col("u") != F.col("m")).select(F.col("u").alias("v"), F.col("m").alias("u"))
    return ties.unionByName(least.select("v", F.col("m").alias("u"))).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of an undirected edge list (a, b):
    the smallest vertex that can be reached from it, itself included.

    Edges may repeat, and may tie a vertex to itself. Edges with a null end
    are left out. Rounds are checkpointed; the driver reads one number each.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a is not null and b is not null")
    alone = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("v"), F.col("b").alias("u"))
    stars = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct().checkpoint())
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        # Done when no vertex is both tied to a smaller one and a centre:
        # then every vertex has one centre, or a large star would merge two.
        tied = stars.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        inner = stars.select(F.col("u").alias("v")).distinct().join(tied.hint("merge"), "v", "left_semi")
        if inner.select("v").unionByName(tied.where("n > 1").select("v")).isEmpty():
            break
    centres = stars.select(F.col("u").alias("v"), "u")
    return (stars.unionByName(centres).unionByName(alone)
            .groupBy(F.col("v").alias("vertex")).agg(F.min("u").alias("component")))
