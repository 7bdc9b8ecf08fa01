"""Connected components of a graph given as a table of links.

Every node keeps the lowest label it has heard of. In each round the links are
replaced by links from every node's neighbours, and from the node itself, to
its lowest neighbour; the links of a component soon form a star around its
lowest node. Each round is written to the shared folder, so the plan stays
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taximeter.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) of every node in the columns ``a`` and ``b``.

    Nodes may be of any type that can be ordered. Links from a node to itself
    are ignored, and so are nodes that have no others.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Large star: all higher neighbours of a node link to its lowest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node and its lower neighbours link to the lowest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = joined.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        if following.exceptAll(edges).isEmpty() and edges.exceptAll(following).isEmpty():
            break
        edges = following
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
