"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``component``, for edges (a, b).

    Alternates two rewirings that keep the components and end in stars around the smallest nodes:
    first every node hands its larger neighbours to its smallest neighbour, then its smaller ones.
    The number of steps grows with the logarithm of a component's size.  Each step is a table in the
    shared folder, so a lost executor costs one step.
    """
    pairs = stage(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = pairs.union(pairs.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        rewired = (large.join(small, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                   .union(small.select("u", "m")).distinct())
        rewired = stage(rewired, "links")
        new = rewired.exceptAll(pairs).isEmpty() and pairs.exceptAll(rewired).isEmpty()
        pairs = rewired
        if new:
            break
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
