"""Connected components by rounds of joins, for graphs whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each other linked node.

    ``links`` has two non-null long columns, ``a`` and ``b``; direction, repeats and self-links do not
    matter. Returns ``node`` and ``component`` for every linked node but the smallest of its component.

    Each round rewires nodes to the smallest neighbour, first from the larger ends of the links, then
    from the smaller ones, until every component is a star around its smallest node. The number of
    rounds grows with the logarithm of the node count. A round is checkpointed in the shared folder,
    so that a lost executor costs one round at most.
    """
    stars = (links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct().checkpoint())
    before = None
    while True:
        ends = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = ends.groupBy("node").agg(F.min("root").alias("low"))
        large = (ends.where(F.col("root") > F.col("node")).join(low, "node")
                     .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").where(F.col("root") != F.col("low"))
                      .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = (small.unionByName(low.withColumnRenamed("low", "root"))
                      .distinct().checkpoint())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("root").alias("component"))
        before = state
