"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import shared_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach.

    ``links`` has two columns u and v of whole numbers.  Each round links
    every node's larger neighbours, then its smaller ones, to the smallest it
    knows (large-star and small-star), until nothing changes; the number of
    rounds grows with the logarithm of the longest path.  Links are written
    to the shared checkpoint folder each round.  Returns (node, root) for
    every node that isn't its own root."""
    shared_root(links.sparkSession)
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    links, last = links.distinct().checkpoint(), None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(
            F.col("u").alias("v"), "m"))).alias("_link")).select(F.col("_link.v").alias("u"), F.col("_link.m").alias("v")))
        links = small.where("u != v").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        last = state
