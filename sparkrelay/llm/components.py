"""Connected components of links between documents, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import written


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: ``node``, ``component``.

    ``links`` has ``a`` and ``b`` in any order, repeats and loops allowed; a node
    without links to others isn't returned.  Large and small stars take turns:
    larger neighbours of a node, then smaller ones, are hung on the least
    neighbour, until nothing changes.  That takes about as many turns as the logarithm
    of the longest path, and links never become more.
    """
    now = written(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        down = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(down, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        now = written(small.filter("u > v").distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
