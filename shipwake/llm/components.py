"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``) with the smallest node they reach.

    Nodes are linked to the smallest neighbour of each of their neighbours, by
    turns on the larger and on the smaller side, until every component is a
    star.  The number of turns grows with the logarithm of a component's
    length.  Returns (``node``, ``root``) for all nodes but the roots.
    """
    star = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    star = materialize(star.filter("node != root").distinct())
    before = None
    while (now := star.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = star.union(star.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (both.join(least, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
            .alias("edge")).select("edge.*").filter("node != root").distinct())
        star = materialize(small)
    return star
