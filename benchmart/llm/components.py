"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of ``edges`` (a, b) can reach, as (id, component).

    Two steps alternate until nothing changes: every node hands its larger, then its smaller
    neighbours to the smallest one it knows. Only minima per node are computed, so a node
    with many neighbours needs no group of its own. Ids that reach no smaller one are left out.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = checkpoint(
            links.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                            F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                                          .alias("e")).select("e.*").where("u > v").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
