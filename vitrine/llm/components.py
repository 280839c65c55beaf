"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for links ``a``, ``b``.

    Every round first ties the larger neighbours of a node to the smallest one, then
    the smaller ones, until each component is a star around its smallest node. The number
    of rounds grows with the logarithm of the longest chain. Neighbours are only ever
    reduced to their minimum, so a node with any number of links needs no more memory.
    Nodes without a link to another node don't come back.
    """
    def both(edges: DataFrame) -> DataFrame:
        return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = _measure(edges)
    while size[0]:
        pairs = both(edges)
        lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = pairs.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                  F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = saved(small)
        last, size = size, _measure(edges)
        if size == last:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _measure(edges: DataFrame) -> tuple:
    """The number of links and a sum over them, which stay the same only at the end."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]
