"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import discard, saved


def _to_lowest(pairs: DataFrame, strict: bool) -> DataFrame:
    """Link each node's neighbours to the lowest node around it.

    ``pairs`` lists every neighbour ``b`` of ``a``.  With ``strict``, only
    neighbours above ``a`` are relinked.  The lowest nodes are written out first, so the
    join below can split a node with very many neighbours.
    """
    lowest = saved(pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "lowest")
    around = pairs.join(lowest, "a")
    if strict:
        return around.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return around.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        lowest.select("a", F.col("low").alias("b"))).filter("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the lowest ``root`` it is linked with, for every node above its root.

    ``links`` has columns ``a`` and ``b``.  Alternately relinking the higher
    and the lower neighbours of every node to the lowest one flattens each
    component to a star within a few rounds.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    while True:
        chained = edges.select("a").join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        forked = edges.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a")
        if chained.unionByName(forked).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = saved(_to_lowest(both, True).distinct(), "edges")
        discard(edges)
        edges = saved(_to_lowest(higher.filter("b < a"), False).distinct(), "edges")
        discard(higher)
