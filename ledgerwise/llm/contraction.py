"""Subtree totals of a forest by parallel tree contraction.

A tree as deep as it is large would take a join per level from the leaves up.
Here every round shortens all of it: it rakes all leaves into their parents,
then compresses chains by taking out nodes with a single child, no two of them
neighbours.  A third of every chain goes in each round, so the rounds grow with
the logarithm of the size whatever the shape.  Taken out nodes remember the child that was left
below them, and are expanded again at the end.

Nodes do not look up their neighbours.  Each keeps the number of its children
and the exclusive or of their ids, which is the id of the child once one is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import saved


def _without(tree: DataFrame, values: list[str], gone: Column, heir: Column) -> DataFrame:
    """Take nodes out of the tree; a parent takes over their values and, as its child, the ``heir``."""
    leaving = tree.filter(gone)
    to_parent = leaving.select(
        F.col("parent").alias("id"), F.when(heir.isNull(), -1).otherwise(0).alias("_fewer"),
        F.col("id").bitwiseXOR(F.coalesce(heir, F.lit(0))).alias("_swap"), F.lit(None).cast("long").alias("_up"),
        *(F.col(v).alias(f"_{i}") for i, v in enumerate(values)))
    to_heir = leaving.filter(heir.isNotNull()).select(
        heir.alias("id"), F.lit(0).alias("_fewer"), F.lit(0).cast("long").alias("_swap"), F.col("parent").alias("_up"),
        *(F.lit(0).cast("long").alias(f"_{i}") for i in range(len(values))))
    news = to_parent.unionByName(to_heir).groupBy("id").agg(
        F.sum("_fewer").alias("_fewer"), F.bit_xor("_swap").alias("_swap"), F.max("_up").alias("_up"),
        *(F.sum(f"_{i}").alias(f"_{i}") for i in range(len(values))))
    none = F.lit(0)
    return saved(tree.filter(~gone).join(news, "id", "left").select(
        "id", F.coalesce("_up", "parent").alias("parent"), (F.col("kids") + F.coalesce("_fewer", none)).alias("kids"),
        F.col("kid").bitwiseXOR(F.coalesce("_swap", none)).alias("kid"),
        *((F.col(v) + F.coalesce(f"_{i}", none)).alias(v) for i, v in enumerate(values))), "tree")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sums of ``values`` over each node and all below it.

    ``nodes`` has unique long ids, the ``parent`` of each (null for a root) and
    long values, and must give the same rows whenever it is read.
    """
    below = nodes.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("kids"), F.bit_xor("id").alias("kid"))
    none = F.lit(0).cast("long")
    tree = saved(nodes.join(below, "id", "left").select(
        "id", "parent", F.coalesce("kids", none).alias("kids"), F.coalesce("kid", none).alias("kid"), *values), "tree")
    inner, nothing = F.col("parent").isNotNull(), F.lit(None).cast("long")
    leaf, turn, taken = inner & (F.col("kids") == 0), 0, []
    while not tree.filter(inner).isEmpty():
        taken.append(tree.filter(leaf).select("id", nothing.alias("next"), *values))
        tree = _without(tree, values, leaf, nothing)
        order = {name: F.xxhash64(name, F.lit(turn)) for name in ("id", "parent", "kid")}
        link = inner & (F.col("kids") == 1) & (order["id"] > order["parent"]) & (order["id"] > order["kid"])
        taken.append(tree.filter(link).select("id", F.col("kid").alias("next"), *values))
        tree = _without(tree, values, link, F.col("kid"))
        turn += 1
    totals = saved(reduce(DataFrame.unionByName, taken, tree.select("id", nothing.alias("next"), *values)), "totals")
    while not totals.filter("next is not null").isEmpty():
        # A node's total is its own plus that of the child it left; following two steps at once halves the way.
        rest = totals.select(F.col("id").alias("next"), F.col("next").alias("_next"), *(F.col(v).alias(f"_{i}") for i, v in enumerate(values)))
        longer = totals.filter("next is not null").join(rest, "next").select(
            "id", F.col("_next").alias("next"), *((F.col(v) + F.col(f"_{i}")).alias(v) for i, v in enumerate(values)))
        totals = saved(totals.filter("next is null").unionByName(longer), "totals")
    return totals.drop("next")
