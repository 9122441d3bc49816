"""The trie of conversations: what they share from their first turn on.

A node stands for a sequence of turns that some conversation starts with.
Training or serving shared turns once saves their tokens in all other
conversations, and the subtree totals say where that pays.

Each turn is hashed together with its position, so the sum of these hashes
identifies a sequence of turns, and taking off the last one gives its parent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import saved
from ledgerwise.llm.contraction import subtree_totals
from ledgerwise.operators.ranking import number_rows
from ledgerwise.operators.scan import ordered_scan

#: Two 64-bit hashes; their sums over any number of turns fit the decimals.
HASHES = ("h0", "h1")
PATH = ("depth", "p0", "p1")
DIGEST = ["node", "depth", "ends_sha256"]


def _spread(seed: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    A node is known by the smallest id of its members, the conversations that
    start with it, and its ``depth`` in turns; ``parent_<key>`` names its
    parent.  It has ``n_convs`` members, ``n_children``, ``n_leaves`` in its
    subtree, and ``saved_tokens``: the characters that the subtree's turns repeat.
    The second table has each id with the ``node`` and ``depth`` it ends at.

    Turns are ordered by ``turn``, nulls first; turns that share it, by role
    and then in a fixed order.  A null role or text is empty.  ``ids`` may list
    conversations without turns, which end at the root.  Rows without an id
    take no part, and without conversations there is no root.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), said[0].alias("role"), F.length(said[1]).cast("long").alias("chars"),
        *(F.xxhash64(F.lit(seed), *said).alias(h) for seed, h in enumerate(HASHES)))
    placed = number_rows(rows, [F.col("turn").asc_nulls_first(), F.col("role"), *map(F.col, HASHES)], partition_by=["key"], row_number="depth")
    placed = placed.select("key", "depth", "chars", *(_spread(i, F.col(h), F.col("depth")).alias(h) for i, h in enumerate(HASHES)))
    paths = saved(ordered_scan(placed, [F.col("depth")], ["key"], running_sums={"p0": F.col("h0"), "p1": F.col("h1")}), "paths")

    everyone = paths.select("key")
    if ids is not None:
        everyone = everyone.unionByName(ids.select(F.col(key).alias("key")).filter("key is not null"))
    last = saved(everyone.distinct().join(paths.groupBy("key").agg(F.max_by(F.struct(*PATH), "depth").alias("last")), "key", "left").select(
        "key", *(F.coalesce(f"last.{c}", F.lit(0).cast(paths.schema[c].dataType)).alias(c) for c in PATH)), "last-turns")
    root = last.agg(F.min("key").alias("key"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    zero = {c: F.lit(0).cast(paths.schema[c].dataType) for c in (*PATH, *HASHES, "chars")}
    nodes = saved(paths.groupBy(*PATH).agg(
        F.min("key").alias("key"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in (*HASHES, "chars"))).unionByName(
        root.withColumns(zero)).withColumn("id", F.monotonically_increasing_id()), "nodes")

    above = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(p).alias(f"_{p}") for p in PATH[1:]),
                         F.col("id").alias("parent"), F.col("key").alias("parent_key"))
    before = nodes.withColumns({f"_{p}": (F.col(p) - F.col(h)).cast(nodes.schema[p].dataType) for p, h in zip(PATH[1:], HASHES)})
    linked = saved(before.join(above, ["depth", "_p0", "_p1"], "left").select(
        "id", "key", "depth", "parent", "parent_key", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "linked")
    children = linked.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    tree = saved(linked.join(children, "id", "left").fillna(0, ["n_children"]).withColumn(
        "n_leaves", (F.col("n_children") == 0).cast("long")), "trie")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    full = tree.drop("n_leaves", "saved_tokens").join(totals, "id").select(
        F.col("key").alias(key), "depth", F.col("parent_key").alias(f"parent_{key}"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = last.join(nodes.select(*PATH, F.col("key").alias("node")), list(PATH)).select(F.col("key").alias(key), "node", "depth")
    return full, ends


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node; its blocks follow each other, possibly over several batches."""
    current, digest, done = None, None, []
    for batch in batches:
        for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
            if (node, depth) == current:
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = (node, depth), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), DIGEST)
            done = []
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, digest.hexdigest())], DIGEST)


def ends_digest(ends: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per ``node`` and ``depth``, the SHA-256 of the ids that end there, rising and joined by commas.

    The ids are joined in blocks first, and the blocks are hashed as they come
    in order, so any number of conversations may end at one node.
    """
    block = F.floor(F.col(key) / 1000)
    joined = ends.groupBy("node", "depth", block.alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(key)), lambda i: i.cast("string")), ",").alias("ids"))
    return joined.repartition("node", "depth").sortWithinPartitions("node", "depth", "block").mapInArrow(
        _hash_in_order, "node long, depth long, ends_sha256 string")
