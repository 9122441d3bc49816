"""Deal documents to shards of nearly equal size, keeping equal texts together.

Groups of equal texts are dealt by longest processing time: largest first,
each to the shard that has least so far, which a heap keeps at hand.  Where a
group goes depends only on its size, so the plan is made on the number of
groups per size class, a table that stays small whatever the corpus holds.  Groups
of a class are equal to within one part in 512 and are dealt by the handful
while many are left, one by one in the end.  Spark numbers the groups of each
class, and a group's number picks its shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import read, saved, whole_text
from ledgerwise.operators.ranking import number_rows

SHARDS = 24
#: Sizes keep this many leading bits; smaller ones are exact.
CLASS_BITS = 10
#: What a document takes besides its text.
ROW_BYTES = 8


def size_class(size: Column) -> Column:
    """The size with all but its leading bits cut off."""
    spare = F.greatest(F.length(F.bin(size)) - CLASS_BITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, spare), spare)


def plan_shards(classes: Iterable[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """For each (size class, groups, their size together), how many of its groups each shard takes.

    The numbers are running totals over the shards, so that the groups numbered
    from one total up to the next belong to one shard.
    """
    heap = [(0.0, shard) for shard in range(shards)]
    plan = []
    for label, left, size in sorted(classes, reverse=True):
        each, taken = size / left, [0] * shards
        while left:
            load, shard = heap[0]
            some = max(1, left // (2 * shards))
            heapq.heapreplace(heap, (load + some * each, shard))
            taken[shard] += some
            left -= some
        plan.append((label, [sum(taken[:shard + 1]) for shard in range(shards)]))
    return plan


def deal_to_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, ``size`` (UTF-8 bytes and ``ROW_BYTES``), ``text_crc32``, ``shard`` and its place ``slot`` there.

    Rows with equal texts share a shard, null and empty texts count as equal.
    Slots run from 0 without gaps.  A group larger than a shard's share fills a shard alone.
    Repeated rows and null keys are rows like any other.
    """
    body = whole_text(text)
    rows = saved(docs.select(F.col(key).alias("key"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
                             F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("group"),
                             F.monotonically_increasing_id().alias("row")), "sizes")
    # Texts that only share the hash merely stay together too.
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes")).withColumn("class", size_class(F.col("bytes")))
    numbered = saved(number_rows(groups, [F.col("group")], partition_by=["class"], row_number="number"), "groups")
    classes = numbered.groupBy("class").agg(F.count("*"), F.sum("bytes")).collect()  # at most 512 for each doubling of the size
    plan = docs.sparkSession.createDataFrame(plan_shards(map(tuple, classes), shards), "class long, ends array<long>")
    place = F.size(F.filter("ends", lambda end: end < F.col("number")))
    placed = saved(numbered.join(F.broadcast(plan), "class").select("group", place.alias("shard")), "places")
    dealt = rows.join(placed, "group").drop("group")
    return number_rows(dealt, [F.col("key"), F.col("row")], partition_by=["shard"], row_number="slot").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of nearly equal bytes.

    ``grown_shard`` is null: another number of shards deals all documents anew.
    """
    return deal_to_shards(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
