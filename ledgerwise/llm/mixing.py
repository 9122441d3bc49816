"""Choose whole copies of documents so that every source meets a target weight.

A source's target divided by its size is the number of copies each of its
documents should get, usually a fraction.  The fractions are rounded by a
pivotal method: two documents exchange mass at random, keeping both their
words in total and each one's expected copies, until one of them is integral;
the other goes on to the next exchange.  Groups of a few hundred documents do
this independently, and what each leaves over meets again one level up, so a
reduction tree ends with a single fractional document per source.

Everything runs as native column expressions, joins and aggregations.  Random
numbers are hashes of the documents' keys, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import WORD, read, saved, whole_text

MAX_COPIES = 3
GROUP = 256
EPSILON = 1e-9
UNIT = "struct<size:bigint,id:bigint,part:double>"


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, ordered by name with null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def source_targets(sources: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Share the total size over the sources by weight, none above ``max_copies`` times its size.

    ``sources`` has one row per source: source, source_size, weight.  What a
    capped source can't take is shared among the others by weight.  Ordered by
    the level at which they hit their caps, the capped sources come first.  The
    level that the rest would share rises as long as capped sources are set
    aside and falls afterwards, so its maximum is the common level.
    """
    cap = max_copies * F.col("source_size")
    order = Window.orderBy(F.col("hit"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    ranked = sources.withColumns({"cap": cap.cast("double"), "hit": cap / F.col("weight"),
                                  "total": F.sum("source_size").over(everything).cast("double")})
    ranked = ranked.withColumn("level", level)
    common = F.max("level").over(everything)
    return ranked.withColumn("common", common).select(
        "source", "source_size", F.least("cap", F.col("common") * F.col("weight")).alias("target"))


def _exchange(units: Column, seed: int) -> Column:
    """Round a group's fractions: the integral documents with their extra copy (0 or 1), and the one left over."""
    def step(acc: Column, b: Column) -> Column:
        a = acc["open"]
        ratio = b["size"] / a["size"]
        up = F.least(1 - a["part"], b["part"] * ratio)
        down = F.least(a["part"], (1 - b["part"]) * ratio)
        draw = F.pmod(F.xxhash64(a["id"], b["id"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
        moved = F.when(draw * (up + down) < down, up).otherwise(-down)
        part_a, part_b = a["part"] + moved, b["part"] - moved / ratio
        settled_a = (part_a < EPSILON) | (part_a > 1 - EPSILON)

        def unit(size: Column, key: Column, part: Column) -> Column:
            return F.struct(size.alias("size"), key.alias("id"), part.alias("part"))

        new_a, new_b = unit(a["size"], a["id"], part_a), unit(b["size"], b["id"], part_b)
        return F.when(a.isNull(), F.struct(b.alias("open"), acc["done"].alias("done"))).when(
            settled_a, F.struct(new_b.alias("open"), F.array_append(acc["done"], new_a).alias("done"))).otherwise(
            F.struct(new_a.alias("open"), F.array_append(acc["done"], new_b).alias("done")))

    start = F.struct(F.lit(None).cast(UNIT).alias("open"), F.array().cast(f"array<{UNIT}>").alias("done"))
    return F.aggregate(units, start, step)


def round_copies(docs: DataFrame, seed: int = 0, group: int = GROUP) -> DataFrame:
    """Turn the expected ``copies`` of documents (id, source, size) into whole ones.

    The words taken from a source stay within one document of their expected
    number.  Documents of similar size meet first.  Empty documents weigh
    nothing and are rounded on their own.
    """
    whole = F.floor(F.col("copies") + EPSILON)
    docs = docs.withColumns({"whole": whole, "part": F.greatest(F.col("copies") - whole, F.lit(0.0))})
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    loose = (F.col("part") > EPSILON) & (F.col("size") > 0)
    settled = docs.filter(~loose).select(
        "id", "source", "size", (F.col("whole") + ((F.col("size") == 0) & (chance < F.col("part"))).cast("int")).alias("copies"))
    units = docs.filter(loose).select("source", "whole", F.struct("size", "id", "part").alias("unit"))

    width, results = max(1, docs.count() // group), [settled]
    while True:
        last = width == 0
        keys = [] if last else [F.floor(4 * F.log2(F.col("unit.size"))).alias("class"),
                                F.pmod(F.xxhash64("unit.id"), F.lit(width)).alias("bucket")]
        grouped = units.groupBy("source", "whole", *keys).agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        rounded = saved(grouped.select("source", "whole", _exchange(F.col("units"), seed + width).alias("r")), "rounded")
        done = rounded.select("source", "whole", F.explode("r.done").alias("unit"))
        units = rounded.select("source", "whole", F.col("r.open").alias("unit"))
        if last:
            draw = F.pmod(F.xxhash64("unit.id", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
            left = units.withColumn("unit", F.struct("unit.size", "unit.id", (draw < F.col("unit.part")).cast("double").alias("part")))
            done = done.unionByName(left)
        results.append(done.select("unit.id", "source", "unit.size", (F.col("whole") + F.round("unit.part").cast("long")).alias("copies")))
        if last:
            break
        width = 0 if width == 1 else max(1, width // group)
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                max_copies: float = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Copies of each document so that the sources meet their cyclic target weights.

    Returns id, source, size (words), source_size, target and copies, a row
    per input row.  Null texts are empty; null is a source of its own.
    """
    sized = saved(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                              F.regexp_count(whole_text(text), F.lit(WORD)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(cyclic_weights(sources), max_copies), "targets").withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rounded = round_copies(sized.join(targets, same).select("id", "source", "size", expected.alias("copies")), seed)
    return rounded.join(targets, same).drop("_source")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    return mix_sources(read(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
