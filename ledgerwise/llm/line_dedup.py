"""Remove passages of lines that other documents already hold.

Documents are cut into overlapping chunks of at least ``PASSAGE_WORDS`` words.
A rolling hash over the hashes of two neighbouring lines chooses where chunks
begin and end, so the borders depend on nothing but these lines and are the
same wherever a passage stands.  A line with ``BORDER_WORDS`` words or more always has a border;
only shorter ones are left to chance.

Chunks that repeat are joined where they continue each other and compared byte
by byte with their first occurrence, which stays.  From there the passage
is extended line by line in both directions, over the short lines without a border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import BLANKS, mix64, read, saved, slices, unused, whole_text

PASSAGE_WORDS = 50
BORDER_WORDS = 4
#: How far a passage is extended; each line with a word has a border with a chance of a quarter at least.
MOST_EXTENDED = 64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def passage_chunks(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of lines with at least ``PASSAGE_WORDS`` words: first lines, last lines, hashes.

    The shortest such chunk runs on from every border at which one can begin,
    and back from every border at which one can end.
    """
    lines = text.split("\n")
    hashes = np.array([xxhash.xxh64_intdigest(line.encode()) for line in lines], np.uint64)
    count = np.array([len(line.split()) for line in lines])
    words = np.append(0, np.cumsum(count))
    rolling = mix64(np.append(hashes, np.uint64(0))[1:] * np.uint64(BASE) + hashes) % np.uint64(BORDER_WORDS)
    begin = np.flatnonzero(rolling < count)  # rolling over a line and the next one
    end = np.flatnonzero(np.append(np.uint64(0), rolling[:-1]) < count)  # over a line and the one before
    stop = np.searchsorted(words, words[begin] + PASSAGE_WORDS)
    start = np.searchsorted(words, words[end + 1] - PASSAGE_WORDS, side="right") - 1
    chunks = np.concatenate([np.stack([begin, stop], 1)[stop <= len(lines)], np.stack([start, end + 1], 1)[start >= 0]])
    first, stop = np.unique(chunks, axis=0).T
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(lines), x, np.uint64))) for x in (BASE, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(mix64(hashes) * powers[:-1]))
    return first, stop - 1, mix64((sums[stop] - sums[first]) * inverses[first] + (stop - first).astype(np.uint64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        first, last, hashes = zip(*(passage_chunks(text) for text in batch.column("text").to_pylist()))
        owner = pa.array(np.repeat(np.arange(batch.num_rows), [len(f) for f in first]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(owner), batch.column("row").take(owner), pa.array(np.concatenate(first), pa.int32()),
             pa.array(np.concatenate(last), pa.int32()), pa.array(np.concatenate(hashes).view(np.int64))],
            ["key", "row", "first", "last", "hash"])


def _joined(spans: DataFrame, *by: str) -> DataFrame:
    """Join spans of lines that overlap or touch, within equal ``by``."""
    order = Window.partitionBy(*by).orderBy("first")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("_apart", F.coalesce(F.col("first") > before + 1, F.lit(False)).cast("int"))
    return apart.withColumn("_part", F.sum("_apart").over(order)).groupBy(*by, "_part").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_part")


def _alike(a: Column, b: Column) -> Column:
    """How many lines two lists have in common before they part."""
    parted = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(parted > 0, parted - 1).otherwise(F.size(a)).cast("int")


def _lines(text: Column, keep) -> Column:
    return F.array_join(F.filter(F.split(text, "\n", -1), keep), "\n")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated passages out of ``text`` and add ``removed_lines``.

    Of equal passages the one in the smallest key stays, and in it the first.
    All rows stay; null texts stay null.  Rows equal in key and text count as
    one document and are treated alike.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    source = docs.select(F.col(key).alias("key"), row.alias("row"), whole_text(text).alias("text"))
    chunks = saved(source.mapInArrow(_chunks, source.select("key", "row").schema.add("first", "integer").add(
        "last", "integer").add("hash", "long")), "chunks")
    place = F.struct("key", "row", "first")
    repeated = saved(chunks.groupBy("hash").agg(F.min(place).alias("kept"), F.max(place).alias("other")).filter(
        "kept != other").select("hash", F.col("kept.row").alias("kept_row"), F.col("kept.first").alias("kept_first")), "repeated")

    # A chunk that overlaps its own first occurrence only loses the lines after it.
    ahead = F.col("first") - F.col("kept_first")
    inside = F.when(F.col("row") == F.col("kept_row"), F.greatest("first", F.col("last") - ahead + 1)).otherwise(F.col("first"))
    later = chunks.join(repeated, "hash").filter((F.col("row") != F.col("kept_row")) | (ahead != 0))
    passages = saved(_joined(later.select("row", "kept_row", ahead.alias("ahead"), inside.alias("first"), "last"),
                             "row", "kept_row", "ahead"), "passages")

    originals = passages.select(F.col("kept_row").alias("row"), (F.col("first") - F.col("ahead")).alias("first"),
                                (F.col("last") - F.col("ahead")).alias("last")).distinct()
    wanted = passages.unionByName(originals, allowMissingColumns=True)
    listed = wanted.groupBy("row").agg(F.collect_list(F.struct("first", "last", "kept_row", "ahead")).alias("spans"))
    before = F.reverse(F.slice("lines", F.greatest(F.col("first") - MOST_EXTENDED, F.lit(0)) + 1, F.least("first", F.lit(MOST_EXTENDED))))
    body = F.array_join(F.slice("lines", F.col("first") + 1, F.col("last") - F.col("first") + 1), "\n")
    texts = source.select("row", "text").hint("merge")  # the lists grow with the documents, so they are never sent to all tasks
    bodies = saved(texts.join(saved(listed, "listed"), "row").dropDuplicates(["row"]).select(
        "row", F.split("text", "\n", -1).alias("lines"), F.explode("spans").alias("s")).select("row", "s.*", "lines").select(
        "row", "first", "last", "kept_row", "ahead", body.alias("body"), before.alias("before"),
        F.slice("lines", F.col("last") + 2, F.lit(MOST_EXTENDED)).alias("after")), "bodies")
    kept = bodies.filter("kept_row is null").select(
        F.col("row").alias("kept_row"), F.col("first").alias("kept_first"), F.col("last").alias("kept_last"),
        *(F.col(c).alias(f"kept_{c}") for c in ("body", "before", "after")))
    copies = bodies.filter("kept_row is not null").withColumns(
        {"kept_first": F.col("first") - F.col("ahead"), "kept_last": F.col("last") - F.col("ahead")})
    equal = copies.join(kept, ["kept_row", "kept_first", "kept_last"]).filter("body = kept_body")
    more = {c: F.when(F.col("row") != F.col("kept_row"), _alike(F.col(c), F.col(f"kept_{c}"))).otherwise(0) for c in ("before", "after")}
    equal = equal.withColumns({"first": F.col("first") - more["before"], "last": F.col("last") + more["after"]})
    cuts = saved(_joined(equal.select("row", "first", "last"), "row").groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("_cuts")), "cuts")

    row_name, cut_name = unused(docs, "row"), unused(docs, "cuts")
    joined = docs.withColumn(row_name, row).hint("merge").join(cuts.toDF(row_name, cut_name), row_name, "left")
    outside = _lines(F.col(text), lambda line, i: ~F.exists(cut_name, lambda c: (c["first"] <= i) & (i <= c["last"])))
    removed = F.aggregate(cut_name, F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    return joined.withColumns({text: F.when(F.col(cut_name).isNull(), F.col(text)).otherwise(outside),
                               "removed_lines": F.coalesce(removed, F.lit(0))}).drop(row_name, cut_name)


def without_emptied(docs: DataFrame, text: str = "text") -> DataFrame:
    """Drop documents that lost lines and have no words left: they held nothing of their own."""
    return docs.filter((F.col("removed_lines") == 0) | (F.length(F.translate(text, BLANKS, "")) > 0))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with repeated passages removed."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "removed_lines", "text")
