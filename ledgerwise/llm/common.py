"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.session import work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"

SLICE_BYTES = 8 << 20

#: Size of a filter on hashed keys, and of the bitmaps that Spark builds.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15

#: Makes Spark remove a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_of: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and nothing upstream runs twice.  The shuffle
    files behind it are removed at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folder_of[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``saved`` returned and that nothing will read again."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folder_of.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` does not have; Spark ignores case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def possibly_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in ``keys``, and few others.

    Tasks get a bitmap of the hashed keys, of 8 MB at most.  A join with few
    keys then shuffles few rows of a large table.
    """
    group, bits = unused(df, "group"), unused(df, "bits")
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    in_group = F.pmod(place, F.lit(BITMAP_BITS))
    bitmaps = keys.groupBy(F.floor(place / BITMAP_BITS).alias(group)).agg(F.bitmap_construct_agg(in_group).alias(bits))
    byte = F.conv(F.hex(F.substring(bits, F.floor(in_group / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.withColumn(group, F.floor(place / BITMAP_BITS)).join(F.broadcast(bitmaps), group).filter(
        F.getbit(byte, F.pmod(in_group, F.lit(8)).cast("int")) == 1).select(df.columns)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that one slice holds about ``max_bytes`` of text (always whole rows)."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def mix64(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER_AND_BLANK = bytes(32 if chr(i) in BLANKS else i + 32 if 65 <= i <= 90 else i for i in range(256))
_LONG_WORD = 64
_KEEP = np.array([(1 << (8 * i)) - 1 for i in range(9)], dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, A-Z lower-cased.

    Returns the words' 64-bit hashes in order and ``first``, where the words
    of text ``i`` are ``first[i]:first[i + 1]``.  A null text has no words.
    """
    rows = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()),
                                       pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
    ends = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset:rows.offset + len(rows) + 1]
    data = rows.buffers()[2]
    raw = b" " + (data.to_pybytes() if data else b"")[ends[0]:ends[-1]].translate(_LOWER_AND_BLANK) + b" " * 8
    ends = ends - ends[0] + 1
    chars = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(chars == 32)) + 1
    start, stop = edges[::2], edges[1::2]
    size = stop - start
    eights = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    hashes = mix64(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    for at in range(0, _LONG_WORD, 8):
        live = np.flatnonzero((size > at) & (size <= _LONG_WORD)) if at else slice(None)
        if at and not len(live):
            break
        piece = eights[start[live] + at] & _KEEP[np.minimum(size[live] - at, 8)]
        hashes[live] = mix64(hashes[live] * np.uint64(0x9E3779B97F4A7C15) ^ piece)
    for i in np.flatnonzero(size > _LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(raw[start[i]:stop[i]])
    return hashes, np.searchsorted(start, ends)
