"""Pack tokenized documents into as few fixed-length training sequences as possible.

How full the sequences get depends only on how many pieces there are of each
length.  That histogram is small whatever the corpus size, so the packing is
planned on it: patterns of two or three lengths that fill a sequence exactly
are enumerated, non-negative least squares fits how often to repeat each, and
what the rounded counts leave over is packed best-fit.  Spark numbers the
pieces of each length and every piece looks up its place in the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerwise.llm.common import read, saved, slices

MAX_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Split pattern and end-of-text token that belong to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
THIRD_STEP = 32
FIT_ROUNDS = 300


@lru_cache(maxsize=1)
def tokenizer(path: str):
    """The byte-level BPE tokenizer of a rank file (one base64 token and its rank per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def cut_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                  max_tokens: int = MAX_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than a sequence.

    Returns key, piece, start, length, ids_crc32 (and ``ids``, if asked for).
    A null or empty text is a single end token.  In a longer document the
    first piece takes the remainder, all others are full.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary).encode_to_numpy
        for batch in slices(batches, text):
            rows: list[tuple] = []
            for row, body in enumerate(batch.column(text)):
                ids = np.append(encode(body.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                first = len(ids) % max_tokens or max_tokens
                edges = [0, *range(first, len(ids) + 1, max_tokens)]
                rows += [(row, n, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b] if with_ids else None)
                         for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, piece, start, length, crc, ids = zip(*rows)
            columns = [batch.column(key).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []),
                                             schema.names)

    source = docs.select(key, text)
    schema = source.select(key).schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))
    return source.mapInArrow(cut, schema)


def _patterns(size: int) -> np.ndarray:
    """Two or three lengths that sum to ``size``; the third one in steps.  0 stands for none."""
    pairs = [(a, size - a, 0) for a in range(1, size // 2 + 1)]
    triples = [(a, c, size - a - c) for c in range(THIRD_STEP, size, THIRD_STEP)
               for a in range(1, (size - c) // 2 + 1)]
    return np.array(pairs + triples)


def _fit(counts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats whose summed lengths come closest to ``counts``.

    Multiplicative updates keep the repeats non-negative.
    """
    repeats = np.ones(len(patterns))
    target = np.append(0.0, counts[1:])[patterns].sum(1)
    for _ in range(FIT_ROUNDS):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        made[0] = 0
        repeats *= target / np.maximum(made[patterns].sum(1), 1e-12)
    return repeats


def plan_packing(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how often to use each, for ``counts[length]`` pieces.

    Every piece is used exactly once.  The last index is the sequence length.
    """
    size, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []

    def use(pattern: tuple[int, ...], times: int) -> None:
        lengths, each = np.unique(pattern, return_counts=True)
        times = min(times, int((left[lengths] // each).min()))
        if times > 0:
            left[lengths] -= each * times
            plan.append((pattern, times))

    use((size,), int(left[size]))
    patterns = _patterns(size)
    repeats = _fit(left, patterns)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 0.5:
            break
        use(tuple(int(x) for x in patterns[i] if x), round(repeats[i]))
    while left.any():  # best fit: the longest piece, then the longest that still fits
        pattern, room, free = [], size, left.copy()
        while (fitting := np.flatnonzero(free[:room + 1])).size:
            pattern.append(int(fitting[-1]))
            free[fitting[-1]] -= 1
            room -= int(fitting[-1])
        use(tuple(pattern), int(left.max()))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length, which numbers go to which sequences and where in them."""
    rows, base, used = [], 0, {}
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            start = used.get(length, 0)
            rows.append((length, start, base, offset))
            used[length] = start + times
            offset += length
        base += times
    rows.sort()
    return dict(zip(("length", "first", "sequence", "offset"), np.array(rows, dtype=np.int64).reshape(-1, 4).T))


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``max_tokens``.

    ``pieces`` must give the same rows whenever it is read.  Pieces are
    numbered per length in blocks, so a length that very many share is
    spread over many tasks.
    """
    blocks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64("ids_crc32", *pieces.columns[:2]), F.lit(blocks)))
    counted = saved(pieces.groupBy("length", "_block").agg(F.count("*").alias("n")), "lengths")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():  # a row per length
        counts[length] = n
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_packing(counts)))  # bounded by the lengths

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        span = np.int64(1) << 50
        keys = table["length"] * span + table["first"]
        for batch in batches:
            length, number = (np.asarray(batch.column(name)) for name in ("length", "_number"))
            slot = np.searchsorted(keys, length * span + number, side="right") - 1
            columns = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(table["sequence"][slot] + number - table["first"][slot]), pa.array(table["offset"][slot])],
                [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c != "_block"]
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*pieces.columns[:2])) - 1
    offsets = counted.select("length", "_block", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = pieces.withColumn("_number", within).join(offsets, ["length", "_block"]).withColumn(
        "_number", (F.col("_number") + F.col("_before")).cast("long"))
    return numbered.select(*kept, "_number").mapInArrow(
        place, pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text",
                   max_tokens: int = MAX_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its sequence and place there.

    ``vocabulary`` is a rank file every worker can open; by default the one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = saved(cut_documents(docs, vocabulary, key, text, max_tokens, with_ids=with_ids), "pieces")
    return pack_pieces(pieces, max_tokens)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"))
