"""Align the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes, so each gives a rising list of byte
offsets at which its tokens end.  Where both lists hold the same offset, the
text can be cut without splitting a token of either side: the common offsets
slice the tokens into groups, and the ranks of an offset in the two lists say
which tokens fall into each group.

The lists are intersected by galloping: each offset of the shorter list starts
where it is to be expected in the longer one, doubles its steps until it has
passed the offset, and ends with a binary search between the last two steps.

The last tokens of a group end together and are linked.  How often the corpus
links two token ids tells which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from ledgerwise.llm.common import read, saved, slices

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How a byte-level vocabulary of this kind splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_BYTES = 1 << 20
SHIFT = np.int64(1) << 32


@lru_cache(maxsize=2)
def byte_level_tokenizer(path: str):
    """Encoder of a byte-level BPE vocabulary, and the bytes of each id.

    Such files write every byte as one printable character: itself where it is
    printable, otherwise the next free one from U+0100 on.  Ids rise in the
    order of the merges.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary, [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]


@lru_cache(maxsize=2)
def piece_tokenizer(path: str):
    """Encoder of a sentence-piece model, and the bytes of each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(model.id_to_piece(i) for i in range(model.vocab_size()))]
    return model.encode, pieces


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the rising numbers ``wanted``, how many of the rising numbers ``among`` are smaller."""
    count, ahead = len(among), len(wanted)
    padded = np.concatenate([[np.iinfo(np.int64).min], among, [np.iinfo(np.int64).max]])
    start = 1 + np.arange(ahead) * count // max(ahead, 1)
    low = high = start
    step = 1
    while (behind := padded[high] < wanted).any():
        low = np.where(behind, high, low)
        high = np.where(behind, np.minimum(high + step, count + 1), high)
        step *= 2
    step = 1
    while (past := padded[low] >= wanted).any():
        high = np.where(past, low, high)
        low = np.where(past, np.maximum(low - step, 0), low)
        step *= 2
    while (high - low > 1).any():
        middle = (low + high) // 2
        smaller = padded[middle] < wanted
        low, high = np.where(smaller, middle, low), np.where(smaller, high, middle)
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end at or before each common offset; both lists rise."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    place = gallop(short, long)
    shared = np.flatnonzero(np.append(long, -1)[place] == short)
    ranks = shared + 1, place[shared] + 1
    return ranks if short is a else ranks[::-1]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, ``a_ids``, ``b_ids``, ``a_cuts`` and ``b_cuts``.

    Tokens ``a`` come from a byte-level vocabulary, which reads a space before
    the text; tokens ``b`` from a sentence-piece model, which adds that space
    itself.  Group ``k`` holds the tokens from the cut before, or 0, up to cut
    ``k`` of each side.  Special tokens in a text are plain text.  All lists
    are empty for null and empty texts, and for those that either tokenizer
    does not give back byte by byte.  Every row is treated alone, so repeated
    rows repeat in the result.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, bytes_a), (encode_b, bytes_b) = byte_level_tokenizer(byte_level), piece_tokenizer(pieces)
        sizes_a, sizes_b = (np.array([len(token) for token in side]) for side in (bytes_a, bytes_b))
        for batch in slices(batches, text, TEXT_BYTES):
            rows: list[tuple] = []
            for body in batch.column(text).to_pylist():
                a, b = (encode_a(" " + body), encode_b(body)) if body else ([], [])
                whole = (" " + body).encode() if body else b""
                a, b = np.array(a, np.int32), np.array(b, np.int32)
                ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
                # Byte-level tokens can only leave bytes out; pieces can also change them.
                if body and (ends_a[-1:] != len(whole) or b"".join(map(bytes_b.__getitem__, b.tolist())) != whole):
                    a = b = ends_a = ends_b = a[:0]
                rows.append((a, b, *common_ends(ends_a, ends_b)))
            lists = []
            for column in zip(*rows):
                offsets = np.cumsum([0, *map(len, column)], dtype=np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(column), pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(key), *lists], schema.names)

    source = docs.select(key, text)
    schema = source.select(key).schema
    for name in ("a_ids", "b_ids", "a_cuts", "b_cuts"):
        schema = schema.add(name, ArrayType(IntegerType()))
    return source.mapInArrow(align, schema)


def _lists(batch: pa.RecordBatch, *names: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The lists of each row as arrays."""
    columns = [batch.column(name) for name in names]
    values = [np.asarray(column.values) for column in columns]
    offsets = [np.asarray(column.offsets) for column in columns]
    for row in range(batch.num_rows):
        yield tuple(value[edge[row]:edge[row + 1]] for value, edge in zip(values, offsets))


@lru_cache(maxsize=1)
def _written_ids(count: int) -> list[str]:
    return [f"{i}{mark}" for i in range(count) for mark in ",|;"]


def written_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
    """The groups as text: ``1,2|3;4|5,6`` has the tokens 1 and 2 beside 3, then 4 beside 5 and 6."""
    codes = np.empty(len(a) + len(b), np.int64)
    if not len(codes):
        return ""
    a_before, b_before = np.append(0, a_cuts), np.append(0, b_cuts)
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[a_cuts - 1], marks_b[b_cuts - 1] = 1, 2
    codes[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))] = 3 * a.astype(np.int64) + marks_a
    codes[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_before))] = 3 * b.astype(np.int64) + marks_b
    names = _written_ids(1 << max(16, int(max(a.max(), b.max())).bit_length()))
    return "".join(map(names.__getitem__, codes.tolist()))[:-1]


def link_groups(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row: sizes, a digest of the groups, and the distinct links with how often the text has each.

    A link is written as one number, ``a_id * 2**32 + b_id``.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, a_cuts, b_cuts in _lists(batch, "a_ids", "b_ids", "a_cuts", "b_cuts"):
                links, times = np.unique(a[a_cuts - 1] * SHIFT + b[b_cuts - 1], return_counts=True)
                groups = written_groups(a, b, a_cuts, b_cuts)
                rows.append((len(a), len(b), len(a_cuts), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                             links, times))
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), fields)] if rows else [
                pa.array([], field.type) for field in fields]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], [key, *(field.name for field in fields)])

    fields = [pa.field("n_a", pa.int64()), pa.field("n_b", pa.int64()), pa.field("n_groups", pa.int64()),
              pa.field("groups_sha256", pa.string()), pa.field("links", pa.list_(pa.int64())),
              pa.field("times", pa.list_(pa.int32()))]
    schema = aligned.select(key).schema.add("n_a", "long").add("n_b", "long").add("n_groups", "long").add(
        "groups_sha256", "string").add("links", ArrayType(LongType())).add("times", ArrayType(IntegerType()))
    return aligned.mapInArrow(link, schema)


def count_links(linked: DataFrame) -> DataFrame:
    """How often the corpus holds each link, and the highest such count of its ``b`` id.

    Two tokens that end together end in the same bytes, so one is the end of
    the other.  The rows are therefore at most the bytes of all tokens in both
    vocabularies, about half a million, whatever the size of the corpus.
    """
    each = linked.select(F.explode(F.arrays_zip("links", "times")).alias("link")).groupBy(
        F.col("link.links").alias("link")).agg(F.sum("link.times").alias("n"))
    each = saved(each.withColumn("b_id", F.col("link").bitwiseAND(0xFFFFFFFF)), "links")
    return each.join(each.groupBy("b_id").agg(F.max("n").alias("highest")), "b_id").select("link", "n", "highest")


def weigh_links(linked: DataFrame, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum``: links, those that are their ``b`` id's most frequent, and summed counts."""
    table = counts.orderBy("link").toArrow()  # bounded by the vocabularies
    known = linked.sparkSession.sparkContext.broadcast([np.asarray(table.column(c)) for c in ("link", "n", "highest")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, highest = known.value
        for batch in batches:
            sums = []
            for links, times in _lists(batch, "links", "times"):
                at = np.searchsorted(link, links)
                sums.append((times.sum(), times[n[at] == highest[at]].sum(), (times * n[at]).sum()))
            added = np.array(sums, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, added)], schema.names)

    kept = [key, "n_a", "n_b", "n_groups", "groups_sha256"]
    schema = linked.select(kept).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return linked.mapInArrow(weigh, schema)


def alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how its tokens of two vocabularies group, and how usual their links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
    linked = saved(link_groups(aligned), "linked")
    return weigh_links(linked, count_links(linked)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
