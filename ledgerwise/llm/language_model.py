"""Score texts by an interpolated modified Kneser-Ney word-pair model.

Spark counts the word pairs of the training texts.  Pairs and words are known
by 64-bit hashes and stored as sorted arrays, one file per shard, in the
session's shared work folder; workers map these files into memory, so all
tasks of a machine share one copy and read only the pages they need.

The folder must be mounted on the workers under the same path (a local disk
for a local session, a network file system on a cluster).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import mix64, read, saved, slices, word_hashes
from ledgerwise.session import work_dir

#: Stand-ins for the token after the last word and the context of the first.
END, BEGIN = np.uint64(1), np.uint64(2)
SPREAD = 16  # shards over which the pairs of one first word may lie

PAIRS = "shard long, first binary, second binary, n binary"
WORDS = "shard long, word binary, stats binary, pairs_1 long, pairs_2 long, pairs_3 long, pairs_4 long"
TOTALS = "tokens long, words long, pairs long, words_1 long, words_2 long, words_3 long, words_4 long"
#: Per word: followers seen once, twice, more; tokens after it; different words before it; its tokens.
FOLLOW_1, FOLLOW_2, FOLLOW_3, AFTER, BEFORE, COUNT = range(6)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the one before it, and where the tokens of every text begin."""
    words, first = word_hashes(texts)
    token = np.insert(words, first[1:], END)
    begins = first + np.arange(len(first))
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[begins[:-1]] = BEGIN
    return before, token, begins


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) ^ second)


def _pair_shard(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    return (((first >> np.uint64(20)) + second % np.uint64(SPREAD)) % np.uint64(shards)).astype(np.int32)


def _word_shard(word: np.ndarray, shards: int) -> np.ndarray:
    return ((word >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)


def _grouped(keys: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, with their summed values."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    at = np.flatnonzero(new)
    return [k[at] for k in keys], np.add.reduceat(values[order], at, axis=0) if len(at) else values


def _parts(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    return ((int(shard[a]), slice(a, b)) for a, b in zip(edges, edges[1:]))


def _joined(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Write a file at once under its final name, so that a repeated task replaces it by the same."""
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    array.tofile(part)
    os.replace(part, os.path.join(folder, name))


def _discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many items occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(x, 1) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def train(docs: DataFrame, text: str = "text") -> dict:
    """Count the pairs of the given texts and store the model; returns its description.

    The number of shards is the session's ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    where = urlparse(work_dir(spark, "llm", "word-pairs"))
    if where.scheme not in ("", "file"):
        raise ValueError(f"the work folder must be mounted on the workers to be mapped into memory: {where.geturl()}")
    folder = where.path

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 16 << 20):
            first, second, _ = _tokens(batch.column(text))
            (first, second), n = _grouped((first, second), np.ones(len(first), np.uint32))
            shard = _pair_shard(first, second, shards)
            order = np.argsort(shard, kind="stable")
            first, second, n, shard = first[order], second[order], n[order].astype("<u4"), shard[order]
            rows = [(k, first[part].tobytes(), second[part].tobytes(), n[part].tobytes()) for k, part in _parts(shard)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["shard", "first", "second", "n"])

    def store_pairs(table: pa.Table) -> pa.Table:
        (first, second), n = _grouped((_joined(table, "first", "<u8"), _joined(table, "second", "<u8")),
                                      _joined(table, "n", "<u4"))
        shard = table.column("shard")[0].as_py()
        key = _pair_key(first, second)
        order = np.argsort(key)
        os.makedirs(folder, exist_ok=True)
        _write(folder, f"pairs-{shard}", key[order])
        _write(folder, f"counts-{shard}", n[order].astype("<u4"))
        stats = np.zeros((2 * len(n), 6), np.int64)
        stats[:len(n), :3] = np.stack([n == 1, n == 2, n > 2], 1)
        stats[:len(n), AFTER] = n
        stats[len(n):, BEFORE] = 1
        stats[len(n):, COUNT] = n
        (word,), stats = _grouped((np.concatenate([first, second]),), stats)
        to = _word_shard(word, shards)
        order = np.argsort(to, kind="stable")
        word, stats, to = word[order], stats[order].astype("<i8"), to[order]
        seen = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        rows = [(k, word[part].tobytes(), np.ascontiguousarray(stats[part].T).tobytes(), *(seen if i == 0 else [0] * 4))
                for i, (k, part) in enumerate(_parts(to))]
        return pa.table([pa.array(x) for x in zip(*rows)],
                        ["shard", "word", "stats", "pairs_1", "pairs_2", "pairs_3", "pairs_4"])

    def store_words(table: pa.Table) -> pa.Table:
        stats = np.concatenate([np.frombuffer(s, "<i8").reshape(6, -1).T for s in table.column("stats").to_pylist()])
        (word,), stats = _grouped((_joined(table, "word", "<u8"),), stats)
        shard = table.column("shard")[0].as_py()
        _write(folder, f"words-{shard}", word)
        _write(folder, f"stats-{shard}", stats.astype("<i8"))
        before = stats[:, BEFORE]
        return pa.table([[int(x)] for x in (stats[:, COUNT].sum(), (before > 0).sum(), before.sum(),
                                            *((before == k).sum() for k in (1, 2, 3, 4)))],
                        ["tokens", "words", "pairs", "words_1", "words_2", "words_3", "words_4"])

    pairs = docs.select(text).mapInArrow(count, PAIRS).groupBy("shard").applyInArrow(store_pairs, WORDS)
    words = saved(pairs, "pair-words")
    totals = saved(words.groupBy("shard").applyInArrow(store_words, TOTALS), "pair-totals")
    sums = {**words.select(*(F.sum(f"pairs_{k}").alias(f"pairs_{k}") for k in (1, 2, 3, 4))).first().asDict(),
            **totals.select(*(F.sum(c).alias(c) for c in totals.columns)).first().asDict()}
    sums = {k: v or 0 for k, v in sums.items()}
    return {"folder": folder, "shards": shards, "tokens": sums["tokens"], "words": sums["words"], "pairs": sums["pairs"],
            "pair_discounts": _discounts([sums[f"pairs_{k}"] for k in (1, 2, 3, 4)]),
            "word_discounts": _discounts([sums[f"words_{k}"] for k in (1, 2, 3, 4)]),
            "words_seen": [sums["words_1"], sums["words_2"], sums["words"] - sums["words_1"] - sums["words_2"]]}


@lru_cache(maxsize=4096)
def _mapped(path: str, dtype: str) -> np.ndarray:
    """A model file mapped into memory; a shard that got no entries has none."""
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, dtype)
    return np.memmap(path, dtype, "r")


def _look_up(model: dict, keys: np.ndarray, shard: np.ndarray, names: tuple[str, str], dtype: str, width: int) -> np.ndarray:
    """Stored values of the keys, 0 for unknown ones.  Sorted keys walk through the files in order."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, shard))
    shard = shard[order]
    for k, part in _parts(shard):
        known = _mapped(os.path.join(model["folder"], f"{names[0]}-{k}"), "<u8")
        if not len(known):
            continue
        wanted = keys[order[part]]
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        hit = known[at] == wanted
        values = _mapped(os.path.join(model["folder"], f"{names[1]}-{k}"), dtype).reshape(-1, width)
        out[order[part][hit]] = values[at[hit]]
    return out


def score_texts(texts: pa.Array, model: dict) -> dict[str, np.ndarray]:
    """Per text: tokens, known tokens, log10 probability by single words and by the model."""
    first, second, begins = _tokens(texts)
    words, where = np.unique(np.concatenate([first, second]), return_inverse=True)
    stats = _look_up(model, words, _word_shard(words, model["shards"]), ("words", "stats"), "<i8", 6)
    pair = _look_up(model, _pair_key(first, second), _pair_shard(first, second, model["shards"]),
                    ("pairs", "counts"), "<u4", 1)[:, 0]
    context, token = where[:len(first)], where[len(first):]
    count, total, vocabulary = stats[:, COUNT], model["tokens"], model["words"]
    d, e = model["pair_discounts"], model["word_discounts"]
    spare = np.dot(e[1:], model["words_seen"]) / max(1, model["pairs"]) if model["pairs"] else 1.0
    before = stats[:, BEFORE]
    single = (before - e[np.minimum(before, 3)]) / max(1, model["pairs"]) + spare / (vocabulary + 1)
    after = np.maximum(stats[:, AFTER], 1)
    backoff = np.where(stats[:, AFTER] > 0, stats[:, :3] @ d[1:] / after, 1.0)
    chance = (pair - d[np.minimum(pair, 3)]) / after[context] + backoff[context] * single[token]
    base = np.log10((count + 0.5) / (total + 0.5 * (vocabulary + 1)))
    at = begins[:-1]
    return {"n_tokens": np.diff(begins), "n_known": np.add.reduceat((count > 0)[token].astype(np.int64), at),
            "base_score": np.add.reduceat(base[token], at), "score": np.add.reduceat(np.log10(chance), at)}


def score_documents(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score (log10 probabilities) to every row.

    A null or empty text is a single end token.  Perplexity is
    ``10 ** (-score / n_tokens)``.
    """
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    kept = docs.drop(*added)
    others = [c for c in kept.columns if c != text]
    schema = kept.select(*others).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            scores = score_texts(batch.column(text), model)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *(pa.array(scores[n]) for n in added)],
                                             schema.names)

    return kept.mapInArrow(score, schema)


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never counted."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: log10 probability by the model and, for comparison, by smoothed word counts."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs.filter(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"),
        "base_score", "score")
