"""Score texts for toxicity with subword embeddings and a linear softmax.

A passage is the average of the embeddings of its character n-grams; a linear
softmax on top tells toxic from clean.  Embeddings and softmax are trained
together in numpy on a bounded sample of labelled texts.  A misspelt or
inflected insult shares most n-grams with the known one, so it scores alike.

A text is scored by its worst passage, so a few insults in a long text count
as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import BLANKS, mix64, read, saved, slices, word_hashes

GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
PASSAGE_WORDS = 8
#: A passage with fewer n-grams than this counts as filled up with neutral ones.
FULL_PASSAGE = 12 * PASSAGE_WORDS
SAMPLE_PER_CLASS = 1000
#: Passes over a full sample; a smaller one is seen more often, up to the second figure.
EPOCHS = (5, 40)
TEXT_BYTES = 1 << 20  # texts scored at once; the hashes of their n-grams take many times as much
REJECT_FROM = 0.7

_LOWER = bytes(32 if chr(i) in BLANKS else i + 32 if 65 <= i <= 90 else i for i in range(256))


def _passages(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The n-grams of the texts and the passages they form.

    Returns, for each n, the places of its n-grams in the joined text and
    their buckets; the places where passages begin, with the end; and the text of
    each passage.  An n-gram may begin or end with the blank beside a word but
    holds none inside.  A word equal to one of the three before it adds no
    n-grams, so stuttering texts don't look like anything.  Every text has at
    least one passage.
    """
    parts = [t.encode() for t in pc.fill_null(texts, "").to_pylist()]
    raw = (b" " + b"  ".join(parts) + b" ").translate(_LOWER)
    text_at = np.cumsum([0, *(len(p) + 2 for p in parts)])
    chars = np.frombuffer(raw, np.uint8)
    blank = chars == 32
    words = np.flatnonzero(blank[:-1] & ~blank[1:])
    first = np.searchsorted(words, text_at)
    inside = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    begins = np.union1d(words[inside % PASSAGE_WORDS == 0], text_at[:-1])
    text_of = np.searchsorted(text_at, begins, side="right") - 1
    hashes, _ = word_hashes(pa.array([raw.decode("utf-8", "replace")], pa.large_string())) if len(words) else (words, 0)
    stutter = np.zeros(len(words), bool)
    for back in (1, 2, 3):
        stutter[back:] |= hashes[back:] == hashes[:-back]
    eights = np.ndarray((len(raw),), "<u8", raw + b" " * 8, strides=(1,))
    to_blank = np.minimum.accumulate(np.where(blank, np.arange(len(raw)), len(raw))[::-1])[::-1]
    next_blank = np.append(to_blank[1:], len(raw))  # the next blank after each place
    fresh = np.append(~stutter, True)[np.maximum(np.cumsum(np.append(False, blank[:-1] & ~blank[1:]))[:len(raw)] - 1, 0)]
    grams = []
    for n in GRAMS:
        at = np.flatnonzero(next_blank - np.arange(len(raw)) >= n - 1)
        at = at[at + n <= len(raw)]
        at = at[fresh[at]]
        code = mix64((eights[at] & np.uint64((1 << (8 * n)) - 1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n))
        grams.append((at, (code % np.uint64(BUCKETS)).astype(np.int32)))
    return grams, np.append(begins, len(raw)), text_of


def _sums(grams: list, begins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean n-gram weight of each passage."""
    total, count = np.zeros(len(begins) - 1), np.zeros(len(begins) - 1)
    for at, bucket in grams:
        edges = np.searchsorted(at, begins)
        running = np.append(0.0, np.cumsum(weights[bucket], dtype=np.float64))
        total += np.diff(running[edges])
        count += np.diff(edges)
    return total / np.maximum(count, FULL_PASSAGE)


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all passages in a row, the size of each passage and its text."""
    buckets, sizes, owners = [], [], []
    for start in range(0, len(texts), 64):
        grams, begins, text_of = _passages(pa.array(texts[start:start + 64], pa.string()))
        at = np.concatenate([a for a, _ in grams])
        order = np.argsort(at, kind="stable")
        buckets.append(np.concatenate([b for _, b in grams])[order])
        sizes.append(np.diff(np.searchsorted(at[order], begins)))
        owners.append(text_of + start)
    return np.concatenate(buckets), np.concatenate(sizes), np.concatenate(owners)


def _bag_scores(bucket: np.ndarray, edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean n-gram weight of each passage, some passages at a time."""
    out = np.zeros(len(edges) - 1)
    for start in range(0, len(out), 1 << 14):
        part = edges[start:start + (1 << 14) + 1]
        running = np.append(0.0, np.cumsum(weights[bucket[part[0]:part[-1]]], dtype=np.float64))[part - part[0]]
        out[start:start + len(part) - 1] = np.diff(running) / np.maximum(np.diff(part), FULL_PASSAGE)
    return out


def _worst(values: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    out = np.full(texts, -np.inf)
    np.maximum.at(out, text_of, values)
    return out


def train(texts: list[str], toxic: np.ndarray, seed: int = 0,
          epochs: tuple[int, int] = EPOCHS) -> dict:
    """Fit embeddings and softmax, then the scale that turns a worst passage into a probability.

    From the second epoch on, only the passages of a toxic text that score
    highest stand for it.  Without texts of both classes every score is 0.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        return {"weights": np.zeros(BUCKETS, np.float32), "bias": 0.0, "slope": 0.0, "offset": -30.0}
    bucket, size, text_of = _bags(texts)
    edges = np.append(0, np.cumsum(size))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias, speed = np.zeros(2, np.float32), np.full(BUCKETS, 1e-6, np.float32)
    label = toxic[text_of]
    chosen = np.flatnonzero(size > 0)
    for epoch in range(min(epochs[1], epochs[0] * max(1, 2 * SAMPLE_PER_CLASS // len(texts)))):
        if epoch:
            score = _bag_scores(bucket, edges, vectors @ (softmax[:, 1] - softmax[:, 0]))
            worst = _worst(score, text_of, len(texts))[text_of]
            chosen = np.flatnonzero((size > 0) & (~label | (score >= worst)))
        odds = np.where(label[chosen], max(1.0, (~label[chosen]).sum() / max(1, label[chosen].sum())) ** 0.5, 1.0)
        shuffled = random.permutation(len(chosen))
        for part in np.array_split(shuffled, max(1, len(chosen) // min(512, max(32, len(chosen) // 100)))):
            rows = chosen[part]
            n = size[rows]
            starts = np.cumsum(n) - n
            ids = bucket[np.arange(n.sum()) + np.repeat(edges[rows] - starts, n)]
            mean = np.add.reduceat(vectors[ids], starts, axis=0) / np.maximum(n, FULL_PASSAGE)[:, None]
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = (p - np.eye(2)[label[rows].astype(int)]) * odds[part][:, None]
            back = np.repeat((error @ softmax.T / np.maximum(n, FULL_PASSAGE)[:, None]).astype(np.float32), n, axis=0)
            used, where = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(where, back[:, d], len(used)) for d in range(DIMENSIONS)], 1).astype(np.float32)
            speed[used] += (step**2).mean(1)
            vectors[used] -= 0.3 * step / np.sqrt(speed[used])[:, None]
            softmax -= 0.3 * (mean.T @ error / len(rows)).astype(np.float32)
            bias -= 0.3 * error.mean(0).astype(np.float32)
    weights = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    model = {"weights": weights, "bias": float(bias[1] - bias[0])}
    x = _worst(_bag_scores(bucket, edges, weights), text_of, len(texts)) + model["bias"]
    center, spread = x.mean(), x.std() + 1e-9
    z, slope, offset = (x - center) / spread, 1.0, 0.0
    for _ in range(5000):  # logistic fit of one variable
        gap = 1 / (1 + np.exp(-(slope * z + offset))) - toxic
        slope, offset = slope - 4 * (gap * z).mean() - 1e-3 * slope, offset - 4 * gap.mean()
    return model | {"slope": slope / spread, "offset": offset - slope * center / spread}


def score_texts(texts: pa.Array, model: dict) -> np.ndarray:
    """Probability that each text is toxic; empty and null texts score as clean."""
    grams, begins, text_of = _passages(texts)
    worst = _worst(_sums(grams, begins, model["weights"]), text_of, len(texts)) + model["bias"]
    return 1 / (1 + np.exp(-np.clip(model["slope"] * worst + model["offset"], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        per_class: int = SAMPLE_PER_CLASS) -> dict:
    """Train on at most ``per_class`` labelled texts of each class, chosen by a hash of their keys."""
    known = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_toxic"))
    picked = saved(known.filter("_toxic = 1").orderBy(F.xxhash64(key), key).limit(per_class).unionByName(
        known.filter("_toxic = 0").orderBy(F.xxhash64(key), key).limit(per_class)), "labelled")
    rows = sorted(docs.select(key, text).join(picked, key).select(key, text, "_toxic").collect(), key=lambda r: str(r[0]))
    return train([r[1] or "" for r in rows], np.array([r[2] for r in rows], dtype=bool))


def score_toxicity(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row; the other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: one float per bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, TEXT_BYTES):
            result = pa.array(score_texts(batch.column(text), shared.value), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, result], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(score, kept.select("*").schema.add("score", "double"))


def held_out(key: str = "doc_id") -> Column:
    """A fixed third of the documents, never used to learn labels."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its score and the verdict."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = fit(docs, labels.filter(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
