"""Group documents whose sets of word shingles are nearly equal, without missing a pair.

Two sets with a Jaccard similarity of at least t differ in few elements.  The
universe of shingles is hashed into segments, more of them than a similar pair
has differences, so in some segment both sets have the same subset.  Each set
is indexed by its segment subsets.  For small sets it is cheaper to use half as
many segments and to index also every subset with one element left out; then a
segment with one difference is found as well.  A cost model picks the scheme
and the number of (mostly empty) subsets a set may leave out, by size band.

Sets that share an index entry are compared: by size, by a sketch that bounds
their difference from below, and then exactly.  Not all pairs of an entry
are: links are only needed until its sets are connected.  First every set is
compared with the pivot of each of its entries, the set that shares most.  Then the sets that
have a pivot in common and are still apart are compared in tiles, which only let likely pairs out.
Sets mostly share many entries with the same pivot, so they meet once and not once an entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import discard, mix64, possibly_in, read, saved, slices, word_hashes
from ledgerwise.llm.components import connected_components

#: What an expected empty subset costs, counted in index entries: all sets of its band meet there.
EMPTY_COST = 1000
TILE_SETS = 1000
#: The index is shuffled in so many parts, one after the other, since it takes more disk than all other steps.
INDEX_PARTS = 2
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text as sorted hashes, and where each text's begin.

    A text with fewer words than a shingle has one: all its words.  A text
    without words has none.
    """
    tokens, first = word_hashes(texts)
    count = np.diff(first)
    shingles = np.maximum(count - words + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[row]
    hashes = np.full(len(row), 7, np.uint64)
    for i in range(words):
        inside = i < count[row]
        hashes[inside] = mix64(hashes[inside] * GOLDEN ^ tokens[at[inside] + i])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def band_growth(percent: int) -> float:
    """How many times larger each size band is than the one before: similar sets are in the same or neighbouring bands."""
    return max(100 / percent, 1.25)


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> tuple[int, int, bool, int]:
    """Smallest set size of a band, its segments, whether one element may be left out, and spare segments.

    The segments cover the differences of any similar pair whose larger set is in the band.
    """
    growth = band_growth(percent)
    low, high = math.ceil(growth**number), math.ceil(growth ** (number + 1)) - 1
    differences = 2 * high * (100 - percent) // (100 + percent)
    halves = differences // 2 + 1
    options = [(high + halves, halves, True, 0)]
    for spare in range(0, 2 + differences // 10):
        segments = differences + 1 + 2 * spare
        mean = segments * math.exp(-low / segments)
        tail, term = mean - spare, math.exp(-mean)
        for k in range(spare):  # expected empty subsets beyond the spare ones
            tail += (spare - k) * term
            term *= mean / (k + 1)
        options.append((segments - spare + EMPTY_COST * max(tail, 0), segments, False, spare))
    _, segments, neighbours, spare = min(options)
    return low, segments, neighbours, spare


def index_entries(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of each set: (set number, entry), such that similar sets share one."""
    size = np.diff(first)
    growth = band_growth(percent)
    edges = [math.ceil(growth**k) for k in range(2 + int(math.log(max(2, size.max(initial=1)), growth)) + 1)]
    home = np.searchsorted(edges, size, side="right") - 1
    low, high = (hashes & np.uint64(0xFFFFFFFF)).astype(np.float64), (hashes >> np.uint64(32)).astype(np.float64)
    owner = np.repeat(np.arange(len(size)), size)
    out: list[tuple[np.ndarray, np.ndarray]] = []
    # As the larger set of a pair, and as the smaller one of a pair in a band above.
    for ahead in (0, 1):
        for number in np.unique(home[size > 0]) + ahead:
            start, segments, neighbours, spare = band(int(number), percent)
            member = (home + ahead == number) & (size > 0)
            if ahead:
                member &= 100 * size >= percent * start
            if not member.any():
                continue
            place = np.cumsum(member) - 1
            mine = np.flatnonzero(member[owner])
            slot = place[owner[mine]] * segments + (mix64(hashes[mine]) % np.uint64(segments)).astype(np.int64)
            slots = int(member.sum()) * segments
            sums = [np.bincount(slot, part[mine], slots).astype(np.uint64) for part in (low, high)]
            salt = np.tile(np.arange(segments, dtype=np.uint64), int(member.sum())) + (np.uint64(number) << np.uint64(40))

            def entry(a: np.ndarray, b: np.ndarray, salt: np.ndarray) -> np.ndarray:
                return mix64(mix64(a + (b << np.uint64(32)) + GOLDEN * b) ^ mix64(salt + GOLDEN))

            sets = np.repeat(np.flatnonzero(member), segments)
            entries = entry(*sums, salt)
            if spare:  # leave out the smallest subsets
                filled = np.bincount(slot, minlength=slots).reshape(-1, segments)
                keep = np.ones(filled.shape, bool)
                np.put_along_axis(keep, np.argsort(filled, axis=1, kind="stable")[:, :spare], False, axis=1)
                sets, entries = sets[keep.ravel()], entries[keep.ravel()]
            out.append((sets, entries))
            if neighbours:
                less = [s[slot] - part[mine].astype(np.uint64) for s, part in zip(sums, (low, high))]
                out.append((owner[mine], entry(*less, salt[slot])))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([s for s, _ in out]), np.concatenate([e for _, e in out])


def sketches(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """A byte per bucket of each set: the sum of its elements' hashed bytes.

    The number of buckets is a power of two near the set's size; adding up the
    halves of a longer sketch gives the shorter one of the same set.
    """
    size = np.diff(first)
    buckets = 1 << np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)
    offset = np.append(0, np.cumsum(buckets))
    row = np.repeat(np.arange(len(size)), size)
    mixed = mix64(hashes ^ GOLDEN)
    slot = offset[row] + ((mixed >> np.uint64(8)).astype(np.int64) & (buckets[row] - 1))
    sums = np.bincount(slot, (mixed & np.uint64(255)).astype(np.float64), offset[-1]).astype(np.int64).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(sums)])


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the elements that only one of two sets has: each unequal bucket holds one at least."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    return int(np.count_nonzero(x.reshape(-1, size).sum(0, dtype=np.uint8) != y.reshape(-1, size).sum(0, dtype=np.uint8)))


def close_pairs(table: pa.Table, percent: int) -> pa.Table:
    """Pairs between two tiles of a pivot's sets that may be similar and are not connected yet."""
    node, root, n, tile = (np.asarray(table.column(c)) for c in ("node", "root", "n", "tile"))
    whole = [np.frombuffer(s, np.uint8) for s in table.column("sketch").to_pylist()]
    width = np.array([len(s) for s in whole])
    other = tile == table.column("j")[0].as_py()
    found: list[tuple[int, int]] = []
    for buckets in np.unique(width):  # all sketches of at least this width, folded to it
        rows = np.flatnonzero(width >= buckets)
        folded = np.stack([whole[r].reshape(-1, buckets).sum(0, dtype=np.uint8) for r in rows])
        for i in np.flatnonzero(width == buckets):
            mates = other[rows] != other[i] if not other.all() else np.ones(len(rows), bool)
            mates &= (root[rows] != root[i]) & ((width[rows] > buckets) | (node[rows] > node[i]))
            mates &= 100 * np.minimum(n[rows], n[i]) >= percent * np.maximum(n[rows], n[i])
            at = np.flatnonzero(mates)
            apart = np.count_nonzero(folded[at] != whole[i], axis=1)
            at = at[(100 + percent) * apart <= (100 - percent) * (n[rows[at]] + n[i])]
            found += [(i, r) for r in rows[at]]
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": node[a], "b": node[b]})


def similar(a: pa.Array, b: pa.Array, words: int, percent: int) -> np.ndarray:
    """Whether the shingle sets of each pair of texts reach the similarity."""
    (x, x_first), (y, y_first) = shingle_sets(a, words), shingle_sets(b, words)
    row = np.concatenate([np.repeat(np.arange(len(a)), np.diff(f)) for f in (x_first, y_first)])
    both = np.concatenate([x, y])
    order = np.lexsort((both, row))
    both, row = both[order], row[order]
    shared = np.bincount(row[1:][(both[1:] == both[:-1]) & (row[1:] == row[:-1])], minlength=len(a))
    union = np.diff(x_first) + np.diff(y_first) - shared
    return (100 * shared >= percent * union) & (union > 0)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Per row: key, n_shingles and component_id, the smallest key reachable by links.

    Rows link when the Jaccard similarity of their shingle sets is at least
    ``percent``.  Texts without words (null, empty or blank) link with nothing.
    Equal texts always share a component.  Keys should be unique.
    """
    def nodes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One number per set: equal sets, equal sums."""
        running = np.append(np.zeros(1, np.uint64), np.cumsum(mix64(hashes + GOLDEN), dtype=np.uint64))
        return (running[first[1:]] - running[first[:-1]]).view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, first = shingle_sets(batch.column(text), words)
            size = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(size, pa.int64()), pa.array(nodes(hashes, first), mask=size == 0), sketches(hashes, first)],
                [key, "n_shingles", "node", "sketch"])

    def index(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task lists the entries of equal sets once
        for batch in slices(batches, text):
            hashes, first = shingle_sets(batch.column(text), words)
            node = nodes(hashes, first)
            owner, entries = index_entries(hashes, first, percent)
            fresh = np.zeros(len(node), bool)
            fresh[np.unique(node, return_index=True)[1]] = True
            fresh &= [n not in seen for n in node.tolist()]
            seen.update(node[fresh].tolist())
            listed = fresh[owner] & (entries % np.uint64(INDEX_PARTS) == part)
            yield pa.RecordBatch.from_arrays([pa.array(entries[listed].view(np.int64)), pa.array(node[owner[listed]])], ["entry", "node"])

    source = docs.select(key, text)
    schema = docs.select(key).schema.add("n_shingles", "long").add("node", "long").add("sketch", "binary")
    sets = saved(source.mapInArrow(describe, schema), "shingle-sets")
    keys = saved(sets.filter("node is not null").groupBy("node").agg(
        F.min(key).alias("_key"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "distinct-sets")

    def verified(pairs: DataFrame, keys: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar; sizes and sketches are compared before any text is fetched."""
        def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = [(100 + percent) * least_difference(x, y) <= (100 - percent) * (n + m) for x, y, n, m in
                        zip(*(batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "n_a", "n_b")))]
                yield batch.select(["a", "b", "key_a", "key_b"]).filter(pa.array(good, pa.bool_()))

        by_node = keys.hint("merge")  # grows with the documents, so it is never sent to all tasks
        sized = pairs.join(by_node.toDF("a", "key_a", "n_a", "sketch_a"), "a").join(by_node.toDF("b", "key_b", "n_b", "sketch_b"), "b")
        sized = sized.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        sized = saved(sized.mapInArrow(close, sized.select("a", "b", "key_a", "key_b").schema), "pairs")
        wanted = sized.select(F.col("key_a").alias(key), F.lit(True).alias("_leads")).union(
            sized.select("key_b", F.lit(False))).groupBy(key).agg(F.max("_leads").alias("_leads"))
        texts = saved(possibly_in(source, key, wanted).join(wanted, key).dropDuplicates([key]), "pair-texts")
        leading, all_texts = texts.filter("_leads").select(key, text), texts.select(key, text)

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text_a"):
                good = pa.array(similar(batch.column("text_a"), batch.column("text_b"), words, percent))
                yield batch.select(["a", "b"]).filter(good)

        links = saved(sized.join(leading.toDF("key_a", "text_a"), "key_a").join(all_texts.toDF("key_b", "text_b"), "key_b").select(
            "a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"), "links")
        discard(sized, texts)
        return links

    # One shuffle brings the sets of an entry together; most entries have a single set and end there.
    by_entry = Window.partitionBy("entry").orderBy("node")
    others = {"_next": F.lead("node").over(by_entry), "_first": F.first("node").over(by_entry)}
    parts = [saved(source.mapInArrow(partial(index, part=part), "entry long, node long").withColumns(others).filter(
        "_next is null and _first != node or _next != node").select("entry", "node"), "members") for part in range(INDEX_PARTS)]
    sharing = reduce(DataFrame.unionByName, parts)
    # The original of many near copies shares more entries than they do, so it is the best pivot.
    weighed = saved(sharing.join(sharing.groupBy("node").agg(F.count("*").alias("weight")), "node"), "weighed-members")
    discard(*parts)
    best = F.first("node").over(Window.partitionBy("entry").orderBy(F.desc("weight"), "node"))
    members = saved(weighed.select(best.alias("pivot"), "node").distinct(), "members")
    discard(weighed)
    links = verified(members.filter("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")), keys)
    roots = connected_components(links)

    # What the pivots left apart is compared in tiles, pivot by pivot.
    rooted = saved(members.join(roots, "node", "left").select(
        "pivot", "node", F.coalesce("root", "node").alias("root")), "rooted")
    discard(members)
    split = rooted.groupBy("pivot").agg(
        F.min("root").alias("r"), F.max("root").alias("s"), F.count("*").alias("n")).filter("r != s and n > 2")
    apart = saved(rooted.join(split.select("pivot", F.ceil(F.col("n") / TILE_SETS).cast("int").alias("tiles")), "pivot"), "apart")
    discard(rooted)
    if not apart.isEmpty():
        left = saved(keys.join(apart.select("node").distinct(), "node", "left_semi"), "sets-left")
        placed = apart.join(left.select("node", "n", "sketch").hint("merge"), "node").withColumn(
            "tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        paired = placed.withColumn("u", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
            "pivot", F.least("tile", "u").alias("i"), F.greatest("tile", "u").alias("j"), "tile", "node", "root", "n", "sketch")
        pairs = paired.groupBy("pivot", "i", "j").applyInArrow(lambda t: close_pairs(t, percent), "a long, b long")
        links = links.unionByName(verified(pairs.distinct(), left))
        roots = connected_components(links)
        discard(left)
    discard(apart)

    grouped = keys.hint("merge").join(roots, "node", "left").select("node", "_key", F.coalesce("root", "node").alias("root"))
    smallest = saved(grouped.groupBy("root").agg(F.min("_key").alias("component_id")), "smallest")
    named = saved(grouped.join(smallest, "root").select("node", "component_id"), "components")
    discard(keys, smallest)
    return sets.select(key, "n_shingles", "node").hint("merge").join(named, "node", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 85 % alike."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"), words=4, percent=85)
