"""Sharding against a plain longest-processing-time loop.  All texts are made up for the test."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from ledgerwise.llm import sharding


def plain_loads(sizes, shards):
    loads = [0] * shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def test_plan_equals_dealing_groups_one_by_one():
    random = np.random.default_rng(3)
    for n, shards in ((0, 4), (3, 5), (400, 7), (1000, 24)):
        sizes = Counter(random.integers(8, 1000, n).tolist())
        loads = np.zeros(shards)
        for size, ends in sharding.plan_shards([(s, k, s * k) for s, k in sizes.items()], shards):
            assert ends[-1] == sizes[size]
            loads += size * np.diff([0, *ends])
        assert sorted(loads) == plain_loads(sizes.elements(), shards)


def test_many_groups_of_a_size_are_dealt_evenly():
    loads = np.zeros(24)
    for size, ends in sharding.plan_shards([(900, 10**9, 905 * 10**9), (10, 77, 770)], 24):
        loads += (905 if size == 900 else 10) * np.diff([0, *ends])
    assert loads.max() - loads.min() <= 905


def test_documents_are_dealt_whole_and_evenly(spark):
    random = np.random.default_rng(4)
    texts = [None, "", "é🙂", *("copy" for _ in range(150)), *("x" * int(n) + str(i) for i, n in enumerate(random.integers(1, 2500, 300)))]
    rows = [(None if i == 5 else i, t, i) for i, t in enumerate(texts)] + [(7, "copy", 7), (7, "copy", 7)]
    got = sharding.deal_to_shards(spark.createDataFrame(rows, "group long, text string, size int"), 5, key="group").collect()
    assert Counter(r.group for r in got) == Counter(r[0] for r in rows)
    text_of = {key: (text or "").encode() for key, text, _ in rows}
    shards_of_text, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        text = text_of[r.group]
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shards_of_text[text].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(shards) == 1 for shards in shards_of_text.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) == set(range(5)) and max(loads.values()) < 1.002 * min(loads.values())


def test_no_documents(spark):
    assert sharding.deal_to_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
