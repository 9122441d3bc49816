"""Tree contraction and the conversation trie against plain loops.  All turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerwise.llm.common import saved
from ledgerwise.llm.contraction import subtree_totals
from ledgerwise.llm.prefix_trie import conversation_trie, ends_digest


def shapes():
    random = np.random.default_rng(5)
    chain = [None, *range(60)]
    star = [None, *[0] * 50]
    mixed = [None, *(int(random.integers(max(0, i - 4), i)) for i in range(1, 150))]
    return [chain, star, mixed, [None], [None, 0, None, 2]]


def test_subtree_totals_match_a_plain_sum(spark):
    trees, rows, base = shapes(), [], 0
    for parents in trees:  # one forest
        rows += [(base + i, None if p is None else base + p, i * 7 % 11, 1) for i, p in enumerate(parents)]
        base += len(parents)
    expected = {i: [v, n] for i, _, v, n in rows}
    for i, parent, _, _ in reversed(rows):  # children come after their parents
        if parent is not None:
            expected[parent] = [a + b for a, b in zip(expected[parent], expected[i])]
    nodes = saved(spark.createDataFrame(rows, "id long, parent long, v long, n long"), "nodes")
    assert {r.id: [r.v, r.n] for r in subtree_totals(nodes, ["v", "n"]).collect()} == expected


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, repeated = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        repeated[node] = sum(repeated[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {(members[n][0], len(n)): (members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], repeated[n],
                                      [k for k in members[n] if len(conversations[k]) == len(n)]) for n in members}


@pytest.fixture(scope="module")
def conversations():
    random = np.random.default_rng(6)
    made = {key: [("user" if i % 2 else "", "abé"[:w]) for i, w in enumerate(random.integers(0, 4, random.integers(1, 6)))]
            for key in range(40)}
    return made | {key: [("user", "same"), ("assistant", "answer")] for key in range(40, 90)} | {
        90: [("user", f"turn {i}") for i in range(80)], 91: [], 92: [("", "x"), ("x", "")], 93: [("x", ""), ("", "x")]}


def test_trie_matches_a_plain_one(spark, conversations):
    rows = [(key, None if i == 0 else i, role or None, text or None, 1) for key, turns in conversations.items()
            for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "nobody's", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(91,), (40,)], "conv_id long"))
    ended = defaultdict(list)
    for r in sorted(ends.collect()):
        ended[r.node, r.depth].append(r.conv_id)
    got = {(r.conv_id, r.depth): (*r[2:], ended[r.conv_id, r.depth]) for r in nodes.collect()}
    assert got == plain_trie(conversations)
    digests = {(r.node, r.depth): r.ends_sha256 for r in ends_digest(ends).collect()}
    assert digests == {node: hashlib.sha256(",".join(map(str, keys)).encode()).hexdigest() for node, keys in ended.items() if keys}


def test_no_conversations(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0
