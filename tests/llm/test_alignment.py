"""Token alignment against a plain loop over both tokenizers' own output."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerwise.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in (alignment.BYTE_LEVEL, alignment.PIECES))
#: Made up for the test: special tokens as text, other scripts, long runs, and a piece mark that is not given back.
TEXTS = ["Plain words, and more words.", "Plain words, and more words.", None, "", " ", "\n\n  x", "naïve Größe 東京 🙂🙂", "<|endoftext|> </s> <unk>",
         "a" * 50_000, "1234567890 " * 40, "a ▁ mark", "tab\tand\r\nline", "\x00\x01"]


def plain_alignment(text, whole_a, whole_b, bytes_a, bytes_b):
    """Tokens of both sides and the groups, found by walking over every byte offset."""
    if not text:
        return [], [], []
    a, b = whole_a.encode(" " + text, add_special_tokens=False).ids, whole_b.encode(text)
    if any(b"".join(side[i] for i in ids) != (" " + text).encode() for side, ids in ((bytes_a, a), (bytes_b, b))):
        return [], [], []
    ends_a, ends_b = np.cumsum([len(bytes_a[i]) for i in a]), np.cumsum([len(bytes_b[i]) for i in b])
    groups, start = [], 0
    for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
        groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))))
        start = end
    return a, b, groups


@pytest.fixture(scope="module")
def expected():
    whole_a, whole_b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    whole_a.encode_special_tokens = True
    sides = alignment.byte_level_tokenizer(BYTE_LEVEL)[1], alignment.piece_tokenizer(PIECES)[1]
    short = [t for t in TEXTS if t is None or len(t) < 1000]
    return short, [plain_alignment(t, whole_a, whole_b, *sides) for t in short]


def test_galloping_counts_smaller_numbers():
    random = np.random.default_rng(1)
    for size in (0, 1, 5, 1000):
        among = np.unique(random.integers(0, 3000, size))
        for wanted in (np.unique(random.integers(0, 3000, 200)), among, np.array([2999]), np.arange(0)):
            assert alignment.gallop(wanted, among).tolist() == np.searchsorted(among, wanted).tolist()


def test_alignment_and_corpus_counts_match_a_plain_loop(spark, expected):
    texts, plain = expected
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "links")
    aligned = alignment.align_tokens(docs, BYTE_LEVEL, PIECES, key="links")
    for row, (a, b, groups) in zip(aligned.orderBy("links").collect(), plain):
        assert (row.a_ids, row.b_ids) == (a, b)
        cuts = zip([0, *row.a_cuts], row.a_cuts, [0, *row.b_cuts], row.b_cuts)
        assert [(a[i:j], b[k:m]) for i, j, k, m in cuts] == groups
    renamed = aligned.withColumnRenamed("links", "doc_id")
    linked = alignment.link_groups(renamed)
    counts = Counter((a[-1], b[-1]) for *_, groups in plain for a, b in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row, (a, b, groups) in zip(alignment.weigh_links(linked, alignment.count_links(linked)).orderBy("doc_id").collect(), plain):
        each = [(counts[x[-1], y[-1]], highest[y[-1]]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(groups))
        assert (row.n_best, row.count_sum) == (sum(n == top for n, top in each), sum(n for n, _ in each))
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_long_runs_and_empty_tables(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    long = alignment.align_tokens(docs.filter("length(text) > 1000"), BYTE_LEVEL, PIECES).first()
    tokens = alignment.byte_level_tokenizer(BYTE_LEVEL)[1]
    assert b"".join(tokens[i] for i in long.a_ids) == b" " + b"a" * 50_000 and long.a_cuts[-1] == len(long.a_ids)
    linked = alignment.link_groups(alignment.align_tokens(docs.filter("false"), BYTE_LEVEL, PIECES))
    assert alignment.weigh_links(linked, alignment.count_links(linked)).count() == 0
