"""The corpus operators on small rows, against brute force, exact round trips or known answers.

All texts, credentials and personal data here are made up for the tests.
"""

import math
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwise.llm import (language_model, line_dedup, mixing, near_duplicates, packing, quality, secrets, surrogates,
                            toxicity, vector_search)
from ledgerwise.llm.common import possibly_in

DOCS = "doc_id long, text string, source string, lang string"


def words(seed, n):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 300).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 300, 30)]
    texts = [None, "", "  \n ", "one two", "one two", " ".join(base), " ".join(base), *near, words(2, 3000),
             *(words(k, 40) for k in range(3, 30))]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", None if i % 5 == 0 else "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_secret_spans_match_python(spark):
    texts = ["é token='abcdefgh1' x", "token=secret:abcdefgh12", "AKIA" + "Z9" * 8, "k " + "0f" * 20, "password = short", None, "",
             "id 123e4567-e89b-12d3-a456-426614174000", "key Zx81kQpL0vTn3RwYb7Ue", "𝒳 API_KEY: \"q1w2e3r4t5\""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.find_secrets(frame).collect()}
    forms = {"assign": (r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    for i, text in enumerate(texts):
        expected = sorted((m.start(), m.end(), kind) for kind, (p, g, n) in forms.items()
                          for m in re.finditer(p, text or "") if len(m[g]) >= n)
        assert sorted((s.start, s.end, s.kind) for s in got[i].known) == expected
    assert [i for i in got if got[i].dense] == [8]  # random key found, UUID allowed


def test_random_keys_of_every_alphabet_are_found(spark):
    random = np.random.default_rng(8)
    alphabets = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    keys = ["".join(random.choice(list(letters), 30)) for letters in alphabets for _ in range(20)]
    plain = ["=" * 40, "2024-01-15/2024-02-15", "0" * 30, "ha" * 20, "usr/local/share/applications", "getUserAccountManagerFactory"]
    after = "AKIA" + "Z9" * 8 + "/" + "wJq7rXUtnF3MI8K7MDvNGbPxRf1CYzEk5LAo0KHe"
    frame = spark.createDataFrame([(i, f"my {t} here") for i, t in enumerate([*keys, *plain, after])], "doc_id long, text string")
    *found, last = [r.dense for r in secrets.find_secrets(frame).orderBy("doc_id").collect()]
    assert all(sum(map(bool, found[i:i + 20])) >= 18 for i in (0, 20, 40)) and not any(found[len(keys):])
    assert len(last) == 1 and last[0].start in (23, 24) and last[0].end == 64


def test_near_duplicate_groups_match_brute_force(docs):
    rows = docs.collect()
    sets = {}
    for r in rows:
        w = re.findall(r"[^ \t-\r]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_sets_always_share_an_index_entry():
    random = np.random.default_rng(5)
    for size in (1, 2, 7, 13, 40, 200, 1500):
        a = np.unique(random.integers(0, 2**62, size).astype(np.uint64))
        drop = int(len(a) * 0.15)
        b = np.sort(random.permutation(a)[drop:]) if len(a) > 1 else a
        owner, entry = near_duplicates.index_entries(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 85)
        assert set(entry[owner == 0]) & set(entry[owner == 1])


def test_sets_that_share_many_entries_meet_once_a_pivot(spark, monkeypatch):
    base, rows = words(20, 300).split(), {}
    texts = [" ".join(f"own{i}" if k % 60 == 10 * i else w for k, w in enumerate(base)) for i in range(6)]  # 76 % alike
    texts += [texts[0], None, "", "one two"]

    def counted(df, name, saved=near_duplicates.saved):
        table = saved(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "saved", counted)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(frame, words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i == 6 else i for i in range(10)}
    assert 6 <= rows["apart"] <= 6 * 6


@pytest.mark.parametrize("percent", [80, 85])
def test_index_entries_stay_below_the_shingles(percent):
    hashes = np.random.default_rng(6).integers(0, 2**62, 20 * 330).astype(np.uint64)
    owner, _ = near_duplicates.index_entries(hashes, np.arange(0, len(hashes) + 1, 330), percent)
    assert len(owner) < len(hashes)


def test_key_filter_keeps_all_rows_of_the_keys_and_few_others(spark):
    ids = spark.range(20000).withColumn("bits", F.lit("own"))
    keys = ids.filter("id % 100 = 3").select("id")
    kept = possibly_in(ids, "id", keys)
    assert kept.columns == ["id", "bits"]
    assert kept.join(keys, "id").count() == 200 and kept.count() < 220


def test_repeated_passages_leave_one_copy(spark):
    passage = "\n".join(words(k, 60) for k in (1, 2))
    own = [words(k, 12) for k in range(10, 16)]
    frame = spark.createDataFrame([(1, own[0] + "\n" + passage + "\n" + own[1]), (2, own[2] + "\n" + passage), (3, own[3]), (4, None)],
                                  "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(frame).collect()}
    assert got == {1: own[0] + "\n" + passage + "\n" + own[1], 2: own[2], 3: own[3], 4: None}


@pytest.mark.parametrize("sizes", [(15,) * 4, (10,) * 10, (25, 25, 3), (60, 4, 4), (4, 4, 60), (30, 0, 30), (1,) * 50])
def test_repeated_passages_of_short_lines_are_cut_whole(spark, sizes):
    passage = "\n".join(words(100 + i, n) for i, n in enumerate(sizes))
    brief = "\n".join(words(200 + i, 7) for i in range(7))  # 49 words are no passage
    texts = ["\n".join([words(300 + i, 6), passage, words(400 + i, 6), brief, words(500 + i, 6)]) for i in range(4)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_passages(frame).collect()}
    assert got == {i: (t, 0) if i == 0 else (t.replace(passage + "\n", ""), len(sizes)) for i, t in enumerate(texts)}


def test_a_line_repeated_in_one_text_leaves_one_passage(spark):
    frame = spark.createDataFrame([(1, "\n".join([words(1, 10)] * 40))], "doc_id long, text string")
    assert line_dedup.remove_repeated_passages(frame).first().text == "\n".join([words(1, 10)] * 5)


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces = packing.pack_documents(docs, with_ids=True).toPandas()
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in docs.collect():
        mine = pieces[pieces.doc_id == r.doc_id].sort_values("piece")
        ids = np.concatenate(list(mine.ids)).astype("<u4")
        assert ids.tolist() == exact.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [zlib.crc32(np.asarray(i, "<u4").tobytes()) for i in mine.ids] == mine.ids_crc32.tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 1024
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 1024) + 1
    assert packing.tokenizer(path).encode_ordinary("") == []


def test_training_sequences_hold_the_tokens_of_the_texts(docs, spark):
    pieces = corpus_pipeline.pack(spark, docs, "").toPandas().sort_values("piece")
    decode = packing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).decode
    texts = {i: decode([t for ids in own.ids for t in ids][:-1]) for i, own in pieces.groupby("doc_id")}
    assert texts == {r.doc_id: r.text or "" for r in docs.collect()}


def test_measures_and_binomial_bound(spark):
    text = "a b c a b c\nx y\nx y\n\n#tag ü"
    row = quality.text_measures(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert row[0][1:] == (12, 15, 1, 1, 6) and row[1][1:] == (0, 0, 0, 0, 0)
    for k, n in ((0, 50), (3, 200), (40, 5000)):
        exact = sum(math.comb(n, i) * 0.01**i * 0.99**(n - i) for i in range(k + 1))
        got = spark.range(1).select(quality._at_most(F.lit(k), F.lit(n), 0.01)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-6)


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and {r.copies for r in rows} <= {0, 1, 2, 3}
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
    assert math.isclose(sum({r.source: r.target for r in rows}.values()), sum(r.size for r in rows))


def test_language_model_counts_and_prefers_seen_order(docs, spark):
    model = language_model.train(docs)
    asked = spark.createDataFrame([(1, words(1, 300)), (2, " ".join(reversed(words(1, 300).split()))), (3, None)], "doc_id long, text string")
    seen, reversed_, empty = language_model.score_documents(asked, model).orderBy("doc_id").collect()
    assert model["tokens"] == sum(len((r.text or "").split()) + 1 for r in docs.collect())
    assert seen.n_known == seen.n_tokens == 301 and empty.n_tokens == 1
    assert seen.score > reversed_.score and math.isclose(seen.base_score, reversed_.base_score)


def test_surrogates_keep_form_and_identity(spark):
    texts = ["Mail jo.doe7@corp.example.org or +1 (555) 010-7788.", "jo.doe7@corp.example.org, card 4111111111111111", "Frau Müller", None, "v 4.0."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(frame, b"test key").orderBy("doc_id").collect()]
    mail = re.search(r"\S+@\S+\.org", got[0])[0]
    assert mail in got[1] and mail != "jo.doe7@corp.example.org" and "4111111111111111" not in got[1]
    assert re.fullmatch(r"Mail \w\w\.\w{3}\d@\w{4}\.\w{7}\.org or \+1 \(\d{3}\) \d{3}-\d{4}\.", got[0])
    assert got[2].startswith("Frau ") and got[2] != "Frau Müller" and got[3:] == [None, "v 4.0."]


def test_phone_numbers_beside_other_numbers_are_found():
    for numbers in (["555-123-4567", "555-987-6543"], ["+1 555 123 4567", "555 987 6543", "555 111 2222"],
                    ["030 1234567", "030 7654321"], ["020 7946 0958", "020 7946 0123"], ["(030) 1234567", "(040) 7654321"]):
        assert [s[2:] for s in surrogates.find_personal_data(" ".join(numbers))] == [("phone", n) for n in numbers]
    assert [s[3] for s in surrogates.find_personal_data("555-123-4567 2024")] == ["555-123-4567"]
    assert surrogates.find_personal_data("10 012 345 678") == []


def test_names_keep_one_surrogate_with_and_without_title(spark):
    texts = ["Mrs Anna Berg called. Anna Berg said: Mrs Berg's car. Bergen, Berg@firm.example.org", "Frau Berg, Mr Łukasz Żak, Żak",
             "Mr " + ". Mr ".join(f"P{chr(97 + i)}k Stone" for i in range(20))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, two, three = [r.text for r in surrogates.replace_personal_data(frame, b"test key").orderBy("doc_id").collect()]
    first, last = re.match(r"Mrs (\w+) (\w+) called", one).groups()
    assert first != "Anna" and last != "Berg"
    assert re.fullmatch(rf"Mrs {first} {last} called\. {first} {last} said: Mrs {last}'s car\. Bergen, \w{{4}}@\w{{4}}\.\w{{7}}\.org", one)
    assert "Berg@" not in one and re.fullmatch(rf"Frau {last}, Mr \w+ (\w+), \1", two) and "Żak" not in two
    assert len(set(re.findall(r"Mr (\w+)", three))) == 20


def test_toxicity_catches_unseen_spellings():
    texts = [words(k, 60) for k in range(200)]
    toxic = np.arange(200) % 2 == 1
    texts = [t + (" grumblewort zonkhead " if bad else "") + words(900 + i, 20) for i, (t, bad) in enumerate(zip(texts, toxic))]
    model = toxicity.train(texts, toxic)
    score = toxicity.score_texts(pa.array([words(5000, 80) + " grumblewortz " + words(5001, 30), words(5002, 100), "", None]), model)
    assert score[0] > 0.7 > 0.5 > max(score[1:])


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = np.round(random.normal(size=(90, 6)), 1).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [1.0, None]), (92, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.top_k_products(frame, F.col("vec_id") % 20 == 0, k=5, tile_rows=16).collect()
    whole = np.floor(vectors.astype(float) * 64).astype(int)
    expected = [(q, r + 1, i, s) for q in range(0, 90, 20) for r, (s, i) in enumerate(
        sorted(((int(whole[q] @ whole[i]), i) for i in range(90) if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(tuple(r) for r in got) == expected


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_groups, line_dedup.remove_repeated_passages, packing.pack_documents, quality.text_measures,
    mixing.mix_sources, secrets.find_secrets, lambda d: surrogates.replace_personal_data(d, b"k"),
    lambda d: language_model.score_documents(d, language_model.train(d))])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_a_token_of_100000_characters_is_scanned_in_seconds(spark):
    random = np.random.default_rng(9)
    image = "".join(random.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 100_000))
    frame = spark.createDataFrame([(1, f"data {image} end")], "doc_id long, text string")
    secrets.find_secrets(frame.filter("doc_id = 0")).collect()
    started = time.monotonic()
    span, = secrets.find_secrets(frame).first().dense
    assert time.monotonic() - started < 60
    assert 5 <= span.start < 200 and 99_800 < span.end <= 100_005


def test_surrogates_agree_however_draws_are_shared(spark):
    names = [f"Name{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]  # more first names than there are to draw from
    rows = [(i, f"Mr {name} Berg wrote, and Mr {name} Berg called 555-123-{i:04d}.", i, -i) for i, name in enumerate(names)]
    frame = spark.createDataFrame([*rows, (99, None, 1, 2), (99, None, 1, 2)], "doc_id long, text string, row int, _spans int")
    sent, joined = (surrogates.replace_personal_data(frame, b"test key", most_shared=n).orderBy("doc_id").collect() for n in (1000, 0))
    assert sent == joined and [r[2:4] for r in sent[:60]] == [(i, -i) for i in range(60)]
    first = [re.findall(r"Mr (\w+) ", r.text) for r in sent[:60]]
    assert all(a == b for a, b in first) and len({a for a, _ in first}) == 60 and {r.replaced for r in sent[:60]} == {5}


def test_sets_of_very_different_size_are_linked_at_low_similarity(spark):
    rows = [(2 * i + half, words(100 + i, 116)[:None if half else 344]) for i in range(40) for half in (0, 1)]  # 69 of 116 words
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=5, percent=55)
    assert all(r.component_id == r.doc_id // 2 * 2 for r in groups.collect())


def test_pipeline_stages_keep_columns_that_operators_also_use(spark):
    passage = "\n".join(words(k, 30) for k in (1, 2))
    rows = [(i, f"{words(10 + i, 20)}\n{passage}", "web", "en", 7, 8, 9, 5) for i in (1, 2, 2)]
    frame = spark.createDataFrame(rows, DOCS + ", score int, _row int, removed_lines int, copies int")
    cleaned = corpus_pipeline.drop_repeated_passages(spark, frame, "")
    mixed = corpus_pipeline.mix(spark, frame, "")
    assert cleaned.columns == mixed.columns == frame.columns
    assert [r[4:] for r in cleaned.collect()] == [(7, 8, 9, 5)] * 3 and mixed.count() == 3
    assert sum(passage in r.text for r in cleaned.collect()) == 1


def test_quality_verdicts_match_a_plain_calculation(spark):
    random = np.random.default_rng(4)
    rows, labels = [], []
    for lang, good, poor in (("en", 300, 40), ("fr", 220, 12), (None, 180, 5), ("de", 20, 20)):
        for i in range(2 * (good + poor)):  # every other document has a label
            bad = i >= 2 * good
            text = words(len(rows), int(random.integers(40, 90)))
            if bad or random.random() < 0.004:
                text += " #$%&|<>#" * int(random.integers(5, 30))
            if random.random() < 0.05:
                text += "\n" + " ".join(text.split()[:10])
            if i % 2:
                labels.append((len(rows), int(not bad)))
            rows.append((len(rows), text, lang))
    rows += [(9000, None, "fr"), (9001, "", None), (9002, "word " * 80, "en"), rows[0], rows[1], rows[1]]
    labels += [labels[0], (9000, 1), (7777, 0)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                   spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(judged) == len(rows)

    def exceeds(r, step):
        n, chars = r.n_words, r.word_chars
        measures = (r.n_repeat_words / n, r.n_symbols / chars, r.n_dup_lines / n, chars / n, -chars / n)
        return any(m > cuts[step] for m, (_, cuts) in zip(measures, quality.RULES.values()))

    marks = dict(labels)
    steps = {}
    for lang in ("en", "fr", None, "de"):
        own = {r.doc_id: r for r in judged if r.lang == lang and not r.base_failed and r.doc_id in marks}.values()
        good, poor = ([r for r in own if marks[r.doc_id] == mark] for mark in (1, 0))
        gains = []
        for step in range(6):
            lost, n = sum(exceeds(r, step) for r in good), len(good)
            if sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(lost + 1)) > 0.05 / 4:
                break
            gains.append(sum(exceeds(r, step) for r in poor) / max(1, len(poor)) - lost / n)
        steps[lang] = gains.index(max(gains)) if gains else None
    assert steps["de"] is None and None not in (steps["en"], steps["fr"], steps[None])
    for r in judged:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and (steps[r.lang] is None or not exceeds(r, steps[r.lang])))
    unseen = [r for r in judged if r.lang in ("en", "fr") and r.doc_id not in marks and not r.base_failed]
    clean = [r for r in unseen if not r.n_symbols]
    assert sum(not r.kept for r in clean) <= 0.05 * len(clean) and not any(r.kept for r in unseen if r.n_symbols > 150)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_repeated_ids_are_one_query_and_one_hit(spark, broadcast, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_TILES", 2)
    random = np.random.default_rng(6)
    rows = [(int(i), random.normal(size=4).round(1).tolist()) for i in [*range(40), *range(40), *[7] * 50, *range(20)]]
    whole = [(i, np.floor(np.array(v) * 64).astype(int)) for i, v in rows]
    best = {}
    for q, x in whole:
        for i, y in whole:
            if q % 20 == 0 and i != q:
                best[q, i] = max(best.get((q, i), -10**9), int(x @ y))
    expected = [(q, r + 1, i, s) for q in (0, 20) for r, (s, i) in enumerate(
        sorted(((s, i) for (p, i), s in best.items() if p == q), key=lambda x: (-x[0], x[1]))[:5])]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = vector_search.top_k_products(frame, F.col("vec_id") % 20 == 0, k=5, tile_rows=8).collect()
        assert vector_search.top_k_products(frame.limit(0), F.lit(True)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(tuple(r) for r in got) == expected
