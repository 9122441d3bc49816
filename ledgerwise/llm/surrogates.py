"""Replace personal data by surrogates that look alike.

E-mail addresses, phone numbers, payment cards, network addresses and titled
names are found by pattern.  Each distinct value gets one surrogate everywhere,
drawn with a secret key: digits become digits and letters become letters of
the same case and script, punctuation stays, card numbers keep a valid check
digit, and names are replaced by names of the title's gender.  First and last
names are values of their own, replaced wherever the text mentions them, so a
person keeps one name with and without title.  Surrogates that two values
share, or that are themselves a value in the texts, are drawn again until all
differ.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial
from secrets import token_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import read, saved, slices

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}")
NUMBERS = re.compile(r"(?<![\w.])(?:\+\d|\(\d|\d)[\d ().-]{5,}\d(?![\w])")
MALE, FEMALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr"), ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra")
CAPITALS = "".join(c for c in map(chr, range(0x590)) if c.isupper())  # Latin, Greek, Cyrillic, Armenian
NAME_WORD = rf"[{CAPITALS}](?:\w|['’-](?!s\b)(?=\w))+"
NAME = re.compile(rf"\b({'|'.join(MALE + FEMALE)})\b\.? ({NAME_WORD})(?: ({NAME_WORD}))?")
ADDRESS = re.compile(r"\d{1,3}(?:\.\d{1,3}){3}")
CARD = re.compile(r"\d{4}(?P<by4>[ -]?)\d{4}(?P=by4)\d{4}(?P=by4)\d{4}|3\d{3}(?P<by6>[ -]?)\d{6}(?P=by6)\d{5}")
PHONE = re.compile(r"\+\d[\d ().-]*|\(\d{2,5}\)[\d .-]*|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /.-]\d[\d .-]*")
#: Phone numbers with a fixed grouping, and how others begin.
GROUPED = r"\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)|0\d(?:[ .-]\d\d){4}(?!\d)"
AREA = r"\(\d{2,5}\)|(?!\d{3}(?:[ .]\d{3})+(?!\d))0\d{2,4}[ .-]"
#: Up to 15 digits, ending where a number ends and, from the eighth digit on, before the next phone number.
MORE = rf"(?:(?![ .-]+(?:{GROUPED}|{AREA}))[ ().-]{{0,3}}\d){{0,7}}"
#: What a run of several numbers can hold.
INSIDE = re.compile(rf"(?<![\d.])(?:(?P<card>{CARD.pattern})|(?P<address>{ADDRESS.pattern})|"
                    rf"(?P<phone>{GROUPED}|\+\d(?:[ ().-]{{0,3}}\d){{7}}{MORE}|(?:{AREA})(?:[ .-]{{0,3}}\d){{5}}{MORE}))(?![\d.]*\d)")
#: First names to draw from, by gender.
NAMES = {"male": ("Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Jonas", "Karl", "Leon", "Martin", "Oscar", "Paul"),
         "female": ("Alice", "Clara", "Diana", "Emma", "Frida", "Helena", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sofia")}
SYLLABLES = ("ba", "den", "fo", "gar", "hol", "ke", "lin", "mo", "ner", "ros", "sta", "ver", "wal", "zan", "ti", "mar")
MAX_DRAWS = 20
#: How many values drawn again are sent to every worker, about 100 bytes each.
MOST_SHARED = 200_000
DRAWS = "array<struct<kind:string,value:string,draw:int>>"


def _find_names(text: str) -> list[tuple[int, int, str, str]]:
    """All mentions of the first and last names that stand behind a title somewhere in the text."""
    kinds: dict[str, str] = {}
    for title, first, last in NAME.findall(text):
        if last:
            kinds.setdefault(first, "male" if title in MALE else "female")
        kinds[last or first] = "last"
    if not kinds:
        return []
    mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(kinds, key=len, reverse=True)))})(?!\w)")
    return [(m.start(), m.end(), kinds[m[0]], m[0]) for m in mention.finditer(text)]


def find_personal_data(text: str) -> list[tuple[int, int, str, str]]:
    """Non-overlapping (start, end, kind, value), in order."""
    found = [(m.start(), m.end(), "email", m[0]) for m in EMAIL.finditer(text)] if "@" in text else []
    for m in NUMBERS.finditer(text):
        inside = [(m.start() + x.start(), m.start() + x.end(), x.lastgroup, x[0]) for x in INSIDE.finditer(m[0])]
        found += inside or ([(m.start(), m.end(), "phone", m[0])] if PHONE.fullmatch(m[0]) else [])
    found += _find_names(text)
    out: list[tuple[int, int, str, str]] = []
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def _letter(old: str, byte: int) -> str:
    """A letter of the same script and case."""
    if old.isascii():
        return chr((65 if old.isupper() else 97) + byte % 26)
    script, case = unicodedata.name(old, "?").split(" ")[0], old.isupper()
    near = [chr(c) for c in range(ord(old) - 16, ord(old) + 17)
            if chr(c).isalpha() and chr(c).isupper() == case and unicodedata.name(chr(c), "").split(" ")[0] == script]
    return near[byte % len(near)]


def surrogate(kind: str, value: str, secret: bytes, draw: int = 0) -> str:
    """The surrogate of a value; another ``draw`` gives another one."""
    stream = hashlib.shake_256(b"\0".join([secret, kind.encode(), value.encode(), str(draw).encode()])).digest(len(value) + 16)
    if kind in ("male", "female", "last") and unicodedata.name(value[0], "").startswith("LATIN"):
        if kind != "last" and not draw:
            return NAMES[kind][stream[0] % len(NAMES[kind])]
        built = "".join(SYLLABLES[b % len(SYLLABLES)] for b in stream[1:4 + draw % 8]).capitalize()
        return built + {"male": "o", "female": "a", "last": ""}[kind]
    if kind == "address":
        return ".".join(str(1 + b % 254) for b in stream[:4])
    keep_from = value.rfind(".") if kind == "email" else len(value)  # the top-level domain stays
    out = [str(b % 10) if c.isdigit() else _letter(c, b) if c.isalpha() and i < keep_from else c
           for i, (c, b) in enumerate(zip(value, stream))]
    digits = [i for i, c in enumerate(value) if c.isdigit()]
    if kind in ("card", "phone"):
        out[digits[0]] = value[digits[0]]  # network or country
    if kind == "card":
        total = sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d)
                    for i, d in enumerate((int(out[k]) for k in reversed(digits[:-1]))))
        out[digits[-1]] = str(-total % 10)
    return "".join(out)


def _distinct_surrogates(values: DataFrame, secret: bytes) -> DataFrame:
    """One surrogate and its ``draw`` per (kind, value), different from all others and from every real value."""
    draw_one = F.udf(lambda kind, value, draw: surrogate(kind, value, secret, draw), "string", useArrow=True)
    drawn = saved(values.withColumn("draw", F.lit(0)).withColumn("surrogate", draw_one("kind", "value", "draw")), "surrogates")
    for _ in range(MAX_DRAWS):
        owner = F.min(F.struct("kind", "value"))
        shared = drawn.groupBy("surrogate").agg(owner.alias("owner"), F.count("*").alias("n")).filter("n > 1")
        taken = drawn.join(shared, "surrogate").filter(F.struct("kind", "value") != F.col("owner")).select("kind", "value")
        real = drawn.join(values.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi").select("kind", "value")
        again = saved(taken.union(real).distinct().withColumn("_again", F.lit(True)), "collisions")
        if again.isEmpty():
            return drawn
        retry = drawn.join(again, ["kind", "value"], "left").withColumn("draw", F.col("draw") + F.coalesce(F.col("_again").cast("int"), F.lit(0)))
        fresh = retry.filter("_again").drop("surrogate", "_again").withColumn("surrogate", draw_one("kind", "value", "draw"))
        drawn = saved(retry.filter("_again is null").drop("_again").unionByName(fresh), "surrogates")
    raise ValueError(f"some values have no surrogate of their own after {MAX_DRAWS} draws")


def replace_personal_data(docs: DataFrame, secret: bytes, key: str = "doc_id", text: str = "text",
                          most_shared: int = MOST_SHARED) -> DataFrame:
    """Replace personal data in ``text`` and add ``replaced``, the number of replacements.

    A first and a last name count as two.  The same value gets the same
    surrogate in all rows.  Every row and other column stays, except one that
    is called ``replaced``; null texts stay null.

    A surrogate follows from the secret and the value, so the texts are read
    twice and never shuffled.  Only values that were drawn again must be told to the
    workers.  Up to ``most_shared`` of them go to all; beyond that, each row is
    joined with those it holds.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [(r, *s[2:]) for r, t in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist())
                     for s in find_personal_data(t or "")]
            columns = list(zip(*dict.fromkeys(spans))) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                             ["row", "kind", "value"])

    row = F.xxhash64(F.col(key), F.col(text))
    found = saved(docs.select(row.alias("row"), F.col(text).alias("text")).mapInArrow(
        find, "row long, kind string, value string").distinct(), "personal-data")
    again = saved(_distinct_surrogates(saved(found.select("kind", "value").distinct(), "values"), secret).filter("draw > 0").select(
        "kind", "value", "draw"), "drawn-again")
    few = again.count() <= most_shared
    shared = {(kind, value): draw for kind, value, draw in again.collect()} if few else {}
    known = docs.sparkSession.sparkContext.broadcast(shared)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = lru_cache(maxsize=100_000)(partial(surrogate, secret=secret))
        for batch in slices(batches, "text"):
            texts, counts = [], []
            own = batch.column("draws").to_pylist()
            for body, draws in zip(batch.column("text").to_pylist(), own):
                redrawn = {(d["kind"], d["value"]): d["draw"] for d in draws or ()} or known.value
                parts, end = [], 0
                spans = find_personal_data(body or "")
                for start, stop, kind, value in spans:
                    parts += body[end:start], surrogates(kind, value, draw=redrawn.get((kind, value), 0))
                    end = stop
                texts.append("".join([*parts, body[end:]]) if spans else body)
                counts.append(len(spans))
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string()), pa.array(counts, pa.int32())],
                                             ["rest", "text", "replaced"])

    kept = [c for c in docs.columns if c != "replaced"]
    whole = docs.select(F.struct(*(c for c in kept if c != text)).alias("rest"), F.col(text).alias("text"), row.alias("row"))
    if few:
        whole = whole.withColumn("draws", F.lit(None).cast(DRAWS))
    else:
        lists = found.join(again, ["kind", "value"]).groupBy("row").agg(F.collect_list(F.struct("kind", "value", "draw")).alias("draws"))
        whole = whole.join(lists, "row", "left")
    whole = whole.drop("row")
    replaced = whole.mapInArrow(replace, whole.select("rest", "text").schema.add("replaced", "integer"))
    return replaced.select(*(F.col("text").alias(c) if c == text else F.col(f"rest.`{c}`") for c in kept), "replaced")


def surrogate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    The secret comes from the setting ``ledgerwise.surrogate.key``.  Without it
    every run draws its own, so surrogates can't be guessed, but differ from run to run.
    """
    setting = spark.conf.get("ledgerwise.surrogate.key", None)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, setting.encode() if setting else token_bytes(32)).select("doc_id", "replaced", "text")
