"""Find credentials in texts by known formats and by character entropy.

Three formats are matched by pattern.  Beyond them, every long run of token
characters is scanned by a sliding window: the counts of the characters in the
window are updated as it moves, and with them its Shannon entropy.  A run is
reported where a window is as mixed as random characters of the run's own
alphabet are.  An allow-list suppresses well-known harmless strings.

Everything runs as native column expressions, so a text never leaves the JVM.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import read, whole_text

#: kind: (pattern, group that holds the value, its least length)
FORMATS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: A cheap test that holds wherever the format's pattern can match.
HINTS = {
    "assign": r"(?i:passw|secret|token|api_?key)",
    "access": r"AKIA",
    "hex": r"[0-9a-f]{32}",
}

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Share of random windows that reach the limit; it is lower for letters alone, since long words and names come close.
REACHED, REACHED_BY_LETTERS = 0.97, 0.75
#: Alphabets of keys, their sizes and shares; the first one that holds the whole candidate counts.
ALPHABETS = (
    ("0-9", 10, REACHED), ("0-9a-f", 16, REACHED), ("0-9A-F", 16, REACHED),
    ("a-z", 26, REACHED_BY_LETTERS), ("A-Z", 26, REACHED_BY_LETTERS), ("0-9a-z", 36, REACHED), ("0-9A-Z", 36, REACHED),
    ("A-Za-z", 52, REACHED_BY_LETTERS), ("0-9A-Za-z", 62, REACHED),
)
SEPARATORS = "_+=/-"
#: Harmless strings: UUIDs, alphabets and placeholders, package integrity hashes.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|changeme|xxxx|abcdefgh|12345678",
    r"^sha(256|384|512)-",
)
FIRST_CODE, LAST_CODE = 43, 122  # "+" to "z" holds all candidate characters

SPAN = "struct<start:int,kind_order:int,end:int,kind:string>"


def _matches(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches whose value is long enough.

    The texts between matches and the matches themselves alternate, so their
    lengths in code points add up to the positions.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).alias("size"), F.length(v).alias("value")))
    pieces = F.zip_with(F.slice(between, 1, F.size(whole)), pieces,
                        lambda gap, p: F.struct(gap.alias("gap"), p["size"].alias("size"), p["value"].alias("value")))

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + p["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"),
                        (start + p["size"]).alias("end"), F.lit(kind).alias("kind"))
        return F.struct((start + p["size"]).alias("at"),
                        F.when(p["value"] >= least, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(pieces, start, step, lambda acc: acc["spans"])


@lru_cache
def entropy_limit(size: int, reached: float, window: int = WINDOW) -> float:
    """Bits that the share ``reached`` of windows has, if drawn at random from an alphabet of this size."""
    drawn = np.random.default_rng(0).integers(0, size, (20_000, window))
    part = (drawn[:, :, None] == np.arange(size)).sum(1) / window
    return float(np.quantile(-(part * np.log2(np.where(part > 0, part, 1))).sum(1), 1 - reached)) - 1e-9


def _bits(count: Column) -> Column:
    return count * F.log2(F.greatest(count, F.lit(1)))


def _once(value: Column, use) -> Column:
    """Evaluate ``value`` once and pass it to ``use``, which may read it for every character."""
    return F.transform(F.array(value), use)[0]


def _dense_range(codes: Column, window: int, threshold: Column) -> Column:
    """First and last character (1-based) of the windows that reach the threshold, or nulls.

    ``codes`` are the characters' codes from ``FIRST_CODE`` on.  ``mass`` is
    the sum of c log2 c over the window's character counts c; the window's
    entropy is log2(window) - mass / window.
    """
    def step(acc: Column, i: Column) -> Column:
        add = F.element_at(codes, i)
        drop = F.when(i > window, F.element_at(codes, F.greatest(i - window, F.lit(1)))).otherwise(-1)
        added = F.element_at(acc["counts"], add + 1)
        dropped = F.when(drop >= 0, F.element_at(acc["counts"], F.greatest(drop, F.lit(0)) + 1))
        change = F.when(add == drop, F.lit(0.0)).otherwise(
            _bits(added + 1) - _bits(added) + F.coalesce(_bits(dropped - 1) - _bits(dropped), F.lit(0.0)))
        mass = acc["mass"] + change
        full = (i >= window) & (F.log2(F.lit(float(window))) - mass / window >= threshold)
        return F.struct(
            F.transform(acc["counts"], lambda c, k: c + (k == add).cast("int") - (k == drop).cast("int")).alias("counts"),
            mass.alias("mass"),
            F.when(full & acc["first"].isNull(), i - window + 1).otherwise(acc["first"]).alias("first"),
            F.when(full, i).otherwise(acc["last"]).alias("last"))

    start = F.struct(F.array_repeat(F.lit(0), LAST_CODE - FIRST_CODE + 1).alias("counts"), F.lit(0.0).alias("mass"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step,
                       lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last")))


def _outside(run: Column, known: Column, window: int) -> Column:
    """The parts of a run between format matches that a window fits into."""
    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), run["kind_order"].alias("kind_order"), end.alias("end"), run["kind"].alias("kind"))

    def step(acc: Column, k: Column) -> Column:
        free = F.when(k["start"] - acc["at"] >= window, F.concat(acc["free"], F.array(span(acc["at"], k["start"]))))
        return F.struct(F.greatest(acc["at"], k["end"]).alias("at"), F.coalesce(free, acc["free"]).alias("free"))

    inside = F.filter(known, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
    start = F.struct(run["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("free"))
    return F.aggregate(F.concat(inside, F.array(span(run["end"], run["end"]))), start, step, lambda acc: acc["free"])


def _dense_spans(text: Column, candidates: Column, window: int, allow_list: tuple[str, ...]) -> Column:
    """Entropy spans of the candidate runs that no allow-list pattern matches."""
    def judge(c: Column) -> Column:
        return _once(F.substring(text, c["start"] + 1, c["end"] - c["start"]), lambda token: dense_part(c, token))

    def dense_part(c: Column, token: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda letter: F.ascii(letter) - FIRST_CODE)
        allowed = reduce(lambda a, b: a | b, (token.rlike(p) for p in allow_list), F.lit(False))
        limit = F.coalesce(*(F.when(token.rlike(f"^[{letters}{more}]+$"), F.lit(entropy_limit(n + len(more), reached, window)))
                             for more in ("", SEPARATORS) for letters, n, reached in ALPHABETS))
        found = F.when(~allowed, _once(limit, lambda bits: _once(codes, lambda known: _dense_range(known, window, bits))))
        return _once(found, lambda dense: F.struct(
            (c["start"] + dense["first"] - 1).alias("start"), c["kind_order"].alias("kind_order"),
            (c["start"] + dense["last"]).alias("end"), c["kind"].alias("kind")))

    return F.filter(F.transform(candidates, judge), lambda s: s["start"].isNotNull())


def find_secrets(docs: DataFrame, text: str = "text", window: int = WINDOW,
                 allow_list: tuple[str, ...] = ALLOW_LIST) -> DataFrame:
    """Add ``known`` and ``dense``, arrays of spans in code points (``end`` exclusive).

    ``known`` holds the format matches ordered by start, ``dense`` the runs
    found by entropy alone in what lies outside of them.  A null or empty text
    has no spans.  Every row and all other columns are kept; columns named
    ``known`` or ``dense`` are replaced.
    """
    body = whole_text(text)
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(body.rlike(HINTS[kind]), _matches(body, kind, i, *FORMATS[kind])).otherwise(none)
             for i, kind in enumerate(FORMATS)]
    runs = F.when(body.rlike(CANDIDATE), _matches(body, "entropy", len(FORMATS), CANDIDATE, 0, window)).otherwise(none)
    docs = docs.withColumns({"known": F.array_sort(F.concat(*found)), "dense": runs})
    fresh = F.flatten(F.transform("dense", lambda run: _outside(run, F.col("known"), window)))
    return docs.withColumn("dense", F.when(F.size("dense") > 0, _dense_spans(body, fresh, window, allow_list))
                           .otherwise(F.col("dense")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each format it holds, their digest and all spans."""
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("known", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "dense"))).alias("spans"))
