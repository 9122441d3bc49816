"""Drop low-quality documents by rules whose cutoffs carry a guarantee.

Each rule compares one measure of a text with a cutoff.  All cutoffs tighten
together, step by step.  A step may only be used in a stratum (a language, say)
when labelled holdout documents prove, by an exact binomial test, that all rules
together reject at most ``max_loss`` of the good documents there.  The steps are
tested from lenient to strict up to the first that fails, so they share one error
probability; it is divided over the strata.  With probability ``1 - error`` every
step that passed keeps its promise in every stratum, whichever of them is chosen.
Strata with too few labels (under about 90 good ones) get no cutoffs.

Everything runs as native column expressions and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import BLANKS, read, saved, whole_text

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: rule: (measure that is high for poor texts, cutoffs from lenient to strict)
RULES = {
    "repeats": (lambda: F.col("n_repeat_words") / F.col("n_words"), (0.4, 0.3, 0.2, 0.15, 0.1, 0.05)),
    "symbols": (lambda: F.col("n_symbols") / F.col("word_chars"), (0.2, 0.1, 0.05, 0.02, 0.01, 0.005)),
    "copied_lines": (lambda: F.col("n_dup_lines") / F.col("n_words"), (0.1, 0.05, 0.03, 0.02, 0.01, 0.005)),
    "long_words": (lambda: F.col("word_chars") / F.col("n_words"), (20.0, 15.0, 12.0, 10.0, 8.0, 7.0)),
    "short_words": (lambda: -F.col("word_chars") / F.col("n_words"), (-1.5, -2.0, -2.5, -3.0, -3.5, -4.0)),
}
MAX_LOSS = 0.05
ERROR = 0.05


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more."""
    grams = F.transform(F.sequence(F.lit(1), F.size(words) - 2),
                        lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            F.transform(ordered, lambda x, k: F.when(
                (F.get(ordered, k - 1)["g"] == x["g"]) | (F.get(ordered, k + 1)["g"] == x["g"]), x["i"])),
            lambda i: i.isNotNull())
        return F.aggregate(
            F.sort_array(repeated), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"])

    def once(array: Column, body) -> Column:
        """Evaluate ``array`` a single time, however often ``body`` uses it."""
        return F.get(F.transform(F.array(array), body), F.lit(0))

    def count(grams: Column) -> Column:
        placed = F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(
            once(F.sort_array(placed), covered))

    return F.when(F.size(words) < 3, 0).otherwise(once(grams, count))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text (null counts as empty)."""
    body = whole_text(text)
    words = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+", -1), "")
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    docs = docs.withColumns({"_words": words, "_lines": lines})
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(body, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words")).cast("long"),
    }).drop("_words", "_lines")


def _at_most(k: Column, n: Column, p: float) -> Column:
    """P(Binomial(n, p) <= k), summed from its largest term down (k below n * p).

    The k-th term is built in logarithms, so large ``n`` does not underflow.
    """
    odds = math.log(p / (1 - p))
    log_top = F.aggregate(
        F.sequence(F.lit(0), k), F.lit(0.0),
        lambda acc, i: F.when(i == 0, acc).otherwise(acc + F.log((n - i + 1) / F.greatest(i, F.lit(1))) + odds),
    ) + n * math.log1p(-p)
    ratios = F.aggregate(
        F.sequence(F.lit(0), k), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda acc, j: F.struct(
            (acc["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)).alias("term"),
            (acc["sum"] + acc["term"]).alias("sum")),
        lambda acc: acc["sum"])
    return F.exp(log_top) * ratios


def risk_controlled_cutoffs(measured: DataFrame, good: Column, stratum: str, rules: dict = RULES,
                            max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """One row per stratum with a cutoff per rule, null where no step is proven safe.

    ``measured`` holds the labelled holdout, each document once; ``good`` is true
    for good documents, false for poor ones and null for those that take no part.
    Of the proven steps, the one whose share of rejected poor documents exceeds
    its share of rejected good ones most is chosen, the most lenient if several do.
    """
    steps = range(min(len(cuts) for _, cuts in rules.values()))
    rejected = [F.greatest(*(F.coalesce(measure() > cuts[i], F.lit(False)) for measure, cuts in rules.values())) for i in steps]
    counts = saved(measured.groupBy(stratum).agg(
        F.count_if(good).alias("good"), F.count_if(~good).alias("poor"),
        *(F.count_if(good & r).alias(f"lost_{i}") for i, r in enumerate(rejected)),
        *(F.count_if(~good & r).alias(f"caught_{i}") for i, r in enumerate(rejected))), "holdout")
    level = error / max(1, counts.count())
    proven, options = F.lit(True), []
    for i in steps:
        lost = F.col(f"lost_{i}")
        proven &= (lost < F.col("good") * max_loss) & (_at_most(lost, F.col("good"), max_loss) <= level)
        gain = F.coalesce(F.try_divide(F.col(f"caught_{i}"), F.col("poor")), F.lit(0.0)) - F.try_divide(lost, F.col("good"))
        options.append(F.when(proven, F.struct(gain.alias("gain"), F.lit(-i).alias("lenient"))))
    step = -F.array_max(F.array(*options))["lenient"]
    return counts.select(F.col(stratum), *(
        F.get(F.array(*map(F.lit, cuts)), step).alias(f"max_{rule}") for rule, (_, cuts) in rules.items()))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
                  text: str = "text") -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``labels`` marks some documents by ``quality`` (1 is good, 0 is poor; a
    document with both labels is poor).  Fixed base limits reject very short and
    mostly repeated texts; the others are kept unless a proven cutoff of their
    stratum is exceeded.  Null strata form a stratum of their own.  Repeated rows
    are each judged, but a key counts once among the labelled documents.
    """
    measured = saved(text_measures(docs.select(key, stratum, text), text).drop(text), "measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    known = labels.groupBy(key).agg(F.min(F.col("quality") == 1).alias("_good"))
    holdout = measured.filter(~F.col("base_failed")).join(known, key).dropDuplicates([key])
    cutoffs = saved(risk_controlled_cutoffs(holdout, F.col("_good"), stratum), "cutoffs").withColumnRenamed(stratum, "_stratum")
    exceeded = [F.coalesce(measure() > F.col(f"max_{rule}"), F.lit(False)) for rule, (measure, _) in RULES.items()]
    judged = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return judged.withColumn("kept", ~F.when(F.col("base_failed"), True).otherwise(F.greatest(*exceeded))).drop(
        "_stratum", *(f"max_{rule}" for rule in RULES))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, the base limits' verdict and the final one."""
    judged = judge_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
