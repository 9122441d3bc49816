"""Approximate order statistics for inputs too large to sort exactly.

All three operators aggregate mergeable sketches (``percentile_approx``'s
quantile summary, DataSketches HLL), so the work is partial per task and the
driver only ever sees a handful of split values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.scan import checkpointed


def distinct_count_sketch(col: str | Column, lg_k: int = 16) -> Column:
    """Approximate distinct count from an HLL sketch (exact for small counts)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_percent_rank(df: DataFrame, value: str, out: str, scale: float = 100.0, resolution: int = 1000,
                        accuracy: int = 100_000) -> DataFrame:
    """Approximate ascending ``PERCENT_RANK`` of ``value`` times ``scale``.

    ``resolution + 1`` quantile split points come from one sketch aggregate.
    A value's count of strictly smaller values lies between the ranks of the
    last split below it and the next split, and the midpoint is used.  The
    result is monotone in ``value``, within ``[0, scale]``, and off by at most
    about ``scale / resolution`` plus the sketch's rank error ``1 / accuracy``.
    """
    fractions = [i / resolution for i in range(resolution + 1)]
    stats = df.agg(F.percentile_approx(value, fractions, accuracy).alias("splits"),
                   F.count(value).alias("n"))
    both = stats.select(F.struct("splits", "n").alias("s")).scalar()
    staged = df.select("*", both.alias("__stats"))
    splits, n = F.col("__stats.splits"), F.col("__stats.n")
    below = F.size(F.filter(splits, lambda s: s < F.col(value))) - 1
    smaller = F.when(below < 0, F.lit(0.0)).otherwise((below + F.lit(0.5)) * n.cast("double") / resolution)
    smaller = F.least(F.greatest(smaller, F.lit(0.0)), (n - 1).cast("double"))
    rank = F.when(n > 1, F.lit(scale) * smaller / (n - 1).cast("double")).otherwise(F.lit(0.0))
    return staged.withColumn(out, rank).drop("__stats")


def approx_ntile(df: DataFrame, k: int, value: str, tie: str, out: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate ``NTILE(k) OVER (ORDER BY value DESC, tie ASC)`` without a global sort.

    The exact tile borders are positions; a quantile sketch finds the value at
    each border, exact counts of larger and equal values place the border
    inside that value's tie group, and a second sketch over ``tie`` splits
    that group.  The driver sees only ``k - 1`` borders.  Tiles never
    decrease along the order, and a row can land in a neighbouring tile only
    near a border.
    """
    # Several small aggregates read the input; materialise it once.
    df = checkpointed(df)
    n = df.count()
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("int"))
    q, m = divmod(n, k)
    ends, pos = [], 0
    for tile in range(1, k):
        pos += q + 1 if tile <= m else q
        ends.append(pos)
    # Descending position ``e`` is ascending position ``n - e + 1``.
    fractions = [min(1.0, max(0.0, (n - e + 1) / n)) for e in ends]
    border_values = df.agg(F.percentile_approx(value, fractions, accuracy)).first()[0]
    counts = df.agg(*[c for v in border_values for c in (
        F.count(F.when(F.col(value) > F.lit(v), 1)), F.count(F.when(F.col(value) == F.lit(v), 1)))]).first()
    borders = []
    split_ties = []
    for i, (e, v) in enumerate(zip(ends, border_values)):
        greater, equal = counts[2 * i], counts[2 * i + 1]
        inside = e - greater
        if inside <= 0:
            borders.append((v, "above"))
        elif inside >= equal:
            borders.append((v, "with"))
        else:
            borders.append((v, len(split_ties)))
            split_ties.append(F.percentile_approx(F.when(F.col(value) == F.lit(v), F.col(tie)),
                                                  inside / equal, accuracy))
    tie_cuts = list(df.agg(*split_ties).first()) if split_ties else []
    beyond = []
    for v, how in borders:
        lit_v = F.lit(Decimal(v) if isinstance(v, Decimal) else v)
        if how == "above":
            beyond.append(F.col(value) <= lit_v)
        elif how == "with":
            beyond.append(F.col(value) < lit_v)
        else:
            beyond.append((F.col(value) < lit_v) | ((F.col(value) == lit_v) & (F.col(tie) > F.lit(tie_cuts[how]))))
    tile = F.lit(1)
    for cond in beyond:
        tile = tile + F.when(cond, 1).otherwise(0)
    return df.withColumn(out, tile.cast("int"))
