"""Top-k and latest-row operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, number_as: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (a unique order gives a unique answer).

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    best ``k`` rows and only those are merged.  ``number_as`` adds the position
    1..k; that window runs over at most ``k`` rows.
    """
    best = df.orderBy(*order_by).limit(k)
    if number_as:
        best = best.withColumn(number_as, F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))
    return best


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int,
                    number_as: str) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    The ``row_number() <= k`` filter lets Spark keep only ``k`` rows per group in
    every task before the shuffle, so a large group costs at most ``k`` rows per
    task on the wire.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return (df.withColumn(number_as, F.row_number().over(w).cast("bigint"))
            .where(F.col(number_as) <= k))


def latest_per_group(df: DataFrame, group_by: Sequence[str], order_keys: Sequence[str],
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per group: the one with the greatest ``order_keys`` (compared in order).

    Written as ``max(struct(...))`` so that it aggregates partially before the
    shuffle; a group holding a third of the table costs one row per task.
    """
    fields = list(order_keys) + [c for c in carry if c not in order_keys]
    best = df.groupBy(*group_by).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("__best"))
    return best.select(*group_by, *[F.col("__best." + c).alias(c) for c in fields])
