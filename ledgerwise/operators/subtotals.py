"""Subtotals: ROLLUP, CUBE and GROUPING SETS with standard SQL edge cases.

Rows are first aggregated to the finest grain (all dimensions), which shrinks
the input before ``Expand`` copies it once per grouping set.  The grand total
is a separate global aggregate over that pre-aggregate, so it exists even for
empty input, as in standard SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_sets(dims: Sequence[str]) -> list[tuple[str, ...]]:
    return [tuple(dims[:i]) for i in range(len(dims), -1, -1)]


def cube_sets(dims: Sequence[str]) -> list[tuple[str, ...]]:
    return [combo for size in range(len(dims), -1, -1) for combo in combinations(dims, size)]


def grouping_sets(
    df: DataFrame,
    dims: Sequence[str],
    sets: Sequence[Sequence[str]],
    sums: Mapping[str, Column] | None = None,
    counts: Mapping[str, Column | None] | None = None,
    pre_aggregate: bool = True,
    grouping_id_as: str | None = None,
) -> DataFrame:
    """Aggregate ``df`` once per grouping set; dimensions outside a set are NULL.

    ``sums`` maps output names to summed expressions (NULL when no value);
    ``counts`` maps output names to counted expressions (``None`` counts rows;
    0 when none).  A NULL dimension value and a subtotal look alike, as in SQL;
    ``grouping_id_as`` adds SQL's ``GROUPING_ID`` (one bit per dimension, set
    when the dimension is rolled up, first dimension most significant) to tell
    them apart.
    """
    sums = dict(sums or {})
    counts = dict(counts or {})
    dims = list(dims)
    sets = [tuple(s) for s in sets]
    if pre_aggregate:
        fine = df.groupBy(*dims).agg(
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
            *[F.count(F.lit(1) if expr is None else expr).alias(name) for name, expr in counts.items()])
        aggs = [F.sum(name).alias(name) for name in sums] + [F.sum(name).alias(name) for name in counts]
    else:
        fine = df
        aggs = [F.sum(expr).alias(name) for name, expr in sums.items()] + \
            [F.count(F.lit(1) if expr is None else expr).alias(name) for name, expr in counts.items()]

    detail_sets = [s for s in sets if s]

    def level(kept) -> int:
        return sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in kept)

    extra = [grouping_id_as] if grouping_id_as else []
    parts = []
    if detail_sets:
        if len(detail_sets) == 1:
            only = detail_sets[0]
            g = fine.groupBy(*only).agg(*aggs)
            parts.append(g.select(*[F.col(d) if d in only else F.lit(None).cast(fine.schema[d].dataType).alias(d)
                                    for d in dims], *sums, *counts,
                                  *[F.lit(level(only)).cast("bigint").alias(c) for c in extra]))
        else:
            ids = [F.grouping_id(*dims).alias(c) for c in extra]
            g = fine.groupingSets([[F.col(d) for d in s] for s in detail_sets], *dims).agg(*aggs, *ids)
            parts.append(g.select(*dims, *sums, *counts, *extra))
    if () in sets:
        total = fine.agg(*aggs)
        parts.append(total.select(*[F.lit(None).cast(fine.schema[d].dataType).alias(d) for d in dims],
                                  *sums, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
                                  *[F.lit(level(())).cast("bigint").alias(c) for c in extra]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*dims, *[F.col(c) for c in sums],
                      *[F.col(c).cast("bigint").alias(c) for c in counts],
                      *[F.col(c).cast("bigint").alias(c) for c in extra])
