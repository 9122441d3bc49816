"""Global and per-segment ranking built on the distributed ordered scan.

Ties are handled by first collapsing rows to their distinct sort values with a
row count (a partial aggregation, so a value shared by a third of the table
costs one row), ranking those values, and joining the ranks back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.scan import checkpointed, ordered_scan

_W = "__w"
_CUM = "__cum"
_DR = "__dr"
_N = "__n"


def _sort(value: str, descending: bool, nulls_last: bool | None) -> Column:
    col = F.col(value)
    if descending:
        return col.desc_nulls_first() if nulls_last is False else col.desc_nulls_last()
    return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()


def _join_back(df: DataFrame, ranks: DataFrame, keys: Sequence[str], outs: Sequence[str]) -> DataFrame:
    renamed = ranks.select(*[F.col(k).alias("__k_" + k) for k in keys], *outs)
    cond = [df[k].eqNullSafe(renamed["__k_" + k]) for k in keys]
    return df.join(renamed, cond, "inner").drop(*["__k_" + k for k in keys])


def rank_values(
    df: DataFrame,
    value: str,
    *,
    descending: bool = True,
    nulls_last: bool | None = None,
    partition_by: Sequence[str] = (),
    rank: str | None = None,
    dense_rank: str | None = None,
    percent_rank: str | None = None,
    percent_scale: float = 1.0,
    rows: str | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add SQL ``RANK``, ``DENSE_RANK`` and/or ``PERCENT_RANK`` of ``value``.

    ``rank`` is 1 + rows ordered strictly before (ties share, gaps follow);
    ``dense_rank`` is 1 + distinct values before; ``percent_rank`` is
    ``percent_scale * (rank - 1) / (rows - 1)``, 0 for a single row; ``rows``
    adds the row count of the segment.  NULL sorts
    first ascending and last descending unless ``nulls_last`` says otherwise.
    """
    keys = list(partition_by) + [value]
    # The input is read twice (for its distinct values and for the join back);
    # materialising it once keeps its upstream work from running twice.
    df = checkpointed(df)
    distinct = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_W))
    scanned = ordered_scan(
        distinct, [_sort(value, descending, nulls_last)], partition_by,
        running_sums={_CUM: F.col(_W)}, segment_sums={_N: F.col(_W)} if (percent_rank or rows) else None,
        row_number=_DR, num_ranges=num_ranges)
    outs = []
    r = F.col(_CUM) - F.col(_W) + 1
    if rank:
        outs.append(r.cast("bigint").alias(rank))
    if dense_rank:
        outs.append(F.col(_DR).cast("bigint").alias(dense_rank))
    if percent_rank:
        n = F.col(_N)
        outs.append(F.when(n > 1, (F.lit(percent_scale) * (r - 1)).cast("double") / (n - 1).cast("double"))
                    .otherwise(F.lit(0.0)).alias(percent_rank))
    if rows:
        outs.append(F.col(_N).cast("bigint").alias(rows))
    ranked = scanned.select(*keys, *outs)
    return _join_back(df, ranked, keys, [c for c in (rank, dense_rank, percent_rank, rows) if c])


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    partition_by: Sequence[str] = (),
    row_number: str = "row_number",
    segment_rows: str | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """SQL ``ROW_NUMBER``; ``order_by`` must be unique within each segment."""
    return ordered_scan(df, order_by, partition_by, row_number=row_number,
                        segment_rows=segment_rows, num_ranges=num_ranges)


def ntile(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column],
    *,
    partition_by: Sequence[str] = (),
    out: str = "ntile",
    num_ranges: int | None = None,
) -> DataFrame:
    """SQL ``NTILE(k)``: with ``q, m = divmod(n, k)`` the first ``m`` tiles hold
    ``q + 1`` rows and the rest ``q``, in ``order_by`` order (which must be unique).
    """
    numbered = number_rows(df, order_by, partition_by=partition_by, row_number="__rn1",
                           segment_rows="__rows", num_ranges=num_ranges)
    r0 = F.col("__rn1") - 1
    q = F.floor(F.col("__rows") / k)
    m = F.col("__rows") - q * k
    big = m * (q + 1)
    tile = (F.when(r0 < big, F.floor(r0 / (q + 1)) + 1)
            .otherwise(m + F.floor((r0 - big) / F.greatest(q, F.lit(1))) + 1))
    return numbered.withColumn(out, tile.cast("int")).drop("__rn1", "__rows")
