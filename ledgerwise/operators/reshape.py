"""Pivot and unpivot with fixed value lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    key: Column,
    columns: Mapping[str, object],
    value: Column,
    how: str = "sum",
) -> DataFrame:
    """One output column per listed key value, aggregated in a single pass.

    ``columns`` maps output column names to key values.  ``how='sum'`` leaves an
    empty cell NULL; ``how='count'`` counts non-null values and gives 0.  Keys
    not listed are ignored, but their rows still create their group's row.
    Written as conditional aggregation, so only one shuffle is needed.
    """
    aggs = []
    for name, k in columns.items():
        picked = F.when(key == F.lit(k), value)
        aggs.append((F.sum(picked) if how == "sum" else F.count(picked)).alias(name))
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)


def unpivot(df: DataFrame, ids: Sequence[str], values: Mapping[str, Column], name_col: str,
            value_col: str) -> DataFrame:
    """Turn each listed value into its own row; NULL values keep their row."""
    staged = df.select(*ids, *[expr.alias(label) for label, expr in values.items()])
    return staged.unpivot(list(ids), list(values), name_col, value_col)
