"""Exact arithmetic on money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` as the double nearest to the exact quotient.

    ``total`` is a decimal with ``scale`` places; scaling it to an integer keeps
    both operands exact, so the one IEEE division rounds once.  NULL when
    ``count`` is 0 or NULL.
    """
    unscaled = (total * F.lit(10 ** scale)).cast("double")
    return F.when(count > 0, unscaled / (count.cast("double") * F.lit(float(10 ** scale))))
