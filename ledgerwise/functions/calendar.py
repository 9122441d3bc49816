"""Calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date: Column | str) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "week")


def year_month_label(date: Column | str) -> Column:
    """``yyyy-MM`` text, which sorts chronologically."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


def month_label(date: Column | str) -> Column:
    """``MM-yyyy`` text, which sorts by month before year."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "MM-yyyy")
