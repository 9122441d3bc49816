"""Output schema helpers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELD = re.compile(r"\s*([^\s,]+)\s+(decimal\(\d+,\s*\d+\)|[a-z_]+)\s*(?:,|$)")


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns of ``spec`` (``"name type, ..."``) in order, cast to those types."""
    fields = _FIELD.findall(spec)
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in fields])
