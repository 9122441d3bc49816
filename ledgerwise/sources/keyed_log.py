"""Keyed tables kept as a base snapshot plus appended batches.

A stream that upserts by key appends each micro-batch's rows as
``delta-<batch>-<attempt>/`` (O(batch) work per batch) and, every few batches, folds
the base and the newer deltas into a new ``base-<batch>-<attempt>/`` snapshot.  Reading
the table merges the newest complete base with the deltas after it, keeping
the latest version of each key.  Every folder is written once and only
counted when complete (Spark's ``_SUCCESS`` marker), so a replayed batch is
skipped.  Each attempt has a folder name of its own, so one that was cut off is
invisible and does not stand in the way of the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.session import new_run_id
from ledgerwise.sources.snapshots import list_snapshots, snapshot_path, write_snapshot

Merge = Callable[[DataFrame], DataFrame]


def _entries(spark: SparkSession, table_dir: str) -> list[tuple[str, int, str]]:
    out = []
    for version in list_snapshots(spark, table_dir):
        kind, _, rest = version.partition("-")
        if kind in ("base", "delta"):
            out.append((kind, int(rest.split("-")[0]), version))
    return out


def recorded_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids already in the table (appended, or folded into a base), ascending."""
    return sorted({b for _, b, _ in _entries(spark, table_dir)})


def has_batch(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return any(kind == "delta" and b == batch_id for kind, b, _ in _entries(spark, table_dir))


def append_batch(spark: SparkSession, table_dir: str, batch_id: int, rows: DataFrame) -> None:
    """Append one batch's rows unless that batch is already recorded."""
    if not has_batch(spark, table_dir, batch_id):
        write_snapshot(rows, table_dir, f"delta-{batch_id:012d}-{new_run_id()}")


def read_current(spark: SparkSession, table_dir: str, merge: Merge, empty: DataFrame,
                 before: int | None = None) -> DataFrame:
    """The table: newest complete base plus the deltas written after it, merged by ``merge``.

    With ``before``, the table as it was before that batch, whatever has been
    written since; a repeated batch then sees what it saw the first time.
    """
    entries = [e for e in _entries(spark, table_dir) if before is None or e[1] < before]
    bases = [e for e in entries if e[0] == "base"]
    base_batch = bases[-1][1] if bases else -1
    paths = [snapshot_path(table_dir, bases[-1][2])] if bases else []
    paths += sorted(snapshot_path(table_dir, v) for kind, b, v in entries if kind == "delta" and b > base_batch)
    if not paths:
        return empty
    return merge(spark.read.schema(empty.schema).parquet(*paths))


def compact(spark: SparkSession, table_dir: str, batch_id: int, merge: Merge, empty: DataFrame) -> None:
    """Fold the base and deltas up to ``batch_id`` into a new base snapshot."""
    if any(kind == "base" and b == batch_id for kind, b, _ in _entries(spark, table_dir)):
        return
    write_snapshot(read_current(spark, table_dir, merge, empty), table_dir, f"base-{batch_id:012d}-{new_run_id()}")
