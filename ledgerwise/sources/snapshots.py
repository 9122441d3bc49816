"""Tables written as immutable snapshots.

A table is a folder; each write adds a complete snapshot
``<table>/snapshot-<version>/`` and readers take the newest snapshot that
finished (Spark's ``_SUCCESS`` marker).  A rerun therefore replaces what
readers see, never appends to it, and a failed write is invisible.  Old
snapshots are kept; their retention is left to the storage's own policies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.session import new_run_id

PREFIX = "snapshot-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    """Versions of the complete snapshots of a table, oldest first."""
    jpath, fs = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(name[len(PREFIX):])
    return sorted(versions)


def snapshot_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/{PREFIX}{version}"


def write_snapshot(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table_dir``; return its path.

    ``version`` must sort after the versions already present; by default it
    is a time-ordered unique id.
    """
    path = snapshot_path(table_dir, version or new_run_id())
    df.write.mode("errorifexists").parquet(path)
    return path


def remove_snapshot(spark: SparkSession, path: str) -> None:
    """Remove a superseded snapshot; only for paths that the same run got from ``write_snapshot``."""
    jpath, fs = _fs(spark, path)
    fs.delete(jpath, True)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_snapshots(spark, table_dir)
    return snapshot_path(table_dir, versions[-1]) if versions else None


def read_table_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete snapshot of a table."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot in {table_dir}")
    return spark.read.parquet(path)
